"""Mixing sources to target weights by repeating whole documents.

The words of each source are added up, the mix's size is shared among the sources by weight, and a
source's repetition rate is its target over its size. A document is emitted floor(rate) times plus
one copy drawn with the rate's fraction as probability. The draw hashes the document and a seed, so
a rerun or a recomputed task decides alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextitem.llm.common import free_name, WORD, row_key, stored


def n_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, max_repeat: float = 3.0) -> DataFrame:
    """Adds ``target`` to one row per source (``source``, ``source_size``, ``weight``).

    The targets share the sum of all sizes by weight. No target exceeds ``max_repeat`` times its
    source's size; what such sources can't take is shared among the others by weight. That is the
    level L with sum(min(weight * L, max_repeat * size)) = total. Sources reach their cap in the
    order of cap / weight, so L follows from running sums over the sources.
    """
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    # The first source in this order that stays below its cap gives the level of all that follow.
    return (
        sizes.withColumn("_cap", F.lit(max_repeat) * F.col("source_size"))
        .withColumn("_level", level)
        .withColumn("_level", F.min(F.when(F.col("_level") * F.col("weight") <= F.col("_cap"), F.struct(F.col("_cap") / F.col("weight"), F.col("_level")))).over(everything)["_level"])
        .withColumn("target", F.least(F.col("_cap"), F.col("weight") * F.coalesce(F.col("_level"), F.lit(float("inf")))))
        .select("source", "source_size", "weight", "target")
    )


def weigh_sources(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """Gives the sources weights 1 to ``cycle``, repeating, in code point order with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def source_rates(docs: DataFrame, weights=weigh_sources, max_repeat: float = 3.0, text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per source: source, source_size, weight, target and rate (target over size; 0 without words).

    ``weights`` maps the table of sources (source, source_size) to the same table with ``weight``.
    Only per-source sums are shuffled. The stored result's size is known, so Spark broadcasts it to
    the documents only where it is below its own limit.
    """
    sizes = docs.select(F.col(source_col).alias("source"), n_words(F.col(text_col)).alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return stored(source_targets(weights(sizes), max_repeat).withColumn("rate", rate), "mixture-rates")


def copies(rate: Column, key: Column, seed: int) -> Column:
    """floor(rate) copies plus one drawn with the remaining fraction as probability."""
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")


def copies_to_take(docs: DataFrame, weights=weigh_sources, max_repeat: float = 3.0, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Per row of ``docs``: id, size, source_size, target and the ``copies`` of it in the mix.

    A null source is a source of its own; null or empty texts have size 0. Rows equal in id and text
    are drawn alike. Other columns of ``docs`` are not read.
    """
    rates = source_rates(docs, weights, max_repeat, text_col, source_col)
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("_source"), n_words(F.col(text_col)).alias("size"), row_key(id_col, text_col).alias("key"))
    return sized.join(rates, F.col("_source").eqNullSafe(F.col("source"))).select("id", "size", "source_size", "target", copies(F.col("rate"), F.col("key"), seed).alias("copies"))


def mix(docs: DataFrame, weights=weigh_sources, max_repeat: float = 3.0, seed: int = 42, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed corpus: the rows of ``docs``, all columns, each as often as the mix takes it. Extra columns may have any name."""
    of, copy = free_name(docs, "_of"), free_name(docs, "_copy")
    rates = source_rates(docs, weights, max_repeat, text_col, source_col).select(F.struct("source", "rate").alias(of))
    taken = copies(F.col(of)["rate"], row_key(id_col, text_col), seed)
    joined = docs.join(rates, F.col(source_col).eqNullSafe(F.col(of)["source"])).where(taken > 0)
    return joined.select(*docs.columns, F.explode(F.sequence(F.lit(1), taken)).alias(copy)).select(*docs.columns)
