"""Transition counts that stay right when files arrive late or are sent again.

Each delivery of files is kept in ``<store>/lines/delivery=<k>``; a file sent again replaces the one of
the same name. Only transactions with a line in a delivered file, or in the file that it replaces, are
paired anew: their old pairs are taken off the stored counts and their new ones added. The counts after
delivery k are the table ``<store>/counts/v<k>``, so a stopped run goes on from the last complete one,
and delivering the same files again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nextitem.functions.log_rules import kept_line
from nextitem.operators import transitions
from nextitem.operators.indexing import broadcast_if_small
from nextitem.plans.incremental import latest_version
from nextitem.workspace import write_table


def _current_lines(spark: SparkSession, store: str, version: int) -> DataFrame:
    """The kept lines after delivery ``version``: those of each file's latest delivery."""
    files = spark.read.parquet(f"{store}/files").where(F.col("delivery") <= version)
    latest = files.groupBy("file_name").agg(F.max("delivery").alias("delivery"))
    return spark.read.parquet(f"{store}/lines").join(broadcast_if_small(latest), ["file_name", "delivery"])


def count_delivery(spark: SparkSession, log: DataFrame, store: str) -> DataFrame:
    """``(antecedent, consequent, frequency)`` of all files delivered to ``store``, after adding those in ``log``.

    ``log`` holds whole files, told apart by ``file_name``.
    """
    former = latest_version(spark, f"{store}/counts") or 0
    version = former + 1
    files = write_table(log.select("file_name").distinct(), f"{store}/files/delivery={version}")
    lines = write_table(log.where(kept_line()).select("file_name", "seq", "transactID", "itemID"), f"{store}/lines/delivery={version}")
    count = lambda rows: transitions.transition_counts(transitions.adjacent_pairs(rows.select("seq", "transactID", "itemID"), distinct_lines=True))
    if not former:
        return write_table(count(lines), f"{store}/counts/v{version}")
    before, after = _current_lines(spark, store, former), _current_lines(spark, store, version)
    replaced = before.join(broadcast_if_small(files), "file_name", "left_semi")
    touched = write_table(lines.select("transactID").union(replaced.select("transactID")).distinct(), f"{store}/touched/delivery={version}")
    touched = broadcast_if_small(touched)
    less = count(before.join(touched, "transactID", "left_semi")).withColumn("frequency", -F.col("frequency"))
    more = count(after.join(touched, "transactID", "left_semi"))
    stored = spark.read.parquet(f"{store}/counts/v{former}")
    changed = stored.unionByName(less).unionByName(more).groupBy("antecedent", "consequent").agg(F.sum("frequency").alias("frequency"))
    return write_table(changed.where("frequency > 0"), f"{store}/counts/v{version}")
