"""From raw documents to a training corpus: filter, deduplicate, decontaminate and mix.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before it
kept, and the folder of tables, and returns documents with the same columns. ``run`` applies them all
and keeps every step's result as a table, so a lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nextitem.llm import decontamination, jobs, mixture, quality, simhash, substrings
from nextitem.llm.common import stored, without_rows
from nextitem.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    rejected = quality.quality_rules(docs, jobs.tokenizer_file("piece_bpe_32k.model")).where("not kept")
    return without_rows(docs, rejected, "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return substrings.remove_repeats(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return without_rows(docs, decontamination.contaminated(docs, read_table(spark, tables_dir, "benchmark")), "doc_id", "text")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated or thinned out to the target weights of their sources."""
    return mixture.mix(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus made from the table of documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
