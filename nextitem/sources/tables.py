"""The project's parquet tables: register log, rewards, stored model and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("translog", "rewards", "model_import", "requests")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def translog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw register log ``(seq, file_name, transactID, itemID, transType, ts)``."""
    return read_table(spark, tables_dir, "translog")


def rewards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-state rewards ``(state, reward)``."""
    return read_table(spark, tables_dir, "rewards")


def model_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored action-value model with text values ``(premise, conclusion, value)``."""
    return read_table(spark, tables_dir, "model_import")


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving requests ``(request_id, state, amount, requested_at)``."""
    return read_table(spark, tables_dir, "requests")


def content_name(*tables: DataFrame) -> str:
    """A short name for the rows of ``tables``: the same for the same rows in any order.

    Takes one pass over each table without a shuffle of its rows.
    """
    parts = []
    for table in tables:
        row = F.xxhash64(*table.columns, *[F.col(c).isNull() for c in table.columns]).cast("decimal(38,0)")
        parts.append("-".join(str(v) for v in table.agg(F.count(F.lit(1)), F.sum(row)).first()))
    return "_".join(parts)
