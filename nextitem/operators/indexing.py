"""Dense, stable indices for a set of distinct keys without a single-task sort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(keys: DataFrame, key: str) -> DataFrame:
    """Adds ``index``: 0-based position of ``key`` ordered by (MD5 hex of the key, key).

    Keys are numbered within buckets of the first two MD5 hex digits (at most
    256 buckets, evenly filled because MD5 spreads any key set), and each
    bucket adds the sizes of the buckets before it.  Only the 256 bucket sizes
    are ever ordered together.  ``keys`` must hold each key once.
    """
    hashed = keys.withColumn("_md5", F.md5(F.col(key))).withColumn("_bucket", F.substring("_md5", 1, 2))
    within = hashed.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy("_md5", key)) - 1
    )
    sizes = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return within.join(F.broadcast(offsets), "_bucket").select(
        *[c for c in keys.columns], (F.col("_offset") + F.col("_pos")).cast("bigint").alias("index")
    )


# Largest lookup table that joins send whole to every task.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 200 << 20


def broadcast_if_small(table: DataFrame, max_rows: int | None = None, max_bytes: int | None = None) -> DataFrame:
    """``table`` marked for broadcast when one aggregate shows that it is small in rows and bytes.

    Beyond the bounds the join shuffles both sides, and adaptive execution
    splits a hot key on the large side into several tasks.
    """
    width = sum((F.coalesce(F.octet_length(name), F.lit(0)) if kind in ("string", "binary") else F.lit(8) for name, kind in table.dtypes), F.lit(0))
    rows, size = table.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    small = rows <= (MAX_BROADCAST_ROWS if max_rows is None else max_rows) and size <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes)
    return F.broadcast(table) if small else table
