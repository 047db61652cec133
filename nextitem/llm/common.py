"""Helpers that the text operators share: row keys, stored steps and word rules."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextitem.workspace import materialize, new_run_dir, write_table

# A word is a run of characters other than the space and the control characters tab to carriage
# return. ``bytes.split()`` cuts UTF-8 text at exactly these characters.
WORD = r"[^\x20\x09-\x0D]+"

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"


def stored(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps neither recompute it nor depend on executors that may be lost, and the shuffle
    files it needed are removed as soon as it is written. ``batch_bytes`` bounds what Python
    functions in ``df`` get at once, for rows of several megabytes.
    """
    conf = df.sparkSession.conf
    wanted = {_CLEANUP: "true"} | ({} if batch_bytes is None else {_BATCH: str(batch_bytes)})
    before = {key: conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        conf.set(key, value)
    try:
        return materialize(df, name)
    finally:
        for key, value in before.items():
            conf.unset(key) if value is None else conf.set(key, value)


def next_step(df: DataFrame, name: str, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``step`` applied to ``df`` and stored, with ``df`` written only until then.

    For large tables that one step reads more than once and no later step needs.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, name)
    result = stored(step(write_table(df, folder)), name)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return result


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row's id and text, also where the id is null or repeats.

    Rows equal in both share a key. Of n different rows, n^2 / 2^65 pairs are expected to collide.
    """
    return F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` is called so, for a column added for a while."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_rows(docs: DataFrame, rejected: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose ``row_key`` is in ``rejected.key``; all columns are kept."""
    name = free_name(docs, "_rejected")
    keys = rejected.select(F.col("key").alias(name)).distinct()
    return docs.join(keys, row_key(id_col, text_col) == F.col(name), "left_anti")


def text_blocks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in blocks of about ``size`` bytes of ``text``; a longer text is a block of its own."""
    for batch in batches:
        begin = total = 0
        for i, text in enumerate(batch["text"]):
            if total and total + len(text) > size:
                yield batch.iloc[begin:i].reset_index(drop=True)
                begin, total = i, 0
            total += len(text)
        if begin < len(batch):
            yield batch.iloc[begin:].reset_index(drop=True)
