"""Structured Streaming jobs over register-log lines and requests as they arrive.

Sources are folders that receive files (parquet by default) in arrival order.
Every job keeps its progress in a checkpoint folder: run it again with the
same folders after a stop and it continues with the files it has not yet
processed, neither losing nor repeating output.

* ``dedupe_log_stream``: drops double deliveries.  Each micro-batch leaves out
  what is already written, looked up within the batch's own range of ``seq``,
  so files may arrive in any order and no line is ever too late.
* ``filter_log_stream``: clean lines to one table, dropped lines with their
  reason to a quarantine table.  Both are written per micro-batch into a
  folder named for the batch id, so a replayed batch overwrites its own output.
* ``hourly_item_counts_stream``: sales per item and hour, each hour emitted
  once after a watermark of two hours has passed it.
* ``transition_count_stream``: each open transaction's last kept line is kept
  in a table (one row per transaction), so a pair whose lines arrive
  in different micro-batches counts once; both this table and the counts get a
  new version per micro-batch, made by joins and aggregates over the whole batch.
* ``recommendation_stream``: requests answered once per ``request_id``, with
  the same seeded epsilon-greedy policy as the batch job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from nextitem.functions.log_rules import instant_to_wall_clock, kept_line, reject_reason, wall_clock_to_instant
from nextitem.operators import policy
from nextitem.plans.incremental import merge_lines
from nextitem.sources.log_files import LOG_SCHEMA
from nextitem.workspace import is_complete, list_folders, write_table


def read_stream(
    spark: SparkSession, folder: str, schema: StructType = LOG_SCHEMA, files_per_trigger: int = 1, file_format: str = "parquet"
) -> DataFrame:
    """A stream of the files arriving in ``folder``, oldest first."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(folder)
    )


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _not_yet_written(batch: DataFrame, batch_id: int, folder: str, key: str) -> DataFrame:
    """One row per ``key`` of ``batch``, without keys that other micro-batches wrote to ``folder``."""
    spark = batch.sparkSession
    # Dealt out first, as a batch can be one file, whose only task would sort all its rows.
    fresh = batch.repartition(key).dropDuplicates([key])
    if not any(name.startswith("batch_id=") and name != f"batch_id={batch_id}" for name in list_folders(spark, folder)):
        return fresh
    span = batch.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
    written = spark.read.parquet(folder).where((F.col("batch_id") != batch_id) & F.col(key).between(span["low"], span["high"]))
    return fresh.join(written.select(key), key, "left_anti")


def dedupe_log_stream(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write one row per distinct ``seq`` to the table ``sink``, one folder per micro-batch (see ``batch_table``)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _not_yet_written(batch, batch_id, sink, "seq").select(*batch.columns).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    return _run(lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), available_now)


def batch_table(spark: SparkSession, folder: str) -> DataFrame:
    """A table written per micro-batch (``batch_id=<n>`` folders), without the batch column."""
    return spark.read.parquet(folder).drop("batch_id")


def filter_log_stream(
    lines: DataFrame, clean: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Kept lines ``(seq, transactID, itemID)`` to ``clean``; dropped lines with ``reason`` to ``quarantine``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # Reading the batch twice costs less than keeping its lines.
        marked = batch.withColumn("reason", reject_reason())
        marked.where(F.col("reason").isNull()).select("seq", "transactID", "itemID").write.mode("overwrite").parquet(
            f"{clean}/batch_id={batch_id}"
        )
        marked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def hourly_item_counts_stream(
    lines: DataFrame, sink: str, checkpoint: str, allowance: str = "2 hours", available_now: bool = True
) -> StreamingQuery:
    """Append ``(window_start, item, rows)``: kept lines per item and hour, double deliveries once.

    The watermark follows the newest scan time of all lines, kept or not.
    An hour is emitted once the watermark has passed its end; lines older
    than the watermark may be left out.
    """
    timed = lines.where(F.col("ts").isNotNull()).withColumn("_event", wall_clock_to_instant(F.col("ts")))
    unique = timed.withWatermark("_event", allowance).dropDuplicatesWithinWatermark(["seq"])
    counts = (
        unique.where(kept_line())
        .groupBy(F.window("_event", "1 hour").alias("w"), F.col("itemID"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(instant_to_wall_clock(F.col("w.start")).alias("window_start"), F.col("itemID").alias("item"), "rows")
    )
    writer = (
        counts.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _run(writer, available_now)


def _newest_version(spark: SparkSession, store: str, below: int) -> int | None:
    done = [
        int(n[1:]) for n in list_folders(spark, store)
        if n.startswith("v") and n[1:].isdigit() and int(n[1:]) < below and is_complete(spark, f"{store}/{n}")
    ]
    return max(done) if done else None


def latest_counts(spark: SparkSession, store: str) -> DataFrame:
    """The current count table of ``transition_count_stream``."""
    current = _newest_version(spark, store, 1 << 62)
    if current is None:
        return spark.createDataFrame([], "antecedent string, consequent string, frequency bigint")
    return spark.read.parquet(f"{store}/v{current}")


def transition_count_stream(
    lines: DataFrame, store: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain ``(antecedent, consequent, frequency)`` in ``store/v<batch id>`` as lines arrive in ``seq`` order.

    The last kept line of every transaction so far is in ``store/open/v<batch id>``.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        former = _newest_version(spark, store, batch_id)
        before = [None, None] if former is None else [spark.read.parquet(f"{store}/{name}v{former}") for name in ("", "open/")]
        counts, last_lines, pairs = merge_lines(batch, *before)
        # The counts come last: where they are complete, so are the last lines.
        write_table(last_lines, f"{store}/open/v{batch_id}")
        write_table(counts, f"{store}/v{batch_id}")
        pairs.unpersist()

    return _run(lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now)


def recommendation_stream(
    requests: DataFrame,
    model: DataFrame,
    answers: str,
    checkpoint: str,
    work: str,
    seed: int = policy.DEFAULT_SEED,
    epsilon: float = policy.DEFAULT_EPSILON,
    attempts: int = policy.DEFAULT_ATTEMPTS,
    available_now: bool = True,
) -> StreamingQuery:
    """Answer each arriving request once: ``(request_id, slot, item, explored)`` per batch into ``answers``.

    The model and its exploration pool are written once to ``work`` and read
    by every micro-batch.  Retries repeat the whole request row; a request that
    is answered already is left out, however late its copy arrives.
    """
    fixed_model = write_table(model.select("premise", "conclusion", "value"), f"{work}/model")
    pool = write_table(policy.state_catalog(fixed_model), f"{work}/pool")

    def answer(batch: DataFrame, batch_id: int) -> None:
        once = _not_yet_written(batch, batch_id, answers, "request_id")
        out = policy.epsilon_greedy(once, fixed_model, seed, epsilon, attempts, pool=pool)
        out.write.mode("overwrite").parquet(f"{answers}/batch_id={batch_id}")

    writer = requests.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


__all__ = [
    "batch_table",
    "dedupe_log_stream",
    "filter_log_stream",
    "hourly_item_counts_stream",
    "latest_counts",
    "read_stream",
    "recommendation_stream",
    "transition_count_stream",
]
