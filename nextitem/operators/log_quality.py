"""Checks and audits of the raw register log before training.

Double deliveries repeat a line with the same ``seq``; late re-deliveries
append a line to a later file with a higher ``seq`` but its original scan time.
These operators find, count and set aside such lines; none of them collects
data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextitem.functions.log_rules import REJECT_REASONS, kept_line, reject_reason
from nextitem.operators.log_stats import transaction_lengths

# Lines per block of the arrival order when computing running maxima; bounds
# the rows one task sorts even if a single file holds a large share of the log.
SEQ_BLOCK = 1 << 16


def dedupe_log(log: DataFrame, order: str = "seq") -> DataFrame:
    """One row per distinct ``seq``; copies of a double delivery are identical."""
    return log.dropDuplicates([order])


def quarantine(log: DataFrame) -> DataFrame:
    """All columns of every dropped line plus ``reason``, the first check it fails."""
    return log.withColumn("reason", reject_reason()).where(F.col("reason").isNotNull())


def quality_report(log: DataFrame) -> DataFrame:
    """``(measure, rows)``: totals, repeats, drops per reason, kept rows and null scan times.

    Lines are dealt out by ``seq`` before the different ones are counted, so no task remembers
    all lines of a large file.
    """
    reason = reject_reason()
    different = log.select("seq").repartition("seq").distinct().select(F.count(F.lit(1)))
    counts = log.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.when(reason == r, 1)).alias(r) for r in REJECT_REASONS],
        F.count(F.when(reason.isNull(), 1)).alias("kept_rows"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"),
    )
    measures = ["total_rows", "repeated_rows", *REJECT_REASONS, "kept_rows", "null_ts"]
    values = {m: F.col(m) for m in measures if m != "repeated_rows"}
    values["repeated_rows"] = F.col("total_rows") - different.scalar()
    args = []
    for m in measures:
        args += [F.lit(m), values[m].cast("bigint")]
    return counts.select(F.stack(F.lit(len(measures)), *args).alias("measure", "rows"))


def file_row_counts(log: DataFrame, file_col: str = "file_name") -> DataFrame:
    """``(file_name, rows)``: lines delivered per source file, every kind and repeat counted."""
    return log.groupBy(F.col(file_col).alias("file_name")).agg(F.count(F.lit(1)).alias("rows"))


def running_max_before(
    log: DataFrame,
    value: str,
    order: str = "seq",
    keys: tuple[str, ...] = (),
    block: int = SEQ_BLOCK,
) -> DataFrame:
    """Adds ``prior_max``: the largest non-null ``value`` among rows of the same keys with a lower ``order``.

    The order is cut into blocks of ``block`` values.  A window runs within
    each (keys, block) only, and the maxima of earlier blocks come from a small
    table of per-block maxima, so no task ever sorts a whole hot key.
    """
    with_block = log.withColumn("_block", F.floor(F.col(order) / F.lit(block)))
    inner = Window.partitionBy(*keys, "_block").orderBy(F.col(order)).rangeBetween(Window.unboundedPreceding, -1)
    local = with_block.withColumn("_local", F.max(value).over(inner))
    per_block = with_block.groupBy(*keys, "_block").agg(F.max(value).alias("_bmax"))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*keys, "_block", F.max("_bmax").over(earlier).alias("_carry"))
    joined = local.join(carried, [*keys, "_block"], "left")
    return joined.withColumn("prior_max", F.greatest("_local", "_carry")).drop("_block", "_local", "_carry")


def late_rows(log: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """``(seq, file_name, ts, lateness_seconds)`` for lines more than the threshold older than an earlier line of their file."""
    lines = log.where(F.col("ts").isNotNull()).select("seq", "file_name", "ts").distinct()
    marked = running_max_before(lines, "ts", keys=("file_name",))
    seconds = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("prior_max")) / F.lit(1_000_000.0)
    return marked.select("seq", "file_name", "ts", seconds.alias("lateness_seconds")).where(
        F.col("prior_max").isNotNull() & (F.col("lateness_seconds") > F.lit(float(threshold_seconds)))
    )


def transactions_spanning_files(log: DataFrame) -> DataFrame:
    """``(transactID, files, lines)`` for transactions delivered in two or more files."""
    named = log.where(F.col("transactID").isNotNull())
    per_file = named.where(F.col("file_name").isNotNull()).select("transactID", "file_name").distinct()
    spanning = per_file.groupBy("transactID").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") >= 2)
    return spanning.join(transaction_lengths(named).withColumnRenamed("kept_lines", "lines"), "transactID")


def normal_item_text(item: str = "itemID"):
    """Item text without surrounding white space (space, tab, CR, LF), each letter lower-cased by itself.

    ``lower`` alone writes a final sigma in its own way and makes two characters of a dotted capital I.
    """
    letters = F.translate(F.regexp_replace(F.col(item), r"^[ \t\r\n]+|[ \t\r\n]+$", ""), "İΣ", "iσ")
    return F.lower(letters)


def item_text_variants(log: DataFrame) -> DataFrame:
    """``(normal, variants, rows)`` for normal forms shared by two or more raw item texts.

    Rows are counted per raw text first (partial aggregation), so a hot item
    never reaches one task as raw lines.
    """
    per_text = log.where(F.col("itemID").isNotNull()).groupBy("itemID").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_text.groupBy(normal_item_text().alias("normal"))
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_rows").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def validate_rewards(rewards: DataFrame, log_items: DataFrame) -> DataFrame:
    """``(issue, count)`` for null, zero and negative rewards, unused states and case variants.

    ``log_items`` is one column ``item`` of distinct log items.
    """
    items = log_items.select(F.col("item").alias("state"), F.lit(True).alias("_used"))
    lowered = log_items.select(F.lower(F.col("item")).alias("_lower")).distinct().withColumn("_variant", F.lit(True))
    checked = rewards.join(items, "state", "left").join(lowered, F.lower(F.col("state")) == F.col("_lower"), "left")
    unused = F.col("_used").isNull()
    totals = checked.agg(
        F.count(F.when(F.col("reward").isNull(), 1)).alias("null_reward"),
        F.count(F.when(F.col("reward") == 0, 1)).alias("zero_reward"),
        F.count(F.when(F.col("reward") < 0, 1)).alias("negative_reward"),
        F.count(F.when(unused, 1)).alias("unused_state"),
        F.count(F.when(unused & F.col("_variant").isNotNull(), 1)).alias("case_variant"),
    )
    names = ["null_reward", "zero_reward", "negative_reward", "unused_state", "case_variant"]
    args = []
    for n in names:
        args += [F.lit(n), F.col(n).cast("bigint")]
    return totals.select(F.stack(F.lit(len(names)), *args).alias("issue", "count"))


def kept_items(log: DataFrame) -> DataFrame:
    """Distinct items of kept lines as one column ``item``."""
    return log.where(kept_line()).select(F.col("itemID").alias("item")).distinct()
