"""What customers buy together: within one receipt, or on receipts shortly after each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextitem.functions.log_rules import register_of
from nextitem.workspace import materialize


def bought_together(kept: DataFrame, per_thousand: int = 1, transaction: str = "transactID", item: str = "itemID") -> DataFrame:
    """``(item_a, item_b, transactions, lift)`` for pairs on at least ``per_thousand`` of 1000 transactions.

    An item of such a pair is itself on that many transactions.  Rarer items are dropped before any
    pair is formed, which leaves a number of items that does not grow with the log.
    """
    lines = materialize(kept.select(F.col(transaction).alias("t"), F.col(item).alias("item")).distinct(), "receipt-items")
    total = lines.select(F.count_distinct("t")).first()[0]
    frequent = lambda n: 1000 * F.col(n) >= F.lit(per_thousand * total)
    items = materialize(lines.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(frequent("n")), "frequent-items")
    baskets = lines.join(items, "item", "left_semi").groupBy("t").agg(F.array_sort(F.collect_list("item")).alias("items"))
    firsts = baskets.select("items", F.posexplode("items").alias("at", "item_a"))
    pairs = firsts.select("item_a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("transactions")).where(frequent("transactions"))
    share = lambda side: items.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"_{side}"))
    lift = F.col("transactions") * F.lit(float(total)) / (F.col("_a").cast("double") * F.col("_b"))
    return counted.join(share("a"), "item_a").join(share("b"), "item_b").select("item_a", "item_b", "transactions", lift.alias("lift"))


def session_gap_pairs(kept: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """``(antecedent, consequent, within_receipt, across_receipts)`` of neighbouring lines of a register.

    ``kept`` has seq, file_name, transactID, itemID and ts.  Lines are neighbours in scan order if
    they share a transaction or lie at most ``gap_seconds`` apart.  Each register is sorted day by
    day; a table of the first lines of its days links the days.
    """
    line = F.struct("ts", "seq", "transactID", "itemID")
    lines = kept.where(F.col("ts").isNotNull()).dropDuplicates(["seq"]).select(
        F.coalesce(register_of(), F.lit("")).alias("register"), F.col("ts").cast("date").alias("day"), line.alias("line")
    )
    days = lines.groupBy("register", "day").agg(F.min("line").alias("first"))
    following = days.select("register", "day", F.lead("first").over(Window.partitionBy("register").orderBy("day")).alias("following"))
    in_day = lines.withColumn("next", F.lead("line").over(Window.partitionBy("register", "day").orderBy("line")))
    pairs = in_day.join(following, ["register", "day"]).select("line", F.coalesce("next", "following").alias("next"))
    same = F.col("line.transactID") == F.col("next.transactID")
    close = F.timestamp_diff("MICROSECOND", F.col("line.ts"), F.col("next.ts")) <= gap_seconds * 1_000_000
    return (
        pairs.where((same | close) & (F.col("line.itemID") != F.col("next.itemID")))
        .groupBy(F.col("line.itemID").alias("antecedent"), F.col("next.itemID").alias("consequent"))
        .agg(F.count_if(same).alias("within_receipt"), F.count_if(~same).alias("across_receipts"))
    )
