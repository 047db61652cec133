"""Descriptive statistics of the register log and of its transition graph.

Distinct counts of lines use ``seq`` (copies of a double delivery share it).
Per-transaction statistics shuffle the log once by transaction and aggregate
within those partitions; per-item statistics rely on partial aggregation, so
a hub item holding a large share of the lines is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextitem.functions.log_rules import kept_line
from nextitem.operators.indexing import dense_index
from nextitem.operators.transitions import SEQ_BLOCK, adjacent_pairs, transition_counts, transition_probabilities
from nextitem.workspace import materialize


def item_popularity(kept: DataFrame) -> DataFrame:
    """``(item, lines, transactions)`` per kept item: distinct lines and distinct transactions.

    Copies (identical rows) are dropped first with a hash aggregate spread by
    line; the two counts then combine
    map-side, so neither a hot item nor a hot transaction reaches one task.
    """
    lines = kept.select("seq", "transactID", "itemID").distinct()
    per_transaction = lines.groupBy("itemID", "transactID").agg(F.count(F.lit(1)).alias("_lines"))
    return per_transaction.groupBy(F.col("itemID").alias("item")).agg(
        F.sum("_lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("transactions")
    )


def transaction_stats(log: DataFrame) -> DataFrame:
    """``(transactID, lines, kept_lines, distinct_items, first_ts, last_ts)`` per transaction.

    Lines are first reduced to one row per (transaction, line), then per
    (transaction, kept item), each combined map-side, so a transaction with a
    very large share of the log is spread over many tasks.
    """
    per_line = (
        log.where(F.col("transactID").isNotNull())
        .select("transactID", "seq", "itemID", "transType", "ts")
        .distinct()
        .select("transactID", "seq", kept_line().alias("_kept"), F.col("itemID").alias("_item"), F.col("ts").alias("_ts"))
    )
    per_item = per_line.groupBy("transactID", F.when(F.col("_kept"), F.col("_item")).alias("_kept_item")).agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(F.col("_kept"), 1)).alias("_kept_lines"),
        F.min("_ts").alias("_first"),
        F.max("_ts").alias("_last"),
    )
    return per_item.groupBy("transactID").agg(
        F.sum("_lines").cast("bigint").alias("lines"),
        F.sum("_kept_lines").cast("bigint").alias("kept_lines"),
        F.count("_kept_item").alias("distinct_items"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def transaction_lengths(kept: DataFrame) -> DataFrame:
    """``(transactID, kept_lines)``: distinct kept lines per transaction.

    Each line is a bit of a 64-bit word, chosen by its ``seq``.  Copies share their bit, and the lines of a
    transaction mostly follow one another, so a task remembers a few words per transaction and not
    every line.  Lines are dealt out first, and a very long transaction is spread by ranges of ``seq``.
    """
    lines = kept.select("transactID", F.floor(F.col("seq") / F.lit(SEQ_BLOCK)).alias("_block"), "seq").repartition("transactID", "_block")
    bit = F.expr("shiftleft(1L, cast(seq & 63 AS int))")
    words = lines.groupBy("transactID", "_block", F.shiftright("seq", 6).alias("_word")).agg(F.bit_or(bit).alias("_lines"))
    return words.groupBy("transactID").agg(F.sum(F.bit_count("_lines")).alias("kept_lines"))


def length_histogram(kept: DataFrame) -> DataFrame:
    """``(kept_lines, transactions)``: how many transactions have each length."""
    return transaction_lengths(kept).groupBy("kept_lines").agg(F.count(F.lit(1)).alias("transactions"))


def length_quantiles(kept: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """``(quantile, kept_lines)`` from a mergeable quantile sketch (rank error 1/accuracy)."""
    qs = [float(q) for q in quantiles]
    sketch = transaction_lengths(kept).agg(
        F.percentile_approx("kept_lines", F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v")
    )
    return sketch.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("v"))).alias("_i", "_p")
    ).select(F.col("_p.q").alias("quantile"), F.col("_p.v").cast("bigint").alias("kept_lines"))


def daily_summary(log: DataFrame) -> DataFrame:
    """``(day, lines, kept_lines, transactions)`` per calendar day of scan time.

    Lines are dealt out before copies are dropped (see ``transaction_lengths``).
    """
    dated = log.select(F.to_date("ts").alias("day"), "seq", "transactID", kept_line().alias("kept"))
    lines = dated.select("day", "seq", "kept").repartition("day", "seq").groupBy("day", "seq").agg(F.max("kept").alias("kept"))
    transactions = dated.where("kept").select("day", "transactID").distinct()
    none = F.lit(0).cast("bigint")
    counts = lines.groupBy("day").agg(F.count(F.lit(1)).alias("lines"), F.count_if("kept").alias("kept_lines"), none.alias("transactions"))
    found = transactions.groupBy("day").agg(none.alias("lines"), none.alias("kept_lines"), F.count(F.lit(1)).alias("transactions"))
    return counts.union(found).groupBy("day").agg(*[F.sum(name).alias(name) for name in ("lines", "kept_lines", "transactions")])


def daily_transition_counts(kept_with_ts: DataFrame) -> DataFrame:
    """``(day, antecedent, consequent, frequency)``; a pair's day is its consequent line's scan date."""
    pairs = adjacent_pairs(kept_with_ts, extra=("ts",))
    return transition_counts(pairs.withColumn("day", F.to_date("next_ts")), keys=("day",))


def approx_transactions_per_item(kept: DataFrame, precision: int = 14) -> DataFrame:
    """``(item, transactions_est)``: estimate of distinct transactions per item.

    The sketch lists the values of rare items, so their estimates are exact and their buffers small.
    """
    return kept.groupBy(F.col("itemID").alias("item")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("transactID", precision)).cast("double").alias("transactions_est")
    )


def heavy_hitter_pairs(counts: DataFrame, share: float = 0.001) -> DataFrame:
    """``(antecedent, consequent, frequency_est)`` for pairs holding at least ``share`` of all pairs.

    Counting is exact and partially aggregated before its shuffle, so the
    estimates carry no error; the threshold is one scalar subquery.
    """
    total = counts.select(F.sum("frequency")).scalar()
    return counts.where(F.col("frequency") >= F.lit(float(share)) * total).select(
        "antecedent", "consequent", F.col("frequency").alias("frequency_est")
    )


def sampled_transition_probabilities(kept: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Transition probabilities from a seeded sample of whole transactions.

    A transaction is in the sample when a hash of its id and the seed falls
    below ``fraction``; sampling whole transactions keeps their pairs intact,
    and the choice does not depend on partitioning.
    """
    unit = (F.pmod(F.xxhash64(F.col("transactID"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30)))
    sample = kept.where(unit < F.lit(float(fraction)))
    return transition_probabilities(transition_counts(adjacent_pairs(sample)))


# Reach sets are kept for this many destinations at a time, as 64-bit words of one row per state.
REACH_WORDS = 32

# Largest table of predecessors that is broadcast, in bytes. Beyond it, each step shuffles the bits.
MAX_REACH_BYTES = 1 << 30


def reachable_states(counts: DataFrame, steps: int = 4) -> DataFrame:
    """``(state, reach_1, reachable)``: distinct states other than itself reachable in 1..steps edges.

    ``counts`` holds each (antecedent, consequent) once.  All reach sets together grow with the
    square of the states, so they are never written.  States get dense ids, and the
    destinations are dealt out in ranges of ``64 * REACH_WORDS`` ids, one partition each.  There a
    row per state has one bit for each destination of the range that it reaches.  A further step
    hands the bits of a state to its predecessors, whose lists are broadcast, and combines them in
    place.  Only one number per state and range leaves a partition.  Each state counts as its
    own successor, so a set also keeps what fewer steps reach; the state itself is subtracted at the end.
    """
    edges = materialize(counts.select(F.col("antecedent").alias("x"), F.col("consequent").alias("y")), "reach-edges")
    states = edges.select(F.col("x").alias("s")).union(edges.select(F.col("y").alias("s"))).distinct()
    ids = materialize(dense_index(states, "s").select("s", F.col("index").cast("int").alias("id")), "reach-ids")
    own = ids.select(F.col("id").alias("xid"), F.col("id").alias("yid"))
    numbered = edges.join(ids.withColumnsRenamed({"s": "y", "id": "yid"}), "y").join(ids.withColumnsRenamed({"s": "x", "id": "xid"}), "x")
    links = materialize(numbered.select("xid", "yid").union(own), "reach-links")
    leading = materialize(links.groupBy(F.col("yid").alias("at")).agg(F.collect_list("xid").alias("before")), "reach-predecessors")
    state_count, width = ids.count(), 64 * REACH_WORDS
    if 32 * state_count + 4 * links.count() <= MAX_REACH_BYTES:
        leading = F.broadcast(leading)
    words = [f"w{i}" for i in range(REACH_WORDS)]
    combined = [F.bit_or(w).alias(w) for w in words]
    place = links.select(F.floor(F.col("yid") / width).cast("int").alias("range"), F.col("xid").alias("at"), (F.col("yid") % width).alias("bit"))
    dealt = place.repartitionById(state_count // width + 1, F.col("range"))
    word, bit = F.floor(F.col("bit") / 64), F.expr("shiftleft(1L, bit % 64)")
    first_words = [F.when(word == i, bit).otherwise(F.lit(0).cast("bigint")).alias(w) for i, w in enumerate(words)]
    reach = dealt.select("range", "at", *first_words).groupBy("range", "at").agg(*combined)
    for _ in range(steps - 1):
        reach = reach.join(leading, "at").select("range", F.explode("before").alias("at"), *words).groupBy("range", "at").agg(*combined)
    found = reach.select("at", sum((F.bit_count(w) for w in words), F.lit(0)).alias("n"))
    reachable = found.groupBy("at").agg((F.sum("n") - 1).cast("bigint").alias("reachable"))
    first = edges.groupBy(F.col("x").alias("state")).agg(F.count(F.lit(1)).alias("reach_1"))
    return first.join(ids, F.col("state") == F.col("s")).join(reachable, F.col("id") == F.col("at")).select("state", "reach_1", "reachable")


def transition_drift(pairs: DataFrame, group: str) -> DataFrame:
    """``(group, antecedent, pairs, tv_distance)``: how far each group's next-item distribution
    of an item lies from the distribution over all groups.

    ``pairs`` holds ``group, antecedent, consequent`` for pairs of different
    items.  The total variation distance is half the sum over consequents of
    ``|p_group(c | a) - p(c | a)|``; consequents the group never saw add
    ``p(c | a)`` each, which is ``1 - sum of p over the group's consequents``.
    """
    counts = pairs.groupBy(group, "antecedent", "consequent").agg(F.count(F.lit(1)).alias("_n"))
    overall = transition_probabilities(
        counts.groupBy("antecedent", "consequent").agg(F.sum("_n").alias("frequency"))
    ).withColumnRenamed("probability", "_p")
    local = counts.select(
        group, "antecedent", "consequent", "_n",
        (F.col("_n") / F.sum("_n").over(Window.partitionBy(group, "antecedent"))).alias("_q"),
    )
    joined = local.join(overall, ["antecedent", "consequent"])
    per_item = joined.groupBy(group, "antecedent").agg(
        F.sum("_n").alias("pairs"),
        F.sum(F.abs(F.col("_q") - F.col("_p"))).alias("_seen"),
        F.sum("_p").alias("_covered"),
    )
    distance = F.lit(0.5) * (F.col("_seen") + F.greatest(F.lit(1.0) - F.col("_covered"), F.lit(0.0)))
    return per_item.select(group, "antecedent", "pairs", distance.alias("tv_distance"))
