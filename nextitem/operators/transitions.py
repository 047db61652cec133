"""From a register log to a weighted item-to-item transition graph.

A *state* is an item and an *action* is the item that follows it.  Every
operator here is a DataFrame -> DataFrame function over built-in expressions:

* ``filter_log`` keeps sale lines of real items (see ``nextitem.functions.log_rules``);
* ``adjacent_pairs`` pairs each kept line with the next one of its transaction
  in the order of the arrival column(s);
* ``transition_counts`` drops pairs of an item with itself and counts directed
  pairs (partial aggregation happens before the shuffle, so a hub item costs
  nothing extra);
* ``transition_probabilities`` divides by the antecedent's total.

Pairing collapses copies of a line before its shuffle and works on blocks of
the arrival order, so neither a line delivered very many times nor a very
long transaction lands in one task; counting combines a hub item map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextitem.functions.log_rules import END_STATE, MARKER_PREFIX, SALE_TYPE, kept_line


def filter_log(
    log: DataFrame,
    transaction: str = "transactID",
    item: str = "itemID",
    trans_type: str = "transType",
    order: str = "seq",
    marker_prefix: str = MARKER_PREFIX,
    sale_type: str = SALE_TYPE,
) -> DataFrame:
    """Sale lines of real items as ``(seq, transactID, itemID)``, repeats included."""
    rule = kept_line(transaction, item, trans_type, marker_prefix, sale_type)
    return log.where(rule).select(order, transaction, item)


def drop_marker_items(log: DataFrame, item: str = "itemID", marker_prefix: str = MARKER_PREFIX) -> DataFrame:
    """Lines naming a real item: the item is set and does not start with the marker prefix."""
    return log.where(F.col(item).isNotNull() & ~F.col(item).startswith(marker_prefix))


def keep_transaction_type(log: DataFrame, trans_type: str = "transType", sale_type: str = SALE_TYPE) -> DataFrame:
    """Lines whose type text is exactly the sale type."""
    return log.where(F.coalesce(F.col(trans_type) == F.lit(sale_type), F.lit(False)))


def drop_self_transitions(pairs: DataFrame) -> DataFrame:
    """Pairs of two different items."""
    return pairs.where(F.col("antecedent") != F.col("consequent"))


def _order_columns(order: str | Sequence[str]) -> list[str]:
    return [order] if isinstance(order, str) else list(order)


# Arrival-order values per block when pairing lines: an array never holds more
# than one block of one transaction, however long the transaction.
SEQ_BLOCK = 1 << 16


def adjacent_pairs(
    kept: DataFrame,
    transaction: str = "transactID",
    item: str = "itemID",
    order: str | Sequence[str] = "seq",
    end_state: str | None = None,
    distinct_lines: bool = False,
    extra: Sequence[str] = (),
    block: int = SEQ_BLOCK,
) -> DataFrame:
    """Each kept line paired with the next line of its transaction.

    Returns ``transactID, <first order column>, antecedent, consequent`` plus
    ``extra`` columns of the antecedent line and ``next_<col>`` for each extra
    column of the consequent line.  A transaction of n lines gives n - 1 pairs;
    with ``end_state`` its last line also pairs with that state, so it gives n.
    Pairs of equal items are kept here; a line delivered twice pairs with its
    copy.  With ``distinct_lines`` copies of a line count once.

    A long transaction is cut into blocks that are paired apart and then linked,
    so it is spread over tasks.  With one whole-number order column a block is a
    range of ``block`` order values.  For other orders (timestamps, several
    columns) Spark deals the lines out by ranges of transaction and order.
    """
    cols = _order_columns(order)
    seq = cols[0]
    fields = [item, *[c for c in extra if c not in (item, *cols)]]
    if len(cols) == 1 and dict(kept.dtypes)[seq] in ("tinyint", "smallint", "int", "bigint"):
        placed = kept.withColumn("_block", F.floor(F.col(seq) / F.lit(block)))
    else:
        ranges = int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        placed = kept.repartitionByRange(ranges, transaction, *cols).withColumn("_block", F.spark_partition_id())
    links = _linked_lines(placed, transaction, cols, fields, distinct_lines)
    consequent = F.col(f"_to.{item}")
    if end_state is not None:
        consequent = F.when(F.col("_to").isNull(), F.lit(end_state)).otherwise(consequent)
    selected = [F.col(transaction), F.col(f"_from.{seq}").alias(seq), F.col(f"_from.{item}").alias("antecedent"), consequent.alias("consequent")]
    for name in extra:
        selected.append(F.col(f"_from.{name}").alias(name))
        selected.append(F.col(f"_to.{name}").alias(f"next_{name}"))
    return links.select(*selected).where(F.col("consequent").isNotNull())


def _linked_lines(placed: DataFrame, transaction: str, cols: list[str], fields: list[str], distinct_lines: bool) -> DataFrame:
    """``(transaction, _from, _to)``: every line and the next one (null after the last).

    Lines with a higher ``_block`` come later.  One shuffle gathers each
    transaction's lines per block, as a
    sorted array without copies.  Lines are linked inside the arrays; only the two
    ends of each block are shuffled again, to link a transaction's blocks.  Copies
    of a line are linked to each other from their counts.
    """
    line = F.struct(*cols, *fields)
    blocks = placed.groupBy(transaction, "_block").agg(F.array_sort(F.collect_set(line)).alias("_lines"))
    following = F.slice("_lines", F.lit(2), F.size("_lines"))
    link = F.explode(F.zip_with("_lines", following, lambda a, b: F.struct(a.alias("_from"), b.alias("_to"))))
    within = blocks.select(transaction, link.alias("_link")).select(transaction, "_link.*").where(F.col("_to").isNotNull())
    ends = blocks.select(transaction, "_block", F.element_at("_lines", 1).alias("_head"), F.element_at("_lines", -1).alias("_from"))
    next_block = F.lead("_head").over(Window.partitionBy(transaction).orderBy("_block"))
    links = within.union(ends.select(transaction, "_from", next_block.alias("_to")))
    if distinct_lines:
        return links
    copies = placed.groupBy(transaction, *cols, *fields).agg(F.count(F.lit(1)).alias("_copies")).where("_copies > 1")
    repeats = copies.select(transaction, line.alias("_from"), F.explode(F.sequence(F.lit(2), F.col("_copies"))).alias("_k"))
    return links.union(repeats.select(transaction, "_from", F.col("_from").alias("_to")))


def transition_counts(pairs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, antecedent, consequent, frequency)`` over pairs of different items."""
    return (
        pairs.where(F.col("antecedent") != F.col("consequent"))
        .groupBy(*keys, "antecedent", "consequent")
        .agg(F.count(F.lit(1)).alias("frequency"))
    )


def counts_from_log(log: DataFrame, end_state: str | None = None) -> DataFrame:
    """Transition counts straight from a raw log (filter, pair, count)."""
    # Copies of a line only pair with themselves, and such pairs are not counted.
    return transition_counts(adjacent_pairs(filter_log(log), end_state=end_state, distinct_lines=True))


def antecedent_totals(counts: DataFrame) -> DataFrame:
    """``(antecedent, antecedent_frequency)``: outgoing transitions per item."""
    return counts.groupBy("antecedent").agg(F.sum("frequency").alias("antecedent_frequency"))


def transition_probabilities(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, antecedent, consequent, probability)`` with p = frequency / antecedent total.

    A window sum over the antecedent replaces the join to the totals: the
    counts are shuffled once by antecedent and each antecedent's out-edges are
    bounded by the catalog.
    """
    total = F.sum("frequency").over(Window.partitionBy(*keys, "antecedent"))
    return counts.where(F.col("antecedent").isNotNull()).select(
        *keys, "antecedent", "consequent", (F.col("frequency") / total).alias("probability")
    )


def edges_from_log(log: DataFrame, end_state: str | None = None) -> DataFrame:
    """Transition probabilities of a raw log: filter, pair, count and normalise."""
    return transition_probabilities(counts_from_log(log, end_state=end_state))


def successor_lists(probabilities: DataFrame) -> DataFrame:
    """``(state, successors)``: each antecedent's out-edges as one list sorted by consequent."""
    entry = F.struct(F.col("consequent"), F.col("probability"))
    return probabilities.groupBy(F.col("antecedent").alias("state")).agg(
        F.array_sort(F.collect_list(entry)).alias("successors")
    )


def successor_lookup(states: DataFrame, probabilities: DataFrame, state: str = "state") -> DataFrame:
    """Out-edges of each given state, or one row with null consequent when it has none."""
    edges = probabilities.select(F.col("antecedent").alias(state), "consequent", "probability")
    return states.select(state).join(edges, state, "left")


def exit_rates(counts_with_end: DataFrame, end_state: str = END_STATE) -> DataFrame:
    """``(item, exits, exit_probability)`` from counts that include end-state pairs."""
    exits = F.sum(F.when(F.col("consequent") == F.lit(end_state), F.col("frequency")).otherwise(0))
    return (
        counts_with_end.groupBy(F.col("antecedent").alias("item"))
        .agg(exits.alias("exits"), F.sum("frequency").alias("_pairs"))
        .select("item", F.col("exits").cast("bigint").alias("exits"), (F.col("exits") / F.col("_pairs")).alias("exit_probability"))
    )


def most_likely_next(probabilities: DataFrame) -> DataFrame:
    """``(premise, conclusion, probability)``: the most probable successor, ties to the lowest code."""
    best = F.min_by(F.struct("consequent", "probability"), F.struct(-F.col("probability"), F.col("consequent")))
    return (
        probabilities.groupBy(F.col("antecedent").alias("premise"))
        .agg(best.alias("_best"))
        .select("premise", F.col("_best.consequent").alias("conclusion"), F.col("_best.probability").alias("probability"))
    )


def terminal_states(counts: DataFrame) -> DataFrame:
    """``(state, in_frequency)`` for consequents that never appear as antecedent."""
    inbound = counts.groupBy(F.col("consequent").alias("state")).agg(F.sum("frequency").alias("in_frequency"))
    leaving = counts.select(F.col("antecedent").alias("state")).distinct()
    return inbound.join(leaving, "state", "left_anti")


def top_transitions(counts: DataFrame, k: int = 100) -> DataFrame:
    """``(rank, antecedent, consequent, frequency)`` for the k most frequent pairs.

    The limit is the feature: each partition keeps its own top k before the
    final merge, so only k rows per partition move.
    """
    order = [F.desc("frequency"), F.asc("antecedent"), F.asc("consequent")]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "antecedent", "consequent", "frequency"
    )


def start_states(kept: DataFrame, transaction: str = "transactID", item: str = "itemID", order: str = "seq") -> DataFrame:
    """``(item, starts, share)``: how often each item opens a transaction."""
    firsts = kept.groupBy(transaction).agg(F.min_by(F.col(item), F.col(order)).alias("item"))
    total = firsts.select(F.count(F.lit(1))).scalar()
    return firsts.groupBy("item").agg(F.count(F.lit(1)).alias("starts")).select(
        "item", "starts", (F.col("starts") / total).alias("share")
    )


def self_transition_counts(kept: DataFrame) -> DataFrame:
    """``(item, self_pairs)``: consecutive equal items, double deliveries removed first."""
    pairs = adjacent_pairs(kept, distinct_lines=True)
    return (
        pairs.where(F.col("antecedent") == F.col("consequent"))
        .groupBy(F.col("antecedent").alias("item"))
        .agg(F.count(F.lit(1)).alias("self_pairs"))
    )
