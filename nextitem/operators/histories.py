"""What follows the last two items, and how steady an item's best next item is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextitem.functions.draws import md5_prefix
from nextitem.operators import transitions, values
from nextitem.operators.indexing import broadcast_if_small


def _most_frequent(counts: DataFrame, context: list[str], k: int, name: str) -> DataFrame:
    """Per context, its ``k`` most frequent items (ties: lowest item) as the array ``name``."""
    place = F.row_number().over(Window.partitionBy(*context).orderBy(F.desc("frequency"), "item"))
    best = counts.withColumn("_place", place).where(F.col("_place") <= k)
    return best.groupBy(*context).agg(F.array_sort(F.collect_list(F.struct("_place", "item", "frequency"))).alias(name))


def next_items_after_two(kept: DataFrame, k: int = 3) -> DataFrame:
    """``(previous, current, rank, item, history, frequency)``: up to ``k`` next items for each two in a row.

    Items that followed both come first (history 2), most frequent ones ahead; items that only followed
    ``current`` fill up the list (history 1). Equal items directly after each other count once.

    A list needs at most ``k`` items of history 1 beside the less than ``k`` that it skips, so only the
    ``2k - 1`` most frequent followers of an item are joined to its contexts.
    """
    steps = transitions.drop_self_transitions(transitions.adjacent_pairs(kept, distinct_lines=True))
    # Equal items in between are gone, so the next step starts where this one ends.
    walks = transitions.adjacent_pairs(
        steps.select("seq", "transactID", F.struct("antecedent", "consequent").alias("step")), item="step", distinct_lines=True
    )
    after_two = walks.groupBy(
        F.col("antecedent.antecedent").alias("previous"), F.col("antecedent.consequent").alias("current"), F.col("consequent.consequent").alias("item")
    ).agg(F.count(F.lit(1)).alias("frequency"))
    followers = transitions.transition_counts(steps)
    after_one = followers.select(F.col("antecedent").alias("current"), F.col("consequent").alias("item"), "frequency")
    contexts = followers.select(F.col("antecedent").alias("previous"), F.col("consequent").alias("current"))
    known = contexts.join(_most_frequent(after_two, ["previous", "current"], k, "_two"), ["previous", "current"], "left")
    both = known.join(broadcast_if_small(_most_frequent(after_one, ["current"], 2 * k - 1, "_one")), "current")
    two = F.coalesce("_two", F.array().cast("array<struct<_place:int,item:string,frequency:bigint>>"))
    others = F.filter("_one", lambda entry: ~F.array_contains(F.transform(two, lambda seen: seen["item"]), entry["item"]))
    entry = lambda history: lambda e: F.struct(e["item"].alias("item"), F.lit(history).alias("history"), e["frequency"].alias("frequency"))
    listed = F.slice(F.concat(F.transform(two, entry(2)), F.transform(others, entry(1))), F.lit(1), F.lit(k))
    return both.select("previous", "current", F.posexplode(listed).alias("_at", "_next")).select(
        "previous", "current", (F.col("_at") + 1).alias("rank"), "_next.item", "_next.history", "_next.frequency"
    )


def best_item_stability(
    kept: DataFrame, folds: int = 5, gamma: float = values.DEFAULT_GAMMA, depth: int = 4, store: str | None = None
) -> DataFrame:
    """``(premise, item, value, agreeing)``: each item's best next item, and how many models agree on it.

    One model learns from all transactions and ``folds`` more each leave out one part of them, chosen by
    a hash of the transaction. ``agreeing`` counts those of the latter with the same best item. Pairs are
    counted once for all models, and one fit serves them all.
    """
    pairs = transitions.adjacent_pairs(kept, distinct_lines=True).withColumn("_fold", (md5_prefix(F.col("transactID")) % folds).cast("int"))
    per_fold = transitions.transition_counts(pairs, ["_fold"])
    totals = per_fold.groupBy("antecedent", "consequent").agg(
        F.sum("frequency").alias("_all"), F.map_from_entries(F.collect_list(F.struct("_fold", "frequency"))).alias("_in")
    )
    left_out = totals.select("*", F.explode(F.array(*map(F.lit, range(-1, folds)))).alias("left_out"))
    counts = left_out.select("left_out", "antecedent", "consequent", (F.col("_all") - F.coalesce(F.col("_in")[F.col("left_out")], F.lit(0))).alias("frequency"))
    edges = transitions.transition_probabilities(counts.where("frequency > 0"), ["left_out"])
    models = values.fit_action_values(edges, None, gamma, depth, store=store, keys=("left_out",))
    best = models.groupBy("left_out", "premise").agg(F.min(F.struct((-F.col("value")).alias("_loss"), "conclusion")).alias("_best"))
    by_model = best.groupBy("premise").agg(F.map_from_entries(F.collect_list(F.struct("left_out", "_best"))).alias("_models"))
    whole = F.col("_models")[F.lit(-1)]
    same = F.filter(F.map_values("_models"), lambda found: found["conclusion"] == whole["conclusion"])
    return by_model.select("premise", whole["conclusion"].alias("item"), (-whole["_loss"]).alias("value"), (F.size(same) - 1).alias("agreeing"))
