"""Serving recommendations from an action-value model, for whole tables of requests.

A model is ``(premise, conclusion, value)``.  A premise's actions rank by
value descending, then conclusion ascending (by code point).  A request
``(request_id, state, amount)`` gets the first ``min(amount, actions)`` of its
state's ranking, never padded; a null or unknown state or an amount that is
null or at most 0 gets nothing.

Epsilon-greedy exploration replaces a slot, with probability epsilon, by a
uniform draw from the *pool* (all premises of the model) that is not in the
request's greedy list, trying up to ``attempts`` draws.  Draws come from
``nextitem.functions.draws``, so they do not depend on partitioning.  The pool
index is dense and stable: premises sorted by the MD5 hex of their text, then
by the text.  It is computed per MD5 bucket (the first two hex digits, so at
most 256 buckets) plus each bucket's offset, which never gathers the pool in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextitem.functions.draws import explores, slot_hash
from nextitem.functions.model_text import is_padded, parse_value
from nextitem.operators.indexing import MAX_BROADCAST_ROWS, broadcast_if_small, dense_index
from nextitem.workspace import materialize

DEFAULT_SEED = 42
DEFAULT_EPSILON = 0.1
DEFAULT_ATTEMPTS = 10


def valid_model(model_text: DataFrame) -> DataFrame:
    """``(premise, conclusion, value double)``: rows whose value text is a finite number, repeats kept."""
    return model_text.select("premise", "conclusion", parse_value(F.col("value")).alias("value")).where(
        F.col("value").isNotNull()
    )


def invalid_model_rows(model_text: DataFrame) -> DataFrame:
    """Rows whose value text is not a finite number, with their original text."""
    return model_text.where(parse_value(F.col("value")).isNull())


def _rank_order():
    return [F.desc("value"), F.asc("conclusion")]


def rank_actions(model: DataFrame, k: int | None = None) -> DataFrame:
    """``(premise, rank, conclusion, value)``; with ``k`` only ranks 1..k.

    A literal bound lets Spark cut each premise's list before the sort
    finishes (a window group limit).
    """
    window = Window.partitionBy("premise").orderBy(*_rank_order())
    ranked = model.select("premise", "conclusion", "value", F.row_number().over(window).alias("rank"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("premise", "rank", "conclusion", "value")


def model_by_state(model: DataFrame) -> DataFrame:
    """``(premise, actions)``: each premise's actions as one ranked list of ``(conclusion, value)``."""
    entry = F.struct((-F.col("value")).alias("neg"), F.col("conclusion"), F.col("value"))
    ranked = F.array_sort(F.collect_list(entry))
    actions = F.transform(ranked, lambda e: F.struct(e["conclusion"].alias("conclusion"), e["value"].alias("value")))
    return model.groupBy("premise").agg(actions.alias("actions"))


def state_catalog(model: DataFrame) -> DataFrame:
    """``(premise, pool_index)``: the exploration pool with a dense 0-based index."""
    premises = model.select("premise").distinct()
    return dense_index(premises, "premise").select("premise", F.col("index").alias("pool_index"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (a retried request repeats its whole row)."""
    return requests.dropDuplicates(["request_id"])


def greedy_slots(requests: DataFrame, model: DataFrame) -> DataFrame:
    """``(request_id, slot, item)`` for slots 1..min(amount, actions) of every served request.

    Each request first learns how many actions its state has and becomes one row
    per slot that it will get; each slot then looks up its one action.  The work
    follows the answers, also for a state with thousands of actions, and a state
    that is asked for very often is spread over its slots.
    """
    asked = distinct_requests(requests).where(F.col("state").isNotNull() & (F.col("amount") > 0))
    ranked = materialize(rank_actions(model).select("premise", "rank", "conclusion"), "ranked-actions")
    actions = broadcast_if_small(ranked.groupBy("premise").agg(F.max("rank").alias("_actions")))
    served = asked.join(actions, asked["state"] == actions["premise"])
    slots = served.select("request_id", "state", F.explode(F.sequence(F.lit(1), F.least("amount", "_actions"))).alias("slot"))
    found = slots.join(broadcast_if_small(ranked), (F.col("state") == F.col("premise")) & (F.col("slot") == F.col("rank")))
    return found.select("request_id", "slot", F.col("conclusion").alias("item"))


def basket_next_items(kept: DataFrame, model: DataFrame, k: int = 3) -> DataFrame:
    """``(transactID, rank, item, value)``: the ``k`` best actions after each transaction's last item
    that are not among its items yet.

    A transaction of n different items needs to look at the first n + k actions
    of its state at most, and each is looked up on its own.  A conclusion with
    several values takes the highest.
    """
    bought = kept.groupBy("transactID", F.col("itemID").alias("item")).agg(F.max("seq").alias("_last"))
    baskets = bought.groupBy("transactID").agg(F.max_by("item", "_last").alias("state"), F.count(F.lit(1)).alias("_items"))
    best = model.groupBy("premise", "conclusion").agg(F.max("value").alias("value"))
    ranked = materialize(rank_actions(best), "ranked-actions")
    actions = broadcast_if_small(ranked.groupBy("premise").agg(F.max("rank").alias("_actions")))
    served = baskets.join(actions, baskets["state"] == actions["premise"]).drop("premise")
    looked_at = F.sequence(F.lit(1), F.least(F.col("_items") + F.lit(k), F.col("_actions")).cast("int"))
    slots = served.select("transactID", "state", F.explode(looked_at).alias("_slot"))
    found = slots.join(broadcast_if_small(ranked), (F.col("state") == F.col("premise")) & (F.col("_slot") == F.col("rank")))
    new = found.select("transactID", "_slot", F.col("conclusion").alias("item"), "value").join(bought, ["transactID", "item"], "left_anti")
    place = F.row_number().over(Window.partitionBy("transactID").orderBy("_slot"))
    return new.withColumn("rank", place).where(F.col("rank") <= k).select("transactID", "rank", "item", "value")


def explore_flags(slots: DataFrame, seed: int = DEFAULT_SEED, epsilon: float = DEFAULT_EPSILON) -> DataFrame:
    """``(request_id, slot, explore)`` for every slot."""
    return slots.select("request_id", "slot", explores(seed, epsilon, F.col("request_id"), F.col("slot")).alias("explore"))


def _draws_by_join(
    slots: DataFrame, pool: DataFrame, size: int, seed: int, epsilon: float, attempts: int
) -> DataFrame:
    """``(request_id, slot, attempt, drawn)`` for exploring slots, for pools too large to broadcast.

    Exploring slots expand into ``attempts`` rows, join the pool by index,
    drop draws in the request's greedy list and keep the first attempt.
    """
    exploring = slots.where(explores(seed, epsilon, F.col("request_id"), F.col("slot"))).select("request_id", "slot")
    tries = exploring.select(
        "request_id", "slot", F.explode(F.sequence(F.lit(1), F.lit(int(attempts)))).alias("attempt")
    ).withColumn("pool_index", F.pmod(slot_hash(seed, F.col("request_id"), F.col("slot"), F.col("attempt")), F.lit(size)))
    drawn = tries.join(pool.select("pool_index", F.col("premise").alias("drawn")), "pool_index")
    used = slots.select("request_id", F.col("item").alias("drawn")).distinct()
    fresh = drawn.join(used, ["request_id", "drawn"], "left_anti")
    first = fresh.groupBy("request_id", "slot").agg(F.min_by(F.struct("attempt", "drawn"), F.col("attempt")).alias("_f"))
    return exploring.join(first, ["request_id", "slot"], "left").select(
        "request_id", "slot", F.col("_f.attempt").cast("int").alias("attempt"), F.col("_f.drawn").alias("drawn")
    )


def with_draws(
    slots: DataFrame,
    pool: DataFrame,
    seed: int = DEFAULT_SEED,
    epsilon: float = DEFAULT_EPSILON,
    attempts: int = DEFAULT_ATTEMPTS,
    max_pool: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Slots with ``explore``, ``attempt`` and ``drawn`` (both null unless a draw replaced the item).

    The pool is written once (it is read by every lookup).  When it has at
    most ``max_pool`` states (one count), every slot
    row carries its request's greedy list (a window over rows already
    partitioned by request) and looks up its draws in the broadcast pool, so
    the whole policy runs without another shuffle of the requests.  Larger
    pools are joined by index instead.
    """
    pool = materialize(pool.select("pool_index", "premise"), "pool")
    size = pool.select(F.count(F.lit(1))).first()[0]
    flagged = slots.withColumn("explore", explores(seed, epsilon, F.col("request_id"), F.col("slot")))
    if size == 0 or epsilon <= 0:
        return flagged.withColumn("attempt", F.lit(None).cast("int")).withColumn("drawn", F.lit(None).cast("string"))
    if size > max_pool:
        draws = _draws_by_join(slots, pool, size, seed, epsilon, attempts)
        return flagged.join(draws, ["request_id", "slot"], "left")
    listed = flagged.withColumn("_greedy", F.collect_list("item").over(Window.partitionBy("request_id")))
    valid = []
    for a in range(1, attempts + 1):
        lookup = F.broadcast(pool.select(F.col("pool_index").alias(f"_i{a}"), F.col("premise").alias(f"_d{a}")))
        index = F.when(
            F.col("explore"), F.pmod(slot_hash(seed, F.col("request_id"), F.col("slot"), F.lit(a)), F.lit(size))
        )
        listed = listed.withColumn(f"_k{a}", index).join(lookup, F.col(f"_k{a}") == F.col(f"_i{a}"), "left")
        valid.append((a, F.col(f"_d{a}").isNotNull() & ~F.array_contains(F.col("_greedy"), F.col(f"_d{a}"))))
    attempt = F.coalesce(*[F.when(ok, F.lit(a)) for a, ok in valid]).cast("int")
    drawn = F.coalesce(*[F.when(ok, F.col(f"_d{a}")) for a, ok in valid])
    return listed.select(*slots.columns, "explore", attempt.alias("attempt"), drawn.alias("drawn"))


def random_unused_states(
    slots: DataFrame,
    pool: DataFrame,
    seed: int = DEFAULT_SEED,
    epsilon: float = DEFAULT_EPSILON,
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """``(request_id, slot, attempt, drawn)`` for every exploring slot.

    ``attempt`` is the first draw not in the request's greedy list and
    ``drawn`` its state; both are null when every attempt was rejected.
    """
    out = with_draws(slots, pool, seed, epsilon, attempts)
    return out.where(F.col("explore")).select("request_id", "slot", "attempt", "drawn")


def epsilon_greedy(
    requests: DataFrame,
    model: DataFrame,
    seed: int = DEFAULT_SEED,
    epsilon: float = DEFAULT_EPSILON,
    attempts: int = DEFAULT_ATTEMPTS,
    pool: DataFrame | None = None,
) -> DataFrame:
    """``(request_id, slot, item, explored)``: greedy slots with seeded exploration applied."""
    slots = greedy_slots(requests, model)
    if epsilon <= 0:
        return slots.select("request_id", "slot", "item", F.lit(False).alias("explored"))
    pool = state_catalog(model) if pool is None else pool
    out = with_draws(slots, pool, seed, epsilon, attempts)
    return out.select(
        "request_id",
        "slot",
        F.coalesce(F.col("drawn"), F.col("item")).alias("item"),
        F.col("drawn").isNotNull().alias("explored"),
    )


def exploration_rate(
    requests: DataFrame,
    model: DataFrame,
    seed: int = DEFAULT_SEED,
    epsilon: float = DEFAULT_EPSILON,
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """One row ``(slots, exploring, replaced, expected_replaced)``.

    The expected count sums ``epsilon * (1 - (u / N)^attempts)`` over slots,
    with ``u`` the distinct pool states in the slot's greedy list.
    """
    slots = greedy_slots(requests, model)
    pool = state_catalog(model)
    size = pool.select(F.count(F.lit(1))).first()[0]
    members = broadcast_if_small(pool.select(F.col("premise").alias("item"), F.lit(True).alias("_member")).distinct())
    marked = with_draws(slots, pool, seed, epsilon, attempts).join(members, "item", "left")
    pool_items = F.collect_set(F.when(F.col("_member"), F.col("item"))).over(Window.partitionBy("request_id"))
    share = F.size(pool_items) / F.lit(float(max(size, 1)))
    expected = F.lit(float(epsilon)) * (F.lit(1.0) - F.pow(share, F.lit(float(attempts))))
    return marked.select("explore", "drawn", expected.alias("_expected")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.count(F.when(F.col("explore"), 1)).alias("exploring"),
        F.count(F.when(F.col("drawn").isNotNull(), 1)).alias("replaced"),
        F.coalesce(F.sum("_expected"), F.lit(0.0)).alias("expected_replaced"),
    )


def recommendation_outcomes(requests: DataFrame, model: DataFrame) -> DataFrame:
    """``(request_id, outcome, items)``: null_state, bad_amount, unknown_state or served."""
    actions = broadcast_if_small(model.groupBy("premise").agg(F.count(F.lit(1)).alias("_actions")))
    reqs = distinct_requests(requests)
    joined = reqs.join(actions, reqs["state"] == actions["premise"], "left")
    outcome = (
        F.when(F.col("state").isNull(), "null_state")
        .when(F.col("amount").isNull() | (F.col("amount") <= 0), "bad_amount")
        .when(F.col("_actions").isNull(), "unknown_state")
        .otherwise("served")
    )
    items = F.when(outcome == "served", F.least(F.col("amount").cast("bigint"), F.col("_actions"))).otherwise(0)
    return joined.select("request_id", outcome.alias("outcome"), items.cast("int").alias("items"))


def model_transform(requests: DataFrame, model: DataFrame) -> DataFrame:
    """``(request_id, premise, conclusion, value)``: every model row of each request's state."""
    reqs = distinct_requests(requests).where(F.col("state").isNotNull())
    model = broadcast_if_small(model)
    return reqs.join(model, reqs["state"] == model["premise"]).select("request_id", "premise", "conclusion", "value")


def validate_model(model_text: DataFrame) -> DataFrame:
    """``(issue, count)`` for invalid, negative, repeated, conflicting and padded values."""
    parsed = model_text.withColumn("_v", parse_value(F.col("value")))
    totals = parsed.agg(
        F.count(F.when(F.col("_v").isNull(), 1)).alias("invalid_value"),
        F.count(F.when(F.col("_v") < 0, 1)).alias("negative_value"),
        F.count(F.when(F.col("_v").isNotNull() & is_padded(F.col("value")), 1)).alias("padded_value"),
        F.count(F.lit(1)).alias("_rows"),
    )
    distinct_rows = model_text.select("premise", "conclusion", "value").distinct().select(F.count(F.lit(1))).scalar()
    conflicting = (
        parsed.where(F.col("_v").isNotNull())
        .groupBy("premise", "conclusion")
        .agg(F.countDistinct("_v").alias("_n"))
        .where(F.col("_n") >= 2)
        .select(F.count(F.lit(1)))
        .scalar()
    )
    return totals.select(
        F.stack(
            F.lit(5),
            F.lit("invalid_value"), F.col("invalid_value"),
            F.lit("negative_value"), F.col("negative_value"),
            F.lit("repeated_row"), F.col("_rows") - distinct_rows,
            F.lit("conflicting_pair"), conflicting,
            F.lit("padded_value"), F.col("padded_value"),
        ).alias("issue", "count")
    ).select("issue", F.col("count").cast("bigint").alias("count"))
