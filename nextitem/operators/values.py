"""Action values of item transitions: the best discounted reward within a horizon.

For an edge ``a -> c`` with probability ``p`` the value with depth limit ``D``
and discount ``gamma`` is::

    W_D(x) = 0
    W_d(x) = max over x -> y of (p(x, y) * gamma^d * R(y) + W_{d+1}(y))   (0 without edges)
    value(a, c) = p(a, c) * R(c) + W_1(c)

``R`` is the destination's reward, ``default_reward`` where none is set.
Probabilities are not multiplied along the walk, negative rewards stay and
cycles collect their rewards again; only the depth limit ends a walk.

Instead of recursing per edge, the solver computes whole levels of the
*horizon* table ``U_k(x) = max over x -> y of (p R(y) + gamma U_{k-1}(y))``
with ``U_0 = 0``; then ``W_d = gamma^d U_{D-d}`` and
``value_D(a, c) = p R(c) + gamma U_{D-1}(c)``.  Each level is one join of the
edges to the previous level and one ``max`` aggregate, so a fit costs
O(E * D) rows instead of O(E * b^D) calls, and one pass of levels gives every
depth limit at once.  When ``gamma`` is a power of two (0.5 by default)
scaling by it is exact in binary floating point, so the results are bit for
bit those of the per-depth form above.

Every level is at most one row per state.  The rewarded edges are
written once as a table bucketed by antecedent; when the states are few and
short enough (``MAX_BROADCAST_STATES``, ``MAX_BROADCAST_BYTES``) each level is
broadcast to them, so a level is one stage without a shuffle.  Beyond these
bounds the edges are also written bucketed by consequent.  A level then moves
only its own rows to the edges, and one maximum per antecedent and bucket back.
With a ``store`` folder finished levels are written as parquet
tables, which cuts the lineage.  Every fit has a folder of its own in there.
A fit that is given a name (``run``) finds the edges and levels that an earlier
run of that name and the same settings finished, and goes on from them.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from functools import reduce
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextitem.operators.transitions import SEQ_BLOCK, adjacent_pairs, drop_self_transitions
from nextitem.workspace import is_complete, list_folders, materialize, new_run_dir, write_table

DEFAULT_GAMMA = 0.5
DEFAULT_DEPTH = 10
DEFAULT_REWARD = 1.0


def attach_rewards(edges: DataFrame, rewards: DataFrame | None, default_reward: float = DEFAULT_REWARD) -> DataFrame:
    """``(antecedent, consequent, probability, reward)``: the destination's reward or the default.

    ``rewards`` has ``(state, reward)`` with each state at most once; a null
    reward counts as unset.  The antecedent's own reward is not used.
    """
    if rewards is None:
        return edges.select("antecedent", "consequent", "probability", F.lit(float(default_reward)).alias("reward"))
    by_state = rewards.select(F.col("state").alias("consequent"), F.col("reward").alias("_reward"))
    return edges.join(by_state, "consequent", "left").select(
        "antecedent",
        "consequent",
        "probability",
        F.coalesce(F.col("_reward").cast("double"), F.lit(float(default_reward))).alias("reward"),
    )


def discounted_step(probability: Column, reward: Column, gamma: float, depth: int) -> Column:
    """The value of one step taken ``depth`` steps into a walk: ``p * gamma^depth * R``."""
    return probability * F.lit(float(gamma) ** depth) * reward


def discounted_rewards(
    edges: DataFrame,
    rewards: DataFrame | None = None,
    gamma: float = DEFAULT_GAMMA,
    depth: int = DEFAULT_DEPTH,
    default_reward: float = DEFAULT_REWARD,
) -> DataFrame:
    """``(antecedent, consequent, depth, step_value)``: each edge's step value at depths 0..depth-1."""
    with_reward = attach_rewards(edges, rewards, default_reward)
    per_depth = with_reward.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(depth - 1, 0)))).alias("depth"))
    if depth <= 0:
        per_depth = per_depth.where(F.lit(False))
    return per_depth.select(
        "antecedent",
        "consequent",
        F.col("depth").cast("int").alias("depth"),
        (F.col("probability") * F.pow(F.lit(float(gamma)), F.col("depth")) * F.col("reward")).alias("step_value"),
    )


def reward_coverage(edges: DataFrame, rewards: DataFrame, default_reward: float = DEFAULT_REWARD) -> DataFrame:
    """``(state, reward, source)`` for every state of the graph; source is 'table' or 'default'."""
    states = (
        edges.select(F.col("antecedent").alias("state"))
        .union(edges.select(F.col("consequent").alias("state")))
        .distinct()
    )
    given = rewards.where(F.col("reward").isNotNull()).select("state", F.col("reward").cast("double").alias("_reward"))
    return states.join(given, "state", "left").select(
        "state",
        F.coalesce(F.col("_reward"), F.lit(float(default_reward))).alias("reward"),
        F.when(F.col("_reward").isNotNull(), F.lit("table")).otherwise(F.lit("default")).alias("source"),
    )


def _rewarded(edges: DataFrame, rewards: DataFrame | None, default_reward: float, keys=()) -> DataFrame:
    """``(*keys, antecedent, consequent, pr)`` with ``pr = p * R(consequent)``."""
    r = F.coalesce(F.col("_reward").cast("double"), F.lit(float(default_reward)))
    if rewards is None:
        r = F.lit(float(default_reward))
        with_reward = edges
    else:
        by_state = rewards.select(F.col("state").alias("consequent"), F.col("reward").alias("_reward"))
        with_reward = edges.join(by_state, "consequent", "left")
    return with_reward.select(*keys, "antecedent", "consequent", (F.col("probability") * r).alias("pr"))


# Largest level (one row per state) that is broadcast to the edges, in rows and
# in bytes of state text.
MAX_BROADCAST_STATES = 2_000_000
MAX_BROADCAST_BYTES = 100 << 20


def _below(level: DataFrame, broadcast: bool, keys=()) -> DataFrame:
    below = level.select(*keys, F.col("state").alias("consequent"), "u")
    return F.broadcast(below) if broadcast else below


def next_level(
    rewarded: DataFrame, previous: DataFrame | None, gamma: float, broadcast: bool = False, keys=()
) -> DataFrame:
    """``(state, u)``: one level of the horizon table from the level below it.

    The edges are partitioned by antecedent, so with the previous level
    broadcast the join and the ``max`` per antecedent run in one stage
    without a shuffle.
    """
    if previous is None:
        step = rewarded.select(*keys, "antecedent", F.col("pr").alias("step"))
    else:
        step = rewarded.join(_below(previous, broadcast, keys), [*keys, "consequent"], "left").select(
            *keys, "antecedent", (F.col("pr") + F.lit(float(gamma)) * F.coalesce(F.col("u"), F.lit(0.0))).alias("step")
        )
    return step.groupBy(*keys, "antecedent").agg(F.max("step").alias("u")).withColumnRenamed("antecedent", "state")


def broadcast_levels(rewarded: DataFrame, keys=()) -> bool:
    """True when a level (one row per antecedent) is small enough to broadcast; one aggregate."""
    states = rewarded.select(*keys, "antecedent").distinct()
    rows, size = states.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("antecedent")), F.lit(0))).first()
    return rows <= MAX_BROADCAST_STATES and size <= MAX_BROADCAST_BYTES


def edges_for_levels(rewarded: DataFrame, store: str | None = None, keys=()) -> tuple[DataFrame, bool]:
    """(edges bucketed for the way levels reach them, whether levels are broadcast)."""
    if broadcast_levels(rewarded, keys):
        return rewarded, True
    root = store or new_run_dir(rewarded.sparkSession, "edges")
    return write_bucketed(rewarded, root, "edges_by_consequent", [*keys, "consequent"]), False


def horizon_levels(
    rewarded: DataFrame,
    gamma: float,
    levels: int,
    store: str | None = None,
    every: int = 1,
    broadcast: bool = False,
    keys=(),
    by_antecedent: DataFrame | None = None,
) -> list[DataFrame]:
    """``[U_1, ..., U_levels]`` as ``(state, u)`` tables.

    With ``store``, every ``every``-th level and the last one are written to
    ``store/level=k``, which bounds the lineage to ``every`` levels; on a
    rerun, the highest complete level is read and the levels above it are
    computed from it.

    The first level needs no level below it, so with ``by_antecedent``, the same
    edges bucketed by antecedent, it is taken from these without a shuffle.
    """
    spark = rewarded.sparkSession
    start, previous = 0, None
    if store:
        for k in range(levels, 0, -1):
            if is_complete(spark, f"{store}/level={k}"):
                start, previous = k, spark.read.parquet(f"{store}/level={k}")
                break
    out: list[DataFrame] = [
        spark.read.parquet(f"{store}/level={k}") if is_complete(spark, f"{store}/level={k}") else previous
        for k in range(1, start)
    ] + ([previous] if start else [])
    for k in range(start + 1, levels + 1):
        edges = by_antecedent if previous is None and by_antecedent is not None else rewarded
        current = next_level(edges, previous, gamma, broadcast, keys)
        if store and (k % every == 0 or k == levels):
            current = write_table(current, f"{store}/level={k}")
        out.append(current)
        previous = current
    return out


def levels_by_discount(
    rewarded: DataFrame, by_antecedent: DataFrame, gammas: Sequence[float], levels: int, store: str, broadcast: bool = False
) -> list[DataFrame]:
    """``[U_1, ..., U_levels]`` for several discounts in one pass, as ``(state, u0, u1, ...)`` tables below ``store``.

    ``by_antecedent`` are the edges as ``prepare_edges`` wrote them: the first level needs no level
    below it, so it is taken where an antecedent's edges lie together.
    """
    names, out = [f"u{i}" for i in range(len(gammas))], []
    for k in range(1, levels + 1):
        steps = by_antecedent.select("antecedent", "pr", *[F.lit(0.0).alias(u) for u in names])
        if out:
            below = out[-1].withColumnRenamed("state", "consequent")
            steps = rewarded.join(F.broadcast(below) if broadcast else below, "consequent", "left")
        best = [F.max(F.col("pr") + F.lit(float(gamma)) * F.coalesce(u, F.lit(0.0))).alias(u) for gamma, u in zip(gammas, names)]
        out.append(write_table(steps.groupBy(F.col("antecedent").alias("state")).agg(*best), f"{store}/levels-by-discount={k}"))
    return out


def fit_folder(store: str | None, run: str | None = None, settings: tuple = ()) -> str | None:
    """The folder of one fit below ``store``: a new one, or the one of ``run`` with these settings."""
    if not store:
        return None
    name = uuid.uuid4().hex if run is None else sha256(repr((run, settings)).encode()).hexdigest()
    return f"{store}/fit-{name[:16]}"


def prepare_edges(
    edges: DataFrame,
    rewards: DataFrame | None = None,
    default_reward: float = DEFAULT_REWARD,
    store: str | None = None,
    buckets: int | None = None,
    keys=(),
) -> DataFrame:
    """Rewarded edges ``(antecedent, consequent, pr)``, written once as a table bucketed by antecedent.

    Every level reads them and takes a ``max`` per antecedent; bucketing by
    antecedent lets each level read them already partitioned, so no level
    shuffles the edges.  The table lies in ``store`` (else in a fresh folder
    below the checkpoint folder), which also cuts the lineage back to the log;
    finished edges that are there already are used as they are.  There is one
    file per bucket.  ``buckets`` defaults to ``spark.sql.shuffle.partitions``,
    at most twice the session's default parallelism (every level reads every
    bucket).
    """
    rewarded = _rewarded(edges, rewards, default_reward, keys)
    return write_bucketed(rewarded, store or new_run_dir(edges.sparkSession, "edges"), "edges", ["antecedent"], buckets)


def write_bucketed(rewarded: DataFrame, root: str, kind: str, columns: list[str], buckets: int | None = None) -> DataFrame:
    """``rewarded`` as the table ``<root>/<kind>-<buckets>`` bucketed by ``columns``; a finished one is used as it is."""
    spark = rewarded.sparkSession
    done = [name for name in list_folders(spark, root) if name.startswith(f"{kind}-") and is_complete(spark, f"{root}/{name}")]
    if done:
        return _bucketed_table(rewarded, f"{root}/{done[0]}", int(done[0].split("-")[1]), columns)
    count = buckets or min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism
    )
    folder, name = f"{root}/{kind}-{count}", f"nextitem_edges_{uuid.uuid4().hex}"
    rewarded.repartition(count, *columns).write.mode("overwrite").bucketBy(count, *columns).option("path", folder).saveAsTable(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return _bucketed_table(rewarded, folder, count, columns)


def _bucketed_table(like: DataFrame, folder: str, buckets: int, by: list[str]) -> DataFrame:
    """The table in ``folder``, bucketed by the columns ``by``, with the columns of ``like``.

    Its catalog entry is dropped at once; the returned DataFrame keeps the bucketed scan.
    """
    spark = like.sparkSession
    name = f"nextitem_edges_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{c}` {kind}" for c, kind in like.dtypes)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({', '.join(by)}) INTO {buckets} BUCKETS LOCATION '{folder}'")
    table = spark.table(name)
    table.schema  # resolves the scan while the catalog entry exists
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return table


def values_from_level(
    rewarded: DataFrame, level: DataFrame | None, gamma: float, depth: int, broadcast: bool = False, keys=()
) -> DataFrame:
    if depth <= 0:
        return rewarded.select(
            *keys, F.col("antecedent").alias("premise"), F.col("consequent").alias("conclusion"), F.lit(0.0).alias("value")
        )
    if level is None:
        return rewarded.select(
            *keys, F.col("antecedent").alias("premise"), F.col("consequent").alias("conclusion"), F.col("pr").alias("value")
        )
    return rewarded.join(_below(level, broadcast, keys), [*keys, "consequent"], "left").select(
        *keys,
        F.col("antecedent").alias("premise"),
        F.col("consequent").alias("conclusion"),
        (F.col("pr") + F.lit(float(gamma)) * F.coalesce(F.col("u"), F.lit(0.0))).alias("value"),
    )


def best_chains(
    edges: DataFrame, rewards: DataFrame | None = None, gamma: float = DEFAULT_GAMMA, depth: int = DEFAULT_DEPTH, store: str | None = None
) -> DataFrame:
    """``(premise, step, item, gain)``: the walk behind each premise's highest action value.

    The gains of a premise add up to that value.  Ties take the lowest item.  Each step joins one
    row per premise with one row per state.
    """
    store = fit_folder(store)
    rewarded = prepare_edges(edges, rewards, store=store)
    rewarded, small = edges_for_levels(rewarded, store)
    levels = horizon_levels(rewarded, gamma, depth - 1, store, 1, small)
    chain = walk = None
    for step in range(1, depth + 1):
        left = depth - step
        steps = rewarded.join(_below(levels[left - 1], small), "consequent", "left") if left else rewarded.withColumn("u", F.lit(0.0))
        value = F.col("pr") + F.lit(float(gamma)) * F.coalesce("u", F.lit(0.0))
        best = steps.groupBy(F.col("antecedent").alias("state")).agg(F.min(F.struct((-value).alias("loss"), "consequent", "pr")).alias("best"))
        at = best.withColumn("premise", F.col("state")) if walk is None else walk.select("premise", F.col("item").alias("state")).join(best, "state")
        walk = materialize(
            at.select("premise", F.lit(step).alias("step"), F.col("best.consequent").alias("item"), (F.col("best.pr") * F.lit(float(gamma) ** (step - 1))).alias("gain")),
            "chain-step",
        )
        chain = walk if chain is None else chain.union(walk)
    return chain


def fit_action_values(
    edges: DataFrame,
    rewards: DataFrame | None = None,
    gamma: float = DEFAULT_GAMMA,
    depth: int = DEFAULT_DEPTH,
    default_reward: float = DEFAULT_REWARD,
    store: str | None = None,
    every: int = 4,
    keys=(),
    run: str | None = None,
) -> DataFrame:
    """``(*keys, premise, conclusion, value)``: one row per edge of ``(*keys, antecedent, consequent, probability)``.

    ``keys`` fit several independent graphs at once (for example one per
    model version); levels and values never mix rows of different keys.

    ``run`` names the data that ``edges`` and ``rewards`` come from; a stopped
    fit that is started again with the same ``store``, ``run`` and settings
    resumes.  Without it every fit starts anew.
    """
    store = fit_folder(store, run, (gamma, default_reward, tuple(keys)))
    by_antecedent = prepare_edges(edges, rewards, default_reward, store, keys=keys)
    rewarded, small = edges_for_levels(by_antecedent, store, keys)
    levels = horizon_levels(rewarded, gamma, max(depth - 1, 0), store, every, small, keys, by_antecedent)
    return values_from_level(rewarded, levels[-1] if levels else None, gamma, depth, small, keys)


def depth_sweep(
    edges: DataFrame,
    rewards: DataFrame | None = None,
    gamma: float = DEFAULT_GAMMA,
    max_depth: int = DEFAULT_DEPTH,
    default_reward: float = DEFAULT_REWARD,
    store: str | None = None,
) -> DataFrame:
    """``(premise, conclusion, depth, value)`` for every depth limit 1..max_depth from one pass of levels."""
    store = fit_folder(store)
    rewarded = prepare_edges(edges, rewards, default_reward, store)
    rewarded, small = edges_for_levels(rewarded, store)
    levels = horizon_levels(rewarded, gamma, max_depth - 1, store, 1, small)
    # All levels of a state lie in one row, so the edges look them up once and are multiplied last.
    none = rewarded.select(F.col("antecedent").alias("state"), F.lit(0).alias("depth"), F.lit(0.0).alias("u")).limit(0)
    tagged = reduce(DataFrame.union, [lvl.select("state", F.lit(k + 2).alias("depth"), "u") for k, lvl in enumerate(levels)], none)
    by_state = tagged.groupBy(F.col("state").alias("consequent")).agg(F.map_from_entries(F.collect_list(F.struct("depth", "u"))).alias("u"))
    found = rewarded.join(F.broadcast(by_state) if small else by_state, "consequent", "left")
    per_depth = found.select("antecedent", "consequent", "pr", "u", F.explode(F.sequence(F.lit(1), F.lit(max_depth))).alias("depth"))
    return per_depth.select(
        F.col("antecedent").alias("premise"),
        F.col("consequent").alias("conclusion"),
        F.col("depth").cast("int").alias("depth"),
        F.when(F.col("depth") == 1, F.col("pr"))
        .otherwise(F.col("pr") + F.lit(float(gamma)) * F.coalesce(F.col("u")[F.col("depth")], F.lit(0.0)))
        .alias("value"),
    )


def levels_for_tolerance(max_step: float, gamma: float, tolerance: float) -> int:
    """Levels after which ``gamma * U_k`` is within ``tolerance`` of its limit.

    ``|U_k - U_inf| <= gamma^k * max_step / (1 - gamma)`` because ``max`` is
    1-Lipschitz and every step term is at most ``max_step`` in size.
    """
    if not 0.0 < gamma < 1.0:
        raise ValueError("an unbounded horizon needs 0 < gamma < 1")
    if max_step <= 0.0:
        return 1
    bound = tolerance * (1.0 - gamma) / (gamma * max_step)
    return max(1, math.ceil(math.log(bound) / math.log(gamma)))


def converged_action_values(
    edges: DataFrame,
    rewards: DataFrame | None = None,
    gamma: float = DEFAULT_GAMMA,
    default_reward: float = DEFAULT_REWARD,
    tolerance: float = 1e-12,
    store: str | None = None,
) -> DataFrame:
    """``(premise, conclusion, value)`` for an unbounded horizon, within ``tolerance`` absolute.

    The number of levels follows from the largest ``|p R|`` of the graph, one
    scalar aggregate.
    """
    store = fit_folder(store)
    rewarded = prepare_edges(edges, rewards, default_reward, store)
    max_step = rewarded.agg(F.max(F.abs("pr"))).first()[0] or 0.0
    rewarded, small = edges_for_levels(rewarded, store)
    count = levels_for_tolerance(float(max_step), gamma, tolerance)
    levels = horizon_levels(rewarded, gamma, count, store, 8, small)
    return values_from_level(rewarded, levels[-1], gamma, 2, small)


def state_values(
    edges: DataFrame,
    rewards: DataFrame | None = None,
    gamma: float = DEFAULT_GAMMA,
    depth: int = DEFAULT_DEPTH,
    default_reward: float = DEFAULT_REWARD,
    store: str | None = None,
) -> DataFrame:
    """``(state, value)``: ``R(state) + W_1(state)`` for every state of the graph."""
    store = fit_folder(store)
    rewarded = prepare_edges(edges, rewards, default_reward, store)
    rewarded, small = edges_for_levels(rewarded, store)
    levels = horizon_levels(rewarded, gamma, max(depth - 1, 0), store, 4, small)
    states = (
        rewarded.select(F.col("antecedent").alias("state"))
        .union(rewarded.select(F.col("consequent").alias("state")))
        .distinct()
    )
    if rewards is not None:
        given = rewards.select("state", F.col("reward").cast("double").alias("_reward"))
        states = states.join(given, "state", "left")
    else:
        states = states.withColumn("_reward", F.lit(None).cast("double"))
    reward = F.coalesce(F.col("_reward"), F.lit(float(default_reward)))
    if not levels:
        return states.select("state", (reward + F.lit(0.0)).alias("value"))
    return states.join(levels[-1], "state", "left").select(
        "state", (reward + F.lit(float(gamma)) * F.coalesce(F.col("u"), F.lit(0.0))).alias("value")
    )


def path_values(
    probes: DataFrame,
    edges: DataFrame,
    rewards: DataFrame | None = None,
    gamma: float = DEFAULT_GAMMA,
    depth_limit: int = DEFAULT_DEPTH,
    default_reward: float = DEFAULT_REWARD,
    store: str | None = None,
) -> DataFrame:
    """Adds ``value`` to probes ``(state, probability, depth)``: the best walk that enters
    ``state`` with ``probability`` at ``depth``.

    ``value = probability * gamma^depth * R(state) + W_{depth+1}(state)``, and 0 from the
    depth limit on; ``W_{d}`` is ``gamma^d`` times level ``depth_limit - d`` of the horizon table.
    """
    store = fit_folder(store)
    rewarded = prepare_edges(edges, rewards, default_reward, store)
    rewarded, small = edges_for_levels(rewarded, store)
    levels = horizon_levels(rewarded, gamma, max(depth_limit - 1, 0), store, 1, small)
    spark = probes.sparkSession
    tagged = [lvl.select("state", "u", F.lit(k + 1).alias("_level")) for k, lvl in enumerate(levels)]
    by_level = tagged[0] if tagged else spark.createDataFrame([], "state string, u double, _level int")
    for t in tagged[1:]:
        by_level = by_level.unionByName(t)
    if rewards is not None:
        given = rewards.select("state", F.col("reward").cast("double").alias("_reward"))
        probes = probes.join(given, "state", "left")
    else:
        probes = probes.withColumn("_reward", F.lit(None).cast("double"))
    reward = F.coalesce(F.col("_reward"), F.lit(float(default_reward)))
    with_level = probes.withColumn("_level", F.lit(depth_limit) - F.col("depth") - 1)
    joined = with_level.join(by_level, ["state", "_level"], "left")
    step = F.col("probability") * F.pow(F.lit(float(gamma)), F.col("depth")) * reward
    onward = F.pow(F.lit(float(gamma)), F.col("depth") + 1) * F.coalesce(F.col("u"), F.lit(0.0))
    value = F.when(F.col("depth") >= depth_limit, F.lit(0.0)).otherwise(step + onward)
    return joined.withColumn("value", value).drop("_reward", "_level", "u")


def observed_action_values(
    kept: DataFrame,
    rewards: DataFrame,
    gamma: float = DEFAULT_GAMMA,
    steps: int = DEFAULT_DEPTH,
    default_reward: float = DEFAULT_REWARD,
    block: int = SEQ_BLOCK,
) -> DataFrame:
    """``(premise, conclusion, occurrences, value)``: what transactions went on to earn after each step.

    A step's return is the discounted sum of the rewards of the next ``steps``
    items, the first undiscounted; ``value`` is its mean.  Copies of a line and
    equal items directly after each other count once.  A long transaction is cut
    into blocks of ``block`` values of ``seq``, which are summed up apart.
    """
    by_item = rewards.select(F.col("state").alias("consequent"), F.coalesce(F.col("reward").cast("double"), F.lit(float(default_reward))).alias("reward"))
    taken = drop_self_transitions(adjacent_pairs(kept, distinct_lines=True, block=block)).join(by_item, "consequent", "left")
    taken = taken.select("transactID", F.floor(F.col("seq") / F.lit(block)).alias("_block"), "seq", "antecedent", "consequent", F.coalesce("reward", F.lit(float(default_reward))).alias("reward"))
    # The last steps of a block also earn the rewards of the first ones after it.
    ahead = max(steps - 1, 1)
    first = F.slice(F.array_sort(F.collect_list(F.struct("seq", "reward"))), 1, ahead)
    next_blocks = Window.partitionBy("transactID").orderBy("_block").rowsBetween(1, ahead)
    later = taken.groupBy("transactID", "_block").agg(first.alias("_first")).withColumn("_later", F.flatten(F.collect_list("_first").over(next_blocks)))
    later = later.select("transactID", "_block", F.explode(F.slice("_later", 1, ahead)).alias("_step")).select("transactID", "_block", "_step.*")
    in_order = Window.partitionBy("transactID", "_block").orderBy("seq")
    earned = sum((F.coalesce(F.lead("reward", j).over(in_order), F.lit(0.0)) * F.lit(float(gamma) ** j) for j in range(1, steps)), F.col("reward"))
    walks = taken.unionByName(later, allowMissingColumns=True).select("antecedent", "consequent", earned.alias("_earned"))
    return walks.where(F.col("antecedent").isNotNull()).groupBy(F.col("antecedent").alias("premise"), F.col("consequent").alias("conclusion")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.avg("_earned").alias("value")
    )


def select_action(values: DataFrame, order: Column) -> DataFrame:
    """``(premise, conclusion, value)``: per premise, the action that comes first in ``order``.

    ``order`` is any expression over the action's columns (smallest first);
    ties go to the lowest conclusion.
    """
    chosen = F.min_by(F.struct("conclusion", "value"), F.struct(order, F.col("conclusion")))
    return (
        values.groupBy("premise")
        .agg(chosen.alias("_c"))
        .select("premise", F.col("_c.conclusion").alias("conclusion"), F.col("_c.value").alias("value"))
    )


def greedy_action(values: DataFrame) -> DataFrame:
    """``(premise, conclusion, value)``: the highest-valued action, ties to the lowest conclusion."""
    return select_action(values, -F.col("value"))


def premise_action_summary(values: DataFrame) -> DataFrame:
    """``(premise, actions, best_value, worst_value, mean_value)`` per premise."""
    return values.groupBy("premise").agg(
        F.count(F.lit(1)).alias("actions"),
        F.max("value").alias("best_value"),
        F.min("value").alias("worst_value"),
        F.avg("value").alias("mean_value"),
    )
