"""Fits that share a store stay apart, a stopped fit goes on from its edges, and every way of joining agrees."""

from __future__ import annotations

import datetime
import os
import random
import tempfile

from pyspark.sql import functions as F

from nextitem.operators import indexing, policy, transitions, values
from nextitem.workspace import list_folders
from tests.helpers import difference, spark_rows

EDGES = "antecedent string, consequent string, probability double"


def test_a_named_fit_resumes_without_its_edges(spark):
    store = tempfile.mkdtemp(prefix="run-")
    edges = spark.createDataFrame([("A", "B", 1.0), ("B", "A", 1.0)], EDGES)
    whole = spark_rows(values.fit_action_values(edges, depth=5, store=store, every=1, run="monday"))
    # Edges that can't be the same show that the finished ones are read.
    resumed = spark_rows(values.fit_action_values(edges.limit(0), depth=5, store=store, every=1, run="monday"))
    assert difference(resumed, whole) is None and len(whole) == 2
    assert values.fit_action_values(edges.limit(0), depth=5, store=store, run="tuesday").isEmpty()
    assert len(list_folders(spark, store)) == 2


def test_timestamps_order_lines(spark):
    at = lambda minute: datetime.datetime(2026, 2, 2, 9, minute)
    lines = spark.createDataFrame([("T", "B", at(2)), ("T", "A", at(1)), ("T", "C", at(3))], "transactID string, itemID string, ts timestamp_ntz")
    pairs = transitions.adjacent_pairs(lines, order="ts").select("antecedent", "consequent")
    assert sorted(spark_rows(pairs)) == [("A", "B"), ("B", "C")]


def test_blocks_and_copies_do_not_change_pairs(spark):
    rows = [(i, "T", f"I{i % 3}") for i in range(20)] + [(4, "T", "I1")] * 2
    lines = spark.createDataFrame(rows, "seq bigint, transactID string, itemID string")
    blocks = spark_rows(transitions.adjacent_pairs(lines, end_state="#END#", block=3))
    assert difference(blocks, spark_rows(transitions.adjacent_pairs(lines, end_state="#END#"))) is None
    assert len(blocks) == 22


def test_serving_without_broadcasts_gives_the_same(spark, monkeypatch):
    model = spark.createDataFrame([("A", c, float(v)) for v, c in enumerate("BCDE")] + [("B", "A", 1.0)], "premise string, conclusion string, value double")
    requests = spark.createDataFrame([(1, "A", 3), (2, "A", 9), (3, "B", 2), (4, "X", 1), (5, None, 1), (6, "A", 0)], "request_id bigint, state string, amount int")
    small = spark_rows(policy.greedy_slots(requests, model))
    monkeypatch.setattr(indexing, "MAX_BROADCAST_BYTES", 0)
    assert difference(spark_rows(policy.greedy_slots(requests, model)), small) is None
    assert sorted(small)[:3] == [(1, 1, "E"), (1, 2, "D"), (1, 3, "C")] and len(small) == 8


def test_every_fit_is_the_same_without_broadcast_levels(spark, monkeypatch):
    draw = random.Random(3)
    pairs = sorted({(f"s{draw.randrange(40)}", f"s{draw.randrange(40)}") for _ in range(300)})
    edges = spark.createDataFrame([(a, c, draw.randint(1, 8) / 8) for a, c in pairs if a != c], EDGES)
    rewards = spark.createDataFrame([(f"s{i}", float(draw.randint(-3, 9))) for i in range(0, 40, 2)], "state string, reward double")
    keyed = edges.withColumn("model", F.lit(1)).union(edges.withColumn("model", F.lit(2)).where("antecedent > 's2'")).select("model", *edges.columns)
    probes = spark.createDataFrame([("s1", 0.5, 0), ("s2", 1.0, 3), ("none", 1.0, 4)], "state string, probability double, depth int")
    fits = {
        "fit": lambda: values.fit_action_values(edges, rewards, depth=5),
        "keyed": lambda: values.fit_action_values(keyed, rewards, depth=4, keys=("model",)),
        "sweep": lambda: values.depth_sweep(edges, rewards, max_depth=4),
        "one depth": lambda: values.depth_sweep(edges, rewards, max_depth=1),
        "states": lambda: values.state_values(edges, rewards, depth=4),
        "probes": lambda: values.path_values(probes, edges, rewards, depth_limit=5),
        "chains": lambda: values.best_chains(edges, rewards, depth=4),
    }
    small = {name: spark_rows(fit()) for name, fit in fits.items()}
    monkeypatch.setattr(values, "MAX_BROADCAST_BYTES", 0)
    for name, fit in fits.items():
        assert difference(spark_rows(fit()), small[name]) is None, name


def test_large_levels_come_to_the_edges(spark, monkeypatch):
    """Beyond the broadcast bound, the edges are read in buckets and only levels and maxima are shuffled."""
    monkeypatch.setattr(values, "MAX_BROADCAST_STATES", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        edges = spark.createDataFrame([(f"s{i}", f"s{(i * 7 + j) % 50}", 0.5) for i in range(50) for j in range(2)], EDGES)
        prepared, small = values.edges_for_levels(values.prepare_edges(edges))
        level = values.horizon_levels(prepared, 0.5, 2, broadcast=small)[-1]
        plan = level._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert not small and "SortMergeJoin" in plan
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert shuffles and all("hashpartitioning(antecedent" in line or "hashpartitioning(consequent" not in line or "state" in line for line in shuffles)
    join = plan[plan.index("SortMergeJoin") :]
    edge_side = join[: join.index("Scan parquet")]
    assert "Exchange" not in edge_side


def test_first_level_needs_no_shuffle_beyond_the_broadcast_bound(spark, monkeypatch):
    monkeypatch.setattr(values, "MAX_BROADCAST_STATES", 0)
    edges = spark.createDataFrame([("A", "B", 0.75), ("A", "C", 0.25), ("B", "A", 1.0)], EDGES)
    by_antecedent = values.prepare_edges(edges)
    prepared, small = values.edges_for_levels(by_antecedent)
    first = values.horizon_levels(prepared, 0.5, 1, broadcast=small, by_antecedent=by_antecedent)[0]
    assert not small and "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    assert sorted(spark_rows(first)) == [("A", 0.75), ("B", 1.0)]


def test_draws_from_a_pool_too_large_to_broadcast(spark):
    model = spark.createDataFrame([(f"s{i}", f"s{(i + j) % 12}", float(j)) for i in range(12) for j in range(1, 5)], "premise string, conclusion string, value double")
    requests = spark.createDataFrame([(i, f"s{i % 13}", i % 6) for i in range(400)], "request_id bigint, state string, amount int")
    slots, pool = policy.greedy_slots(requests, model), policy.state_catalog(model)
    drawn = lambda max_pool: spark_rows(policy.with_draws(slots, pool, epsilon=0.5, attempts=2, max_pool=max_pool).select("request_id", "slot", "item", "explore", "attempt", "drawn"))
    small = drawn(100)
    assert difference(drawn(0), small) is None
    assert any(row[4] == 2 for row in small) and any(row[3] and row[5] is None for row in small)
