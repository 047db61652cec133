"""Refits after new data equal full fits and compute fewer states; block-wise plans equal plain ones."""

from __future__ import annotations

import random
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from nextitem.operators import indexing, log_stats, policy, refits, values
from nextitem.workspace import write_table
from tests.helpers import difference, spark_rows

EDGES = "antecedent string, consequent string, probability double"


def chains(spark, replaced=()):
    """Twenty chains of six items; the edges in ``replaced`` stand for those of the same antecedents."""
    rows = {(f"c{c}-{i}", f"c{c}-{i + 1}"): 1.0 for c in range(20) for i in range(5)}
    for a, c, p in replaced:
        rows = {edge: q for edge, q in rows.items() if edge[0] != a}
        if c is not None:
            rows[a, c] = p
    return spark.createDataFrame([(a, c, p) for (a, c), p in rows.items()], EDGES)


@pytest.mark.parametrize("bound", [None, 0])
def test_a_refit_equals_a_full_fit_and_computes_fewer_states(spark, monkeypatch, bound):
    if bound is not None:
        monkeypatch.setattr(values, "MAX_BROADCAST_BYTES", bound)
        monkeypatch.setattr(indexing, "MAX_BROADCAST_BYTES", bound)
    root = tempfile.mkdtemp(prefix="run-")
    rewards = spark.createDataFrame([("c1-5", 4.0), ("c2-5", -1.0), ("c3-1", None)], "state string, reward double")
    refits.refit_action_values(chains(spark), rewards, f"{root}/monday", depth=5)
    # One edge changes, one state loses all its edges, and a new state appears.
    later = chains(spark, [("c1-4", "c1-5", 0.5), ("c2-3", None, 0.0), ("new", "c1-3", 1.0)])
    refitted = spark_rows(refits.refit_action_values(later, rewards, f"{root}/tuesday", f"{root}/monday", depth=5))
    full = spark_rows(values.fit_action_values(later, rewards, depth=5))
    assert sorted(refitted) == sorted(full) and len(full) == 100
    computed = lambda k: {r.state for r in refits.computed_states(spark, f"{root}/tuesday", k).collect()}
    assert computed(1) == {"c1-4", "c2-3", "new"}
    assert computed(2) == {"c1-4", "c2-3", "new", "c1-3", "c2-2"}
    assert len(computed(4)) < 12
    # The same data again changes no state at all.
    refits.refit_action_values(later, rewards, f"{root}/again", f"{root}/tuesday", depth=5)
    assert all(refits.computed_states(spark, f"{root}/again", k).isEmpty() for k in range(1, 5))


def test_a_refit_may_look_deeper_than_the_earlier_one(spark):
    root = tempfile.mkdtemp(prefix="run-")
    refits.refit_action_values(chains(spark), None, f"{root}/a", depth=2)
    later = chains(spark, [("c1-4", "c1-0", 0.25)])
    deeper = spark_rows(refits.refit_action_values(later, None, f"{root}/b", f"{root}/a", depth=6))
    assert sorted(deeper) == sorted(spark_rows(values.fit_action_values(later, depth=6)))
    with pytest.raises(ValueError, match="no earlier fit"):
        refits.refit_action_values(later, None, f"{root}/c", f"{root}/missing", depth=2)


@pytest.mark.parametrize("steps", [1, 2, 10])
def test_returns_across_blocks_match_a_plain_sum(spark, steps):
    draw = random.Random(4)
    rows = [(seq, draw.choice(["T1", "T1", "T2", None]), draw.choice("ABC")) for seq in range(0, 400, 3)]
    kept = spark.createDataFrame([r for r in rows if r[1]] * 2, "seq bigint, transactID string, itemID string")
    rewards = spark.createDataFrame([("A", 3.0), ("B", None)], "state string, reward double")
    returns = defaultdict(list)
    for name in ("T1", "T2"):
        items = [item for _, t, item in rows if t == name]
        items = [x for i, x in enumerate(items) if i == 0 or items[i - 1] != x]
        worth = [3.0 if x == "A" else 1.0 for x in items]
        for i in range(len(items) - 1):
            returns[items[i], items[i + 1]].append(sum(r * 0.5**j for j, r in enumerate(worth[i + 1 : i + 1 + steps])))
    expected = [(a, c, len(found), sum(found) / len(found)) for (a, c), found in returns.items()]
    for block in (7, 40, 1 << 16):
        got = spark_rows(values.observed_action_values(kept, rewards, steps=steps, block=block))
        assert difference(got, expected) is None, difference(got, expected)


def test_reach_without_broadcasts_matches_a_plain_walk(spark, monkeypatch):
    draw = random.Random(5)
    edges = {(f"s{draw.randrange(60)}", f"s{draw.randrange(60)}") for _ in range(90)}
    edges = {(a, b) for a, b in edges if a != b}
    after = defaultdict(set)
    for a, b in edges:
        after[a].add(b)
    expected = []
    for state in list(after):
        seen, edge = set(), {state}
        for _ in range(3):
            edge = {b for a in edge for b in after.get(a, ())}
            seen |= edge
        expected.append((state, len(after[state]), len(seen - {state})))
    counts = spark.createDataFrame([(a, b, 1) for a, b in edges], "antecedent string, consequent string, frequency bigint")
    assert sorted(spark_rows(log_stats.reachable_states(counts, 3))) == sorted(expected)
    monkeypatch.setattr(indexing, "MAX_BROADCAST_BYTES", 0)
    assert sorted(spark_rows(log_stats.reachable_states(counts, 3))) == sorted(expected)


def test_baskets_get_no_item_twice(spark):
    model = spark.createDataFrame([("A", f"i{n}", float(n)) for n in range(9)] + [("A", "i8", 0.0), ("A", "#END#", 4.5)], "premise string, conclusion string, value double")
    rows = [(n, "T", f"i{n}") for n in (8, 6, 4, 3)] + [(10, "T", "A"), (11, "U", "A"), (12, "V", "Z")]
    kept = spark.createDataFrame(rows * 2, "seq bigint, transactID string, itemID string")
    got = policy.basket_next_items(kept, model, 3).groupBy("transactID").agg(F.sort_array(F.collect_list(F.struct("rank", "item"))).alias("items")).collect()
    assert {r.transactID: [i.item for i in r["items"]] for r in got} == {"T": ["i7", "i5", "#END#"], "U": ["i8", "i7", "i6"]}


def test_reach_sets_are_dealt_out_and_not_written(spark, tmp_path, monkeypatch):
    draw = random.Random(6)
    after = {state: draw.sample([s for s in range(1500) if s != state], 4) for state in range(1500)}
    expected = []
    for state in after:
        seen, edge = set(), {state}
        for _ in range(4):
            edge = {b for a in edge for b in after[a]}
            seen |= edge
        expected.append((f"s{state}", 4, len(seen - {state})))
    counts = spark.createDataFrame([(f"s{a}", f"s{b}", 1) for a in after for b in after[a]], "antecedent string, consequent string, frequency bigint")
    monkeypatch.setattr(log_stats, "materialize", lambda df, name: write_table(df, f"{tmp_path}/{name}"))
    monkeypatch.setattr(log_stats, "REACH_WORDS", 2, raising=False)
    for bound in (1 << 30, 0):
        monkeypatch.setattr(log_stats, "MAX_REACH_BYTES", bound, raising=False)
        assert sorted(spark_rows(log_stats.reachable_states(counts))) == sorted(expected)
    written = sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
    assert written < 40 * counts.count()
