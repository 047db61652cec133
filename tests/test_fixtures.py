"""Expected behaviour on small hand-made tables, plus edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from nextitem.operators import policy, transitions, values

LOG_SCHEMA = "seq bigint, transactID string, itemID string, transType string"


def _pairs_counts(spark, sequences: dict[str, list[str]], end_state=None):
    rows = []
    seq = 0
    for transaction, items in sequences.items():
        for item in items:
            seq += 1
            rows.append((seq, transaction, item))
    kept = spark.createDataFrame(rows, "seq bigint, transactID string, itemID string")
    counts = transitions.transition_counts(transitions.adjacent_pairs(kept, end_state=end_state))
    return {(r.antecedent, r.consequent): r.frequency for r in counts.collect()}


def test_filter_keeps_sale_lines_of_real_items(spark):
    log = spark.createDataFrame(
        [(1, "trans1", "A", "-1"), (2, "trans1", "B", "-1"), (3, "trans1", "__Z", "-1"),
         (4, "trans1", "C", "-1"), (5, "trans1", "C", "1")],
        LOG_SCHEMA,
    )
    kept = transitions.filter_log(log)
    assert kept.count() == 3
    assert kept.columns == ["seq", "transactID", "itemID"]


def test_filter_text_rules(spark):
    log = spark.createDataFrame(
        [(1, "t", "_A", "-1"), (2, "t", "A", "-1.0"), (3, "t", "A", None), (4, "t", "A", " -1"),
         (5, "t", None, "-1"), (6, None, "A", "-1"), (7, "t", "AB", "-1"), (8, "t", "", "-1")],
        LOG_SCHEMA,
    )
    kept = sorted(r.seq for r in transitions.filter_log(log).collect())
    assert kept == [1, 7, 8]


def test_pair_counts_without_and_with_end_markers(spark):
    sequences = {"trans1": ["A", "A", "B", "C"], "trans2": ["A", "B", "D"]}
    assert _pairs_counts(spark, sequences) == {("A", "B"): 2, ("B", "C"): 1, ("B", "D"): 1}
    with_end = _pairs_counts(spark, sequences, end_state="#END#")
    assert with_end == {("A", "B"): 2, ("B", "C"): 1, ("B", "D"): 1, ("C", "#END#"): 1, ("D", "#END#"): 1}


def test_pair_count_edge_cases(spark):
    assert _pairs_counts(spark, {"t": ["A", "B", "A", "B"]}) == {("A", "B"): 2, ("B", "A"): 1}
    assert _pairs_counts(spark, {"t": ["A", "A"]}) == {}
    assert _pairs_counts(spark, {"t": ["A", "A"]}, end_state="#END#") == {("A", "#END#"): 1}
    assert _pairs_counts(spark, {"t": ["A"]}) == {}


def test_filtering_comes_before_pairing(spark):
    log = spark.createDataFrame([(1, "t", "A", "-1"), (2, "t", "__Z", "-1"), (3, "t", "B", "-1")], LOG_SCHEMA)
    counts = transitions.counts_from_log(log.withColumn("ts", F.lit(None).cast("timestamp_ntz")))
    assert [(r.antecedent, r.consequent, r.frequency) for r in counts.collect()] == [("A", "B", 1)]


def test_repeated_lines_change_no_count(spark):
    rows = [(1, "t", "A"), (1, "t", "A"), (2, "t", "B"), (3, "t", "C"), (3, "t", "C")]
    kept = spark.createDataFrame(rows, "seq bigint, transactID string, itemID string")
    counts = transitions.transition_counts(transitions.adjacent_pairs(kept))
    assert sorted((r.antecedent, r.consequent, r.frequency) for r in counts.collect()) == [("A", "B", 1), ("B", "C", 1)]
    assert transitions.self_transition_counts(kept).count() == 0


def test_probabilities_exactly(spark):
    counts = spark.createDataFrame(
        [("A", "B", 50), ("A", "C", 35), ("A", "D", 15), ("B", "D", 9999), ("B", "E", 1)],
        "antecedent string, consequent string, frequency bigint",
    )
    got = {(r.antecedent, r.consequent): r.probability for r in transitions.transition_probabilities(counts).collect()}
    assert got == {("A", "B"): 0.5, ("A", "C"): 0.35, ("A", "D"): 0.15, ("B", "D"): 0.9999, ("B", "E"): 0.0001}


GRAPH = [("A", "B", 0.5), ("A", "C", 0.35), ("A", "D", 0.15), ("B", "D", 0.9999), ("B", "E", 0.0001),
         ("C", "F", 1.0), ("D", "E", 1.0), ("F", "G", 1.0), ("G", "H", 1.0), ("H", "I", 1.0)]
REWARDS = [("A", 5.0), ("B", 10.0), ("C", 15.0), ("D", 1.0), ("E", 10.0), ("F", 2.0), ("G", 1.0), ("H", 3.0), ("I", 1.0)]


@pytest.fixture()
def graph(spark):
    return spark.createDataFrame(GRAPH, "antecedent string, consequent string, probability double")


def test_action_values_with_rewards(spark, graph):
    rewards = spark.createDataFrame(REWARDS, "state string, reward double")
    got = {(r.premise, r.conclusion): r.value for r in values.fit_action_values(graph, rewards, 0.5, 4).collect()}
    assert len(got) == 10
    assert got[("A", "B")] == 7.99995
    assert got[("A", "C")] == 6.875
    assert got[("C", "F")] == 3.375
    expected = {("A", "D"): 5.15, ("B", "D"): 5.9999, ("B", "E"): 0.001, ("D", "E"): 10.0,
                ("F", "G"): 2.75, ("G", "H"): 3.5, ("H", "I"): 1.0}
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-12)


def test_action_values_without_rewards(spark, graph):
    got = {(r.premise, r.conclusion): r.value for r in values.fit_action_values(graph, None, 0.5, 4).collect()}
    expected = {("A", "B"): 1.2499500000000001, ("A", "C"): 1.225, ("A", "D"): 0.65, ("B", "D"): 1.4999,
                ("B", "E"): 0.0001, ("C", "F"): 1.875, ("D", "E"): 1.0, ("F", "G"): 1.75, ("G", "H"): 1.5,
                ("H", "I"): 1.0}
    for key, value in expected.items():
        assert got[key] == pytest.approx(value, rel=1e-12)


def test_cycle_values_by_depth(spark):
    cycle = spark.createDataFrame([("A", "B", 1.0), ("B", "A", 1.0)], "antecedent string, consequent string, probability double")
    for depth, value in ((0, 0.0), (1, 1.0), (4, 1.875)):
        got = [r.value for r in values.fit_action_values(cycle, None, 0.5, depth).collect()]
        assert got == [value, value]


def test_negative_continuation_is_not_clamped(spark):
    chain = spark.createDataFrame([("A", "B", 1.0), ("B", "C", 1.0)], "antecedent string, consequent string, probability double")
    rewards = spark.createDataFrame([("C", -4.0)], "state string, reward double")
    got = {(r.premise, r.conclusion): r.value for r in values.fit_action_values(chain, rewards, 0.5, 2).collect()}
    assert got == {("A", "B"): -1.0, ("B", "C"): -4.0}


def test_greedy_pick(spark):
    table = spark.createDataFrame([("s", "A", 0.2), ("s", "B", 0.7), ("s", "A", 0.1)], "premise string, conclusion string, value double")
    assert [tuple(r) for r in values.greedy_action(table).collect()] == [("s", "B", 0.7)]


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id bigint, state string, amount int")


def test_greedy_recommendation_order_and_no_padding(spark):
    model = spark.createDataFrame([("X", "A", 0.1), ("X", "B", 0.2), ("X", "C", 0.3)], "premise string, conclusion string, value double")
    out = policy.epsilon_greedy(_requests(spark, [(1, "X", 3), (2, "X", 5), (3, "Y", 3), (4, "X", 0), (5, None, 2)]), model, epsilon=0.0)
    got = sorted((r.request_id, r.slot, r.item) for r in out.collect())
    assert got == [(1, 1, "C"), (1, 2, "B"), (1, 3, "A"), (2, 1, "C"), (2, 2, "B"), (2, 3, "A")]


def test_ties_rank_lower_conclusion_first(spark):
    model = spark.createDataFrame([("X", "B", 0.5), ("X", "A", 0.5)], "premise string, conclusion string, value double")
    got = [r.conclusion for r in policy.rank_actions(model).orderBy("rank").collect()]
    assert got == ["A", "B"]


def test_exploration_rate_matches_the_policy(spark):
    letters = "ABCDEFGHIJ"
    rows = [("X", c, round(0.10 - 0.01 * i, 2)) for i, c in enumerate(letters)] + [("X", "FOO", 0.0001), ("X", "BAR", 0.0001)]
    rows += [(c, "X", 1.0) for c in [*letters, "FOO", "BAR"]]
    model = spark.createDataFrame(rows, "premise string, conclusion string, value double").where(F.col("premise") != "X").unionByName(
        spark.createDataFrame(rows[:12], "premise string, conclusion string, value double"))
    requests = _requests(spark, [(i, "X", 10) for i in range(3000)])
    out = policy.epsilon_greedy(requests, model, seed=7, epsilon=0.1).toPandas()
    share = out["item"].isin(["FOO", "BAR", "X"]).mean()
    assert abs(share - 0.1 * (1 - (10 / 13) ** 10)) < 0.01


def test_draws_respect_the_greedy_list(spark):
    pool = spark.createDataFrame([("A", 0), ("B", 1), ("C", 2)], "premise string, pool_index bigint")
    all_used = spark.createDataFrame([(r, s, c) for r in range(50) for s, c in ((1, "A"), (2, "B"), (3, "C"))],
                                     "request_id bigint, slot int, item string")
    drawn = policy.random_unused_states(all_used, pool, seed=1, epsilon=1.0).collect()
    assert len(drawn) == 150 and all(r.drawn is None and r.attempt is None for r in drawn)
    two_used = spark.createDataFrame([(r, s, c) for r in range(50) for s, c in ((1, "B"), (2, "C"))],
                                     "request_id bigint, slot int, item string")
    drawn = policy.random_unused_states(two_used, pool, seed=1, epsilon=1.0).collect()
    assert {r.drawn for r in drawn} <= {"A", None}
    assert sum(r.drawn == "A" for r in drawn) >= 95


def test_pool_index_is_dense_and_ordered_by_md5(spark):
    import hashlib

    names = [f"P{i:04d}" for i in range(600)] + ["a,b", 'q"q', "line\nbreak", " pad "]
    model = spark.createDataFrame([(n, "X", 1.0) for n in names], "premise string, conclusion string, value double")
    got = {r.premise: r.pool_index for r in policy.state_catalog(model).collect()}
    expected = {n: i for i, n in enumerate(sorted(names, key=lambda n: (hashlib.md5(n.encode()).hexdigest(), n.encode())))}
    assert got == expected


def test_model_value_parsing(spark):
    texts = ["1.5", " 2 ", "8.19E-4", "-3", "", None, "NaN", "n/a", "0,12", "1e400", ".5", "\t7\t"]
    model = spark.createDataFrame([("P", f"C{i}", t) for i, t in enumerate(texts)], "premise string, conclusion string, value string")
    got = {r.conclusion: r.value for r in policy.valid_model(model).collect()}
    assert got == {"C0": 1.5, "C1": 2.0, "C2": 8.19e-4, "C3": -3.0, "C10": 0.5, "C11": 7.0}


def test_path_value_probe(spark, graph):
    rewards = spark.createDataFrame(REWARDS, "state string, reward double")
    probes = spark.createDataFrame([("F", 1.0, 0), ("F", 1.0, 4), ("I", 0.5, 1)], "state string, probability double, depth int")
    got = {(r.state, r.depth): r.value for r in values.path_values(probes, graph, rewards, 0.5, 4).collect()}
    assert got == {("F", 0): 3.375, ("F", 4): 0.0, ("I", 1): 0.25}


def test_discounted_step_and_policy_order(spark, graph):
    steps = values.discounted_rewards(graph, None, 0.5, 3).where("antecedent = 'A' AND consequent = 'B'")
    assert sorted((r.depth, r.step_value) for r in steps.collect()) == [(0, 0.5), (1, 0.25), (2, 0.125)]
    table = spark.createDataFrame([("s", "A", 0.2), ("s", "B", 0.7), ("s", "C", 0.2)], "premise string, conclusion string, value double")
    lowest = values.select_action(table, F.col("value"))
    assert [tuple(r) for r in lowest.collect()] == [("s", "A", 0.2)]
