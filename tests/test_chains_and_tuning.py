"""Best chains and tuned settings against a plain recursion over the same log; repeated loads of a log."""

from __future__ import annotations

import math
import tempfile
from functools import cache

import duckdb
import pytest

from nextitem.operators import values
from nextitem.plans import jobs
from nextitem.workspace import is_complete
from tests.helpers import difference, spark_rows

PAIRS = """
WITH k AS (SELECT DISTINCT seq, transactID AS t, itemID AS a, ts FROM read_parquet('{0}/translog.parquet')
  WHERE transactID IS NOT NULL AND NOT starts_with(itemID, '__') AND transType = '-1' AND {1}),
p AS (SELECT a, lead(a) OVER (PARTITION BY t ORDER BY seq) AS c FROM k)
SELECT a, c, count(*) FROM p WHERE a <> c GROUP BY ALL
"""


def pair_counts(folder, part="true"):
    return {(a, c): n for a, c, n in duckdb.sql(PAIRS.format(folder, part)).fetchall()}


def reward_of(folder):
    given = dict(duckdb.sql(f"SELECT state, reward FROM read_parquet('{folder}/rewards.parquet') WHERE reward IS NOT NULL").fetchall())
    return lambda item: given.get(item, 1.0)


def solver(counts, reward, gamma, depth):
    """best(x, d): the highest value of a walk from x after d steps, as (value, next item, gain)."""
    after = {}
    for (a, c), n in counts.items():
        after.setdefault(a, []).append((c, n))
    share = {a: [(c, n / sum(m for _, m in then)) for c, n in then] for a, then in after.items()}

    @cache
    def best(x, d):
        if d >= depth or x not in share:
            return 0.0, None, 0.0
        options = [(p * gamma**d * reward(c) + best(c, d + 1)[0], c, p * gamma**d * reward(c)) for c, p in share[x]]
        return min(options, key=lambda o: (-o[0], o[1].encode()))

    return share, best


def test_chains_explain_the_best_next_item(spark, small_tables):
    share, best = solver(pair_counts(small_tables), reward_of(small_tables), 0.5, 10)
    expected = []
    for premise in share:
        at = premise
        for step in range(1, 11):
            _, item, gain = best(at, step - 1)
            if item is None:
                break
            expected.append((premise, step, item, gain))
            at = item
    got = spark_rows(jobs.explain_greedy_actions(spark, small_tables))
    assert difference(got, expected) is None, difference(got, expected)


def test_tuning_scores_every_setting_and_writes_the_best_model(spark, small_tables):
    cut, reward = "TIMESTAMP '2026-02-23'", reward_of(small_tables)
    before, after = pair_counts(small_tables, f"ts < {cut}"), pair_counts(small_tables, f"ts >= {cut}")
    expected = []
    for gamma in jobs.TUNED_GAMMAS:
        for depth in jobs.TUNED_DEPTHS:
            share, best = solver(before, reward, gamma, depth)
            value = lambda c, p: p * reward(c) + best(c, 1)[0]
            top = {a: {c for c, _ in sorted(then, key=lambda o: (-value(*o), o[0].encode()))[:3]} for a, then in share.items()}
            hits = [(c, n) for (a, c), n in after.items() if c in top.get(a, ())]
            expected.append((gamma, depth, sum(n for _, n in hits), math.fsum(n * reward(c) for c, n in hits)))
    chosen = min(expected, key=lambda r: (-r[3], r[1], r[0]))
    path = tempfile.mkdtemp(prefix="run-") + "/model"
    got = spark_rows(jobs.tune_gamma_and_depth(spark, small_tables, model_path=path))
    assert difference(got, [(*r, r is chosen) for r in expected]) is None
    assert is_complete(spark, path) and spark.read.parquet(path).count() == len(pair_counts(small_tables))


@pytest.mark.parametrize("most_states", [0, 100])
def test_one_pass_of_levels_serves_all_discounts(spark, monkeypatch, most_states):
    monkeypatch.setattr(values, "MAX_BROADCAST_STATES", most_states)
    edges = spark.createDataFrame([("A", "B", 0.75), ("A", "C", 0.25), ("B", "A", 1.0), ("C", "B", 0.5), ("C", "D", 0.5)], "antecedent string, consequent string, probability double")
    by_antecedent = values.prepare_edges(edges)
    prepared, small = values.edges_for_levels(by_antecedent)
    assert small == (most_states > 0)
    together = values.levels_by_discount(prepared, by_antecedent, (0.25, 1.0), 3, tempfile.mkdtemp(prefix="run-"), small)
    for i, gamma in enumerate((0.25, 1.0)):
        for one, both in zip(values.horizon_levels(prepared, gamma, 3, broadcast=small), together, strict=True):
            assert difference(spark_rows(both.select("state", f"u{i}")), spark_rows(one)) is None
