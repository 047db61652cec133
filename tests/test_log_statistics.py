"""Sketches, frequent pairs and samples of the log against plain counts."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from nextitem.operators import log_stats, transitions
from tests.helpers import difference, spark_rows


@pytest.fixture(scope="module")
def lines():
    draw = random.Random(11)
    return [(seq, f"T{draw.randrange(60)}", draw.choice("AAAABBCDEFG")) for seq in range(900)]


@pytest.fixture(scope="module")
def kept(spark, lines):
    return spark.createDataFrame(lines + lines[:50], "seq bigint, transactID string, itemID string")


def pair_counts(lines):
    last, pairs = {}, Counter()
    for _, transaction, item in lines:
        if last.get(transaction, item) != item:
            pairs[last[transaction], item] += 1
        last[transaction] = item
    return pairs


def test_distinct_transactions_are_exact_for_few(kept, lines):
    buyers = defaultdict(set)
    for _, transaction, item in lines:
        buyers[item].add(transaction)
    got = {r.item: r.transactions_est for r in log_stats.approx_transactions_per_item(kept).collect()}
    assert got == pytest.approx({item: len(found) for item, found in buyers.items()}, rel=0.01)


def test_length_quantiles_lie_at_their_rank(kept, lines):
    lengths = sorted(Counter(t for _, t, _ in lines).values())
    for quantile, length in spark_rows(log_stats.length_quantiles(kept)):
        assert sum(x < length for x in lengths) <= quantile * len(lengths) <= sum(x <= length for x in lengths)


def test_frequent_pairs_hold_their_share(kept, lines):
    pairs = pair_counts(lines)
    expected = [(a, c, n) for (a, c), n in pairs.items() if n >= 0.05 * sum(pairs.values())]
    counts = transitions.transition_counts(transitions.adjacent_pairs(kept, distinct_lines=True))
    assert difference(spark_rows(log_stats.heavy_hitter_pairs(counts, 0.05)), expected) is None
    assert 0 < len(expected) < len(pairs)


def test_samples_take_whole_transactions(kept):
    all_edges = spark_rows(transitions.transition_probabilities(transitions.transition_counts(transitions.adjacent_pairs(kept))))
    assert difference(spark_rows(log_stats.sampled_transition_probabilities(kept, 1.0)), all_edges) is None
    half = spark_rows(log_stats.sampled_transition_probabilities(kept, 0.5))
    assert difference(spark_rows(log_stats.sampled_transition_probabilities(kept.repartition(5), 0.5)), half) is None
    assert half != all_edges and {e[:2] for e in half} <= {e[:2] for e in all_edges}
    assert log_stats.sampled_transition_probabilities(kept, 0.0).isEmpty()


def test_lengths_count_lines_without_remembering_each(spark):
    places = [*range(-130, 400), *range(65_500, 65_600), 1 << 40]
    lines = [(seq, "long" if seq % 3 else "short", "A") for seq in places]
    copied = spark.createDataFrame(lines + lines[::2], "seq bigint, transactID string, itemID string")
    lengths = log_stats.transaction_lengths(copied)
    assert dict(spark_rows(lengths)) == Counter(t for _, t, _ in lines)
    aggregates = [line for line in lengths._jdf.queryExecution().executedPlan().toString().split("\n") if "HashAggregate(keys=" in line]
    assert aggregates and not any("seq#" in line.split("functions=")[0] for line in aggregates)
