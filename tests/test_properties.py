"""Properties: the level form equals the plain recursion, probabilities sum to one,
and results do not depend on partitioning."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from nextitem.operators import transitions, values

STATES = list("ABCDEF")


def plain_value(edges, rewards, gamma, depth):
    """The depth-limited recursion over edges, written out plainly to compare against."""
    out = {}
    by_state = {}
    for a, c, p in edges:
        by_state.setdefault(a, []).append((c, p))

    def f(x, p, d):
        if d >= depth:
            return 0.0
        v = p * gamma ** d * rewards.get(x, 1.0)
        nxt = [f(y, q, d + 1) for y, q in by_state.get(x, [])]
        return v + (max(nxt) if nxt else 0.0)

    for a, c, p in edges:
        out[(a, c)] = f(c, p, 0)
    return out


graphs = st.dictionaries(
    st.tuples(st.sampled_from(STATES), st.sampled_from(STATES)).filter(lambda e: e[0] != e[1]),
    st.integers(1, 9),
    min_size=1,
    max_size=12,
)
reward_maps = st.dictionaries(st.sampled_from(STATES), st.sampled_from([-4.0, -0.5, 0.0, 0.25, 2.0, 7.5]), max_size=6)


@settings(max_examples=15, deadline=None)
@given(graphs, reward_maps, st.integers(0, 5))
def test_level_form_equals_recursion(spark, graph, rewards, depth):
    counts = spark.createDataFrame([(a, c, n) for (a, c), n in graph.items()], "antecedent string, consequent string, frequency bigint")
    edges = transitions.transition_probabilities(counts)
    edge_rows = [(r.antecedent, r.consequent, r.probability) for r in edges.collect()]
    reward_df = spark.createDataFrame(list(rewards.items()) or [("Z", 1.0)], "state string, reward double")
    got = {(r.premise, r.conclusion): r.value for r in values.fit_action_values(edges, reward_df, 0.5, depth).collect()}
    expected = plain_value(edge_rows, rewards, 0.5, depth)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert math.isclose(got[key], value, rel_tol=1e-12, abs_tol=1e-12), (key, got[key], value)


def test_probabilities_sum_to_one_and_ignore_partitioning(spark, small_tables):
    from nextitem.sources import tables

    log = tables.translog(spark, small_tables)
    base = {tuple(r[:2]): r[2] for r in transitions.edges_from_log(log).collect()}
    shuffled = {tuple(r[:2]): r[2] for r in transitions.edges_from_log(log.repartition(7, "itemID")).collect()}
    assert base == shuffled
    sums = {}
    for (a, _), p in base.items():
        sums[a] = sums.get(a, 0.0) + p
    assert all(math.isclose(s, 1.0, rel_tol=1e-9) for s in sums.values())


lines = st.lists(
    st.tuples(st.sampled_from(["T1", "T2", "T3"]), st.integers(0, 40), st.sampled_from(["A", "B", "C"])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(lines, st.booleans(), st.booleans())
def test_pairs_do_not_depend_on_block_size(spark, rows, with_end, distinct):
    # A seq names one line: repeated seqs below are copies of that line (its first item wins).
    first = {}
    for t, seq, item in rows:
        first.setdefault(seq, (t, item))
    table = [(seq, *first[seq]) for _, seq, _ in rows]
    kept = spark.createDataFrame(table, "seq bigint, transactID string, itemID string")
    end = "#END#" if with_end else None

    def pairs(block):
        out = transitions.adjacent_pairs(kept, end_state=end, distinct_lines=distinct, block=block, extra=("itemID",))
        return sorted(tuple(r) for r in out.collect())

    plain = transitions.adjacent_pairs(kept.withColumn("_o", kept["seq"]), order=["seq", "_o"], end_state=end,
                                           distinct_lines=distinct, extra=("itemID",))
    expected = sorted(tuple(r) for r in plain.collect())
    assert pairs(2) == pairs(3) == pairs(1 << 16) == expected


values_by_seq = st.lists(
    st.tuples(st.sampled_from(["f1", "f2"]), st.integers(0, 60), st.one_of(st.none(), st.integers(0, 1000))),
    min_size=1,
    max_size=40,
    unique_by=lambda r: r[1],
)


@settings(max_examples=15, deadline=None)
@given(values_by_seq)
def test_running_max_does_not_depend_on_block_size(spark, rows):
    from nextitem.operators.log_quality import running_max_before

    df = spark.createDataFrame(rows, "file_name string, seq bigint, v bigint")
    expected = {}
    for f, seq, _ in rows:
        earlier = [v for g, s, v in rows if g == f and s < seq and v is not None]
        expected[seq] = max(earlier) if earlier else None
    for block in (2, 5, 1 << 16):
        got = {r.seq: r.prior_max for r in running_max_before(df, "v", keys=("file_name",), block=block).collect()}
        assert got == expected


def test_letter_case_variants_with_special_letters(spark):
    """A final sigma and a dotted capital I are variants of their plain small letters."""
    from nextitem.operators.log_quality import item_text_variants

    log = spark.createDataFrame([("ΟΔΟΣ",), ("οδοσ",), ("İx ",), ("ix",), ("\tix",), ("alone",), (None,)], "itemID string")
    assert sorted(map(tuple, item_text_variants(log).collect())) == [("ix", 3, 3), ("οδοσ", 2, 2)]


def test_timestamp_orders_pair_like_one_window(spark):
    """One transaction holds a third of all lines; several tasks pair them, with the result of a single window."""
    import datetime

    from pyspark.sql import Window

    start = datetime.datetime(2026, 2, 2)
    rows = [("big" if i % 3 == 0 else f"t{i % 50}", start + datetime.timedelta(seconds=(i * 7919) % 6000), i % 2, f"P{i % 13}") for i in range(6000)]
    lines = spark.createDataFrame(rows, "transactID string, ts timestamp_ntz, part int, itemID string").distinct()
    one = Window.partitionBy("transactID").orderBy("ts", "part", "itemID")
    expected = lines.select("transactID", "ts", F.col("itemID").alias("antecedent"), F.lead("itemID").over(one).alias("consequent"), "part", F.lead("part").over(one))
    pairs = transitions.adjacent_pairs(lines, order=["ts", "part"], extra=["part"], distinct_lines=True)
    assert sorted(map(tuple, pairs.collect())) == sorted(tuple(r) for r in expected.collect() if r.consequent is not None)
    ranges = lines.repartitionByRange(8, "transactID", "ts", "part").where("transactID = 'big'")
    assert ranges.select(F.spark_partition_id()).distinct().count() > 2
    ended = transitions.adjacent_pairs(lines.unionByName(lines), order="ts", end_state="#END#")
    assert ended.count() == 2 * lines.count()
