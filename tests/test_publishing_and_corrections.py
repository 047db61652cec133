"""Models that are replaced safely, saved training chains, and counts that files correct afterwards."""

from __future__ import annotations

import os
import tempfile

import pytest

from nextitem.operators import histories, transitions
from nextitem.plans.corrections import count_delivery
from tests.helpers import difference, spark_rows

MODEL = "premise string, conclusion string, value double"


def _lines(spark, rows):
    return spark.createDataFrame([(seq, f, t, item, "-1") for seq, f, t, item in rows], "seq bigint, file_name string, transactID string, itemID string, transType string")


def test_late_and_corrected_files_equal_a_full_count(spark):
    store = tempfile.mkdtemp(prefix="run-")
    a = [(1, "a", "t1", "A"), (2, "a", "t1", "B"), (2, "a", "t1", "B"), (5, "a", "t2", "A")]
    b = [(3, "b", "t1", "C"), (6, "b", "t2", "B")]
    c = [(4, "c", "t1", "A"), (7, "c", "t3", "A"), (8, "c", "t3", "C")]
    corrected = [(1, "a", "t1", "C"), (5, "a", "t2", None)]
    total = lambda *files: spark_rows(transitions.counts_from_log(_lines(spark, sum(files, []))))
    deliveries = [(a + c, [a, c]), (b, [a, b, c]), (b, [a, b, c]), (corrected, [corrected, b, c]), ([(9, "b", "t9", None)], [corrected, c])]
    for delivered, now in deliveries:
        assert difference(spark_rows(count_delivery(spark, _lines(spark, delivered), store)), total(*now)) is None


def test_long_transactions_have_histories_across_blocks(spark):
    rows = [(i << 15, "f", "t", "ABAC"[i % 4]) for i in range(40)] + [(1, "f", "u", "A"), (2, "f", "u", "A"), (3, "f", "u", "D"), (4, "f", None, "Z")]
    found = {(r.previous, r.current, r.rank): (r.item, r.history, r.frequency) for r in histories.next_items_after_two(transitions.filter_log(_lines(spark, rows)), 2).collect()}
    assert found == {
        ("A", "B", 1): ("A", 2, 10), ("B", "A", 1): ("C", 2, 10), ("B", "A", 2): ("B", 1, 10),
        ("A", "C", 1): ("A", 2, 9), ("C", "A", 1): ("B", 2, 9), ("C", "A", 2): ("C", 1, 10),
    }
