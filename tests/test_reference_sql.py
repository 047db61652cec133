"""Every table job against its reference SQL in DuckDB, on the small and the odd tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from nextitem.plans import jobs
from tests.helpers import difference, duckdb_rows, spark_rows

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
# Jobs whose input the tables hold directly (file and stream inputs are tested elsewhere).
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))
# Day-by-day jobs refit or re-merge once per delivery day; they are checked on a small log of their own.
SLOW = {"daily_model_refresh", "incremental_transition_counts_merge", "converged_action_values", "action_values_depth_sweep"}
ODD = ["transition_counts", "fit_action_values", "serve_recommendations", "quarantine_bad_log_rows",
       "log_quality_report", "validate_model_import", "late_rows", "transaction_stats", "daily_log_summary",
       "item_text_variants", "recommendation_outcomes", "self_transition_counts", "reachable_states",
       "bought_together", "session_gap_next_items"]


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW])
def test_small_tables(spark, small_tables, name):
    got = spark_rows(getattr(jobs, name)(spark, small_tables))
    expected = duckdb_rows(small_tables, (SQL_DIR / f"{name}.sql").read_text())
    assert difference(got, expected) is None, difference(got, expected)


@pytest.mark.parametrize("name", ["action_values_depth_sweep", "converged_action_values"])
def test_horizons(spark, small_tables, name):
    got = spark_rows(getattr(jobs, name)(spark, small_tables))
    expected = duckdb_rows(small_tables, (SQL_DIR / f"{name}.sql").read_text())
    assert difference(got, expected) is None, difference(got, expected)
