"""Physical plans stay JVM-side: no Python evaluation, no cartesian products,
and filters and column pruning reach the parquet scan."""

from __future__ import annotations

import pytest

from nextitem.plans import jobs

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
PLANNED = ["transition_probabilities", "fit_action_values", "serve_recommendations", "item_popularity",
           "late_rows", "reachable_states", "log_quality_report", "next_best_items"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_python_or_cartesian_nodes(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    for node in FORBIDDEN:
        assert node not in plan, node


def test_filter_and_pruning_reach_the_scan(spark, small_tables):
    plan = _plan(jobs.filter_translog(spark, small_tables))
    assert "PushedFilters: [IsNotNull(transactID), IsNotNull(itemID)" in plan
    assert "StringStartsWith(itemID,__)" in plan
    assert "ReadSchema: struct<seq:bigint,transactID:string,itemID:string,transType:string>" in plan


def test_serving_shuffles_requests_once(spark, small_tables):
    from nextitem.operators import policy
    from nextitem.sources import tables

    requests = tables.requests(spark, small_tables)
    model = policy.valid_model(tables.model_import(spark, small_tables))
    plan = _plan(policy.epsilon_greedy(requests, model))
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert sum("request_id" in line for line in shuffles) == 1
    assert all("request_id" in line or "premise" in line for line in shuffles)


def test_fit_levels_do_not_shuffle_edges(spark, small_tables):
    from nextitem.operators import values

    edges = jobs.transition_probabilities(spark, small_tables)
    rewarded = values.prepare_edges(edges)
    levels = values.horizon_levels(rewarded, 0.5, 3, broadcast=True)
    plan = _plan(levels[-1])
    assert "Exchange hashpartitioning" not in plan
    assert "Bucketed: true" in plan


@pytest.mark.parametrize("name", ["transaction_length_histogram", "approx_transaction_length_quantiles", "daily_log_summary",
                                  "log_quality_report", "transactions_spanning_files"])
def test_lines_are_dealt_out_before_different_ones_are_counted(spark, small_tables, name):
    plan = _plan(getattr(jobs, name)(spark, small_tables))
    assert "REPARTITION_BY_COL" in plan
    assert "Aggregate" not in plan.split("REPARTITION_BY_COL", 1)[1].split("Scan", 1)[0]
