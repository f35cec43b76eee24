"""Batch plans stay JVM-side, avoid pair explosions and push filters down."""

import pytest

from quoteflow.plans import flows, intake_jobs, jobs
from tests.conftest import data_dir

BATCH_JOBS = [
    jobs.window_count,
    jobs.late_quotes,
    jobs.total_count_updates,
    jobs.window_count_updates,
    jobs.interval_count,
    jobs.trailing_count,
    jobs.fetch_windows,
    jobs.enrich_current,
    jobs.enrich_as_of,
    jobs.lookup_leverage,
    jobs.route_counts,
    intake_jobs.validate_payloads,
    intake_jobs.reject_summary,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_python_or_cross_join(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    for name in FORBIDDEN:
        assert name not in plan


def test_quote_filter_reaches_scan(spark):
    plan = jobs.window_count(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(key), IsNotNull(symbol)" in plan


def test_flows_module_imports():
    assert callable(flows.replay)


@pytest.mark.parametrize("job", [jobs.late_quote_report, jobs.enrich_as_of], ids=lambda j: j.__name__)
def test_blocks_are_sorted_once_and_need_no_table_of_their_rows(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    inside = plan[plan.index("Window [") : plan.index("REPARTITION_BY_COL")]
    assert inside.count("Sort [") == 1 and "Aggregate" not in inside
