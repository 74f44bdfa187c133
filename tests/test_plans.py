"""Physical plans stay on the JVM, never pair rows blindly and push filters to the scan."""

from __future__ import annotations

import pytest

from lendscope.plans import jobs

CORE = ("clean_loans", "clean_customers", "clean_sales", "clean_surveys", "loan_performance",
        "survey_analysis", "collections_queue", "collections_queue_latest_survey",
        "satisfaction_report", "portfolio_by_snapshot", "delinquency_roll_rates",
        "delinquency_threshold_crossings", "survey_loan_state_asof", "seller_scorecard",
        "double_submissions", "reason_word_counts", "quality_suite")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_and_no_cartesian(spark, sf001, name):
    plan = plan_of(getattr(jobs, f"{name}_job")(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_snapshot_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(jobs.clean_loans_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(date), EqualTo(date,ScalarSubquery" in plan


def test_cleaning_sales_needs_no_shuffle(spark, sf001):
    assert "Exchange" not in plan_of(jobs.clean_sales_job(spark, sf001))
