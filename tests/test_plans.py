"""Physical plans stay inside the JVM and avoid nested loops and all-pairs joins."""

import os

import pytest

from churnscope.plans import jobs

PLAN_JOBS = [
    "monthly_churn",
    "monthly_churn_rolling",
    "mrr_churn_by_plan",
    "churn_by_tier",
    "first_vs_rechurn_share",
    "subscription_overlaps",
    "plan_at_month_start",
    "active_at_month_start",
    "churn_sequence",
    "monthly_churn_drift_tolerance",
    "merge_subscription_changes",
    "kpi_summary",
    "constraint_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_or_nested_loops(spark, data_dir, name):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert forbidden not in plan, f"{name} uses {forbidden}"


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.monthly_churn(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # Monthly churn never needs plan ids or update times from the subscriptions scan.
    scans = [line for line in plan.splitlines() if "subscriptions.parquet" in line or "ReadSchema" in line]
    text = "\n".join(scans)
    assert "updated_at" not in text
    assert "plan_id" not in text


def test_overlaps_do_not_join_on_account_alone(spark, data_dir):
    df = jobs.subscription_overlaps(spark, os.path.join(data_dir, "sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "bin" in plan
