"""Everything the churn dashboard and the analysis notebook show, for one reporting time.

Both read the staged clean rows directly rather than the marts, as their
consumers do, so they differ from the marts only by their own rules (rounded
versus unrounded means, gaps as zero). The clean rows are staged once per run
and every part is computed from that one copy with the same ``as_of``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from churnscope.functions import months as mo
from churnscope.operators import churn, reports, staging
from churnscope.plans import jobs
from churnscope.plans.workspace import fresh_dir
from churnscope.sources.tables import load_tables


def _stage(spark: SparkSession, location: str, output: str) -> tuple[DataFrame, DataFrame, list[str]]:
    t = load_tables(spark, location, with_changes=False)
    path = os.path.join(output, "clean_subscriptions")
    staging.clean_subscriptions(t.subscriptions, t.accounts).write.mode("overwrite").parquet(path)
    clean = spark.read.parquet(path)
    return clean, staging.subscriptions_with_plan(clean, t.plans), jobs.plan_tiers(t.plans)


def refresh_dashboard(
    spark: SparkSession, location: str, output: str | None = None, as_of=mo.DEFAULT_AS_OF
) -> DataFrame:
    """Write the dashboard's parts under ``output`` and return its headline row.

    Parts written (each a Parquet folder): ``trend``, ``tier_churn`` ('Mon YY'
    labels), ``tier_matrix``, ``breakdown`` and ``scorecard``; the headline row is
    written as ``kpi`` and returned.
    """
    output = output or fresh_dir(spark, "dashboard")
    clean, with_plan, tiers = _stage(spark, location, output)
    t = load_tables(spark, location, with_changes=False)
    monthly = churn.monthly_churn(clean, as_of, 12)
    by_tier = churn.churn_by_tier(with_plan, as_of, 6, label_pattern=reports.DASHBOARD_LABEL)
    breakdown = churn.cancellation_breakdown(clean)
    parts = {
        "trend": reports.churn_trend(monthly),
        "tier_churn": by_tier,
        "tier_matrix": reports.tier_month_matrix(by_tier, tiers),
        "breakdown": breakdown,
        "scorecard": jobs.scorecard_for(t, clean, as_of),
        "kpi": reports.kpi_summary(monthly, breakdown),
    }
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(os.path.join(output, name))
    return spark.read.parquet(os.path.join(output, "kpi"))


def churn_notebook_report(
    spark: SparkSession, location: str, output: str | None = None, as_of=mo.DEFAULT_AS_OF
) -> DataFrame:
    """The notebook's analysis: monthly trend (gaps kept), tier churn, grid, averages and growth.

    Writes ``monthly``, ``tier_churn``, ``tier_matrix``, ``tier_average``,
    ``breakdown``, ``contamination`` and ``growth`` under ``output``; returns the
    monthly trend with counts, one row per month.
    """
    output = output or fresh_dir(spark, "notebook")
    clean, with_plan, tiers = _stage(spark, location, output)
    monthly = churn.monthly_churn(clean, as_of, 12)
    trend = reports.churn_trend(monthly, fill_zero=False, label_pattern=reports.NOTEBOOK_LABEL)
    by_tier = churn.churn_by_tier(with_plan, as_of, 6)
    breakdown = churn.cancellation_breakdown(clean)
    table = trend.join(
        monthly.withColumnRenamed("cohort_month", "month_start").select("month_start", "active_start", "churned"),
        "month_start",
    ).select("month_start", "month_label", "active_start", "churned", "churn_rate", "rolling_avg")
    parts = {
        "monthly": table,
        "tier_churn": by_tier,
        "tier_matrix": reports.tier_month_matrix(by_tier, tiers),
        "tier_average": reports.tier_average_churn(by_tier),
        "breakdown": breakdown,
        "contamination": reports.contamination_share(breakdown),
        "growth": reports.account_growth(monthly),
    }
    for name, df in parts.items():
        df.write.mode("overwrite").parquet(os.path.join(output, name))
    return spark.read.parquet(os.path.join(output, "monthly")).orderBy("month_start")
