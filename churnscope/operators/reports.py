"""Report measures: trend lines, headline numbers and tier grids.

These run on already-aggregated inputs (one row per month, or per month and plan
name), so their windows and one-row aggregates touch a number of rows bounded by
the reporting window, never by the data. All means are exact decimal means,
rounded half away from zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.functions import rates

DASHBOARD_LABEL = "MMM yy"
NOTEBOOK_LABEL = "MMM yyyy"


def churn_trend(monthly: DataFrame, fill_zero: bool = True, label_pattern: str = DASHBOARD_LABEL) -> DataFrame:
    """Month label, rate, and the trailing three-month mean of the rounded rate.

    ``fill_zero`` shows months without live accounts as 0 (dashboard); otherwise
    their rate stays NULL and the mean skips them (notebook).
    """
    rate = F.col("churn_rate_pct")
    if fill_zero:
        rate = F.coalesce(rate, F.lit(0).cast("decimal(20,2)"))
    base = monthly.select(
        F.col("cohort_month").alias("month_start"),
        mo.month_label(mo.month_index(F.col("cohort_month")), label_pattern).alias("month_label"),
        rate.cast("decimal(20,2)").alias("churn_rate"),
    )
    frame = Window.orderBy("month_start").rowsBetween(-2, Window.currentRow)
    units = rates.to_units(F.col("churn_rate"), 2)
    return base.select(
        "month_start",
        "month_label",
        "churn_rate",
        rates.mean_of_rounded(F.sum(units).over(frame), F.count("churn_rate").over(frame)).alias("rolling_avg"),
    ).orderBy("month_start")


def average_churn(trend: DataFrame) -> DataFrame:
    """Unweighted mean of the trend's monthly rates, to two places."""
    return trend.agg(
        rates.mean_of_rounded(F.sum(rates.to_units(F.col("churn_rate"), 2)), F.count("churn_rate")).alias(
            "avg_churn_rate"
        )
    )


def peak_churn_month(monthly: DataFrame, label_pattern: str = DASHBOARD_LABEL) -> DataFrame:
    """The month with the highest rate (NULL as 0); the earliest month wins a tie."""
    rate = F.coalesce(F.col("churn_rate_pct"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    best = monthly.agg(
        F.max(
            F.struct(
                rate.alias("rate"),
                (-F.unix_micros(F.col("cohort_month"))).alias("earlier"),
                F.col("cohort_month").alias("month"),
                F.col("churned").alias("churned"),
            )
        ).alias("_p")
    ).filter(F.col("_p").isNotNull())
    return best.select(
        F.col("_p.month").alias("month_start"),
        mo.month_label(mo.month_index(F.col("_p.month")), label_pattern).alias("month_label"),
        F.col("_p.rate").alias("churn_rate"),
        F.col("_p.churned").alias("churned"),
    )


def account_growth(monthly: DataFrame) -> DataFrame:
    """Live accounts in the first and last window month, their change and growth in whole percent."""
    ends = monthly.agg(
        F.min_by("active_start", "cohort_month").alias("first_active"),
        F.max_by("active_start", "cohort_month").alias("last_active"),
        F.count(F.lit(1)).alias("_months"),
    ).filter(F.col("_months") > 0)
    change = F.col("last_active") - F.col("first_active")
    return ends.select(
        "first_active",
        "last_active",
        change.alias("active_change"),
        rates.round_ratio(rates.wide(change) * rates.wide(100), F.col("first_active"), 0).alias("growth_pct"),
    )


def contamination_share(breakdown: DataFrame) -> DataFrame:
    """Plan changes and true churn as shares of cancelled rows, to one place."""
    plan_pct = rates.percent(F.col("plan_change_rows"), F.col("cancelled_rows"), 1).cast("decimal(20,1)")
    return breakdown.select(
        "cancelled_rows",
        "plan_change_rows",
        "true_churn_rows",
        plan_pct.alias("plan_change_pct"),
        (F.lit(100).cast("decimal(20,1)") - plan_pct).cast("decimal(20,1)").alias("true_churn_pct"),
    )


def tier_month_matrix(by_tier: DataFrame, tiers: Sequence[str]) -> DataFrame:
    """Month by plan-name grid of churn rates; 0 where a name has no row or a NULL rate.

    ``tiers`` are the column names, the lower-cased plan names of the catalog;
    they must be known when the plan is built, as for any pivot.
    """
    grid = (
        by_tier.select("month_start", F.lower(F.col("plan")).alias("_tier"), "churn_rate")
        .groupBy("month_start")
        .pivot("_tier", list(tiers))
        .agg(F.max("churn_rate"))
    )
    zero = F.lit(0).cast("decimal(20,2)")
    return grid.select(
        "month_start", *[F.coalesce(F.col(t), zero).cast("decimal(20,2)").alias(t) for t in tiers]
    ).orderBy("month_start")


def tier_average_churn(by_tier: DataFrame) -> DataFrame:
    """Mean monthly rate per plan name over the months in which the name has a row."""
    return (
        by_tier.groupBy("plan")
        .agg(
            F.count(F.lit(1)).alias("months"),
            rates.mean_of_rounded(F.sum(rates.to_units(F.col("churn_rate"), 2)), F.count("churn_rate")).alias(
                "avg_churn_rate"
            ),
        )
        .orderBy("plan")
    )


def kpi_summary(monthly: DataFrame, breakdown: DataFrame) -> DataFrame:
    """One headline row: average churn, peak month, account growth, current accounts, plan-change noise.

    Average, peak and growth come from one aggregate over the monthly rows (the
    same rules as :func:`average_churn`, :func:`peak_churn_month` and
    :func:`account_growth`); the plan-change share is stacked beside it with
    ``unionByName`` and folded with ``max`` -- no join, and the monthly rows are
    read once.
    """
    rate = F.coalesce(F.col("churn_rate_pct"), F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)")
    head = monthly.agg(
        rates.mean_of_rounded(F.sum(rates.to_units(rate, 2)), F.count(F.lit(1))).alias("avg_churn_rate"),
        F.max(
            F.struct(rate.alias("rate"), (-F.unix_micros(F.col("cohort_month"))).alias("earlier"), F.col("cohort_month").alias("month"))
        ).alias("_p"),
        F.min_by("active_start", "cohort_month").alias("first_active"),
        F.max_by("active_start", "cohort_month").alias("active_now"),
    )
    change = F.col("active_now") - F.col("first_active")
    head = head.select(
        "avg_churn_rate",
        mo.month_label(mo.month_index(F.col("_p.month")), DASHBOARD_LABEL).alias("peak_month_label"),
        F.col("_p.rate").alias("peak_churn_rate"),
        "first_active",
        "active_now",
        rates.round_ratio(rates.wide(change) * rates.wide(100), F.col("first_active"), 0).alias("growth_pct"),
    )
    noise = contamination_share(breakdown).select("plan_change_pct")
    return head.unionByName(noise, allowMissingColumns=True).agg(
        *[
            F.max(c).alias(c)
            for c in [
                "avg_churn_rate",
                "peak_month_label",
                "peak_churn_rate",
                "first_active",
                "active_now",
                "growth_pct",
                "plan_change_pct",
            ]
        ]
    )


def dataset_summary(plans: DataFrame, accounts: DataFrame, subscriptions: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Stored rows per raw table (repeats included) with the true-churn and plan-change totals."""
    counts = (
        plans.select(F.lit("p").alias("_t"))
        .unionByName(accounts.select(F.lit("a").alias("_t")))
        .unionByName(subscriptions.select(F.lit("s").alias("_t")))
        .agg(
            F.count_if(F.col("_t") == "p").alias("plans_rows"),
            F.count_if(F.col("_t") == "a").alias("accounts_rows"),
            F.count_if(F.col("_t") == "s").alias("subscriptions_rows"),
        )
    )
    totals = breakdown.select("true_churn_rows", "plan_change_rows")
    return counts.unionByName(totals, allowMissingColumns=True).agg(
        F.max("plans_rows").alias("plans_rows"),
        F.max("accounts_rows").alias("accounts_rows"),
        F.max("subscriptions_rows").alias("subscriptions_rows"),
        F.max("true_churn_rows").alias("true_churn_rows"),
        F.max("plan_change_rows").alias("plan_change_rows"),
    )
