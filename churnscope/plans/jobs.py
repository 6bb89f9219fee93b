"""Ready-to-run jobs: each reads the billing tables under ``location`` and returns a DataFrame.

Every function takes ``(spark, location)`` plus keyword parameters with the
published defaults, scans the tables with their declared schemas and composes
operators from :mod:`churnscope.operators`. Nothing is collected; the caller
decides whether to show, write or count the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.functions import months as mo
from churnscope.operators import activity, changes, churn, churn_risk, customers, hierarchy, lifetimes, movements, overlaps, plan_paths, quality, ranking, reports, restatement, staging
from churnscope.plans.workspace import ensure_checkpoint_dir, fresh_dir, written_once
from churnscope.sources.tables import BillingTables, load_tables

DRIFT_TOLERANCE_SECONDS = 3600


def _tables(spark: SparkSession, location: str) -> BillingTables:
    return load_tables(spark, location)


def _clean(t: BillingTables, dedupe: bool = True, **kwargs) -> DataFrame:
    return staging.clean_subscriptions(t.subscriptions, t.accounts, dedupe=dedupe, **kwargs)


def _with_plan(t: BillingTables, dedupe: bool = True) -> DataFrame:
    return staging.subscriptions_with_plan(_clean(t, dedupe), t.plans)


def _all_with_plan(t: BillingTables) -> DataFrame:
    """Flagged rows of every account with their plan; restricted to customers inside the metric."""
    return staging.subscriptions_with_plan(_flagged(t), t.plans)


def _flagged(t: BillingTables, tolerance_seconds: float = 0) -> DataFrame:
    """Flagged rows of every account: metrics restrict them to customers after de-duplicating."""
    subs = t.subscriptions.select(*schemas.SUBSCRIPTION_COLUMNS)
    return staging.flag_plan_changes(subs, tolerance_seconds=tolerance_seconds)


def _customers(t: BillingTables) -> DataFrame:
    return staging.customer_account_ids(t.accounts)


def current_tables(t: BillingTables) -> BillingTables:
    """The tables with subscriptions replaced by the change feed applied to the snapshot."""
    return t.with_subscriptions(changes.merge_subscription_changes(t.subscriptions, t.subscription_changes))


# --- staging ---------------------------------------------------------------------------


def clean_accounts(spark: SparkSession, location: str) -> DataFrame:
    return staging.clean_accounts(_tables(spark, location).accounts)


def clean_accounts_by_flag(spark: SparkSession, location: str, patterns=None) -> DataFrame:
    pats = tuple(staging.INTERNAL_NAME_PATTERNS) + tuple(patterns or ())
    return staging.clean_accounts(_tables(spark, location).accounts, pats, use_internal_flag=True)


def plan_catalog(spark: SparkSession, location: str) -> DataFrame:
    return staging.plan_catalog(_tables(spark, location).plans)


def flag_plan_changes(spark: SparkSession, location: str) -> DataFrame:
    subs = _tables(spark, location).subscriptions.select(*schemas.SUBSCRIPTION_COLUMNS).distinct()
    return staging.flag_plan_changes(subs)


def clean_subscriptions(spark: SparkSession, location: str) -> DataFrame:
    return _clean(_tables(spark, location))


def subscriptions_with_plan(spark: SparkSession, location: str) -> DataFrame:
    return _with_plan(_tables(spark, location))


def account_hierarchy_roots(spark: SparkSession, location: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return hierarchy.account_hierarchy_roots(_tables(spark, location).accounts)


# --- per-row activity ------------------------------------------------------------------


def active_at_month_start(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return activity.active_at_month_start(_clean(_tables(spark, location)), as_of, months)


def churn_events(spark: SparkSession, location: str) -> DataFrame:
    return activity.churn_events(_clean(_tables(spark, location)))


def plan_at_month_start(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    return activity.plan_at_month_start(_with_plan(_tables(spark, location), dedupe=False), as_of, months)


def churn_sequence(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    events = activity.churn_events(_flagged(t)).distinct()
    numbered = ranking.number_within_groups(
        events,
        "account_id",
        "ended_at",
        [F.col("ended_at").asc(), F.col("subscription_id").asc()],
        name="churn_seq",
        keep_groups=_customers(t),
    )
    return numbered.select(
        "account_id",
        "subscription_id",
        "ended_at",
        "churn_seq",
        F.when(F.col("churn_seq") == 1, F.lit("first_churn")).otherwise(F.lit("re_churn")).alias("churn_type"),
    )


# --- churn metrics ---------------------------------------------------------------------


def monthly_churn(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    t = _tables(spark, location)
    return churn.monthly_churn(_flagged(t), as_of, months, customers=_customers(t))


def monthly_churn_rolling(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    t = _tables(spark, location)
    return churn.monthly_churn_rolling(_flagged(t), as_of, months, customers=_customers(t))


def monthly_churn_drift_tolerance(
    spark: SparkSession,
    location: str,
    as_of=mo.DEFAULT_AS_OF,
    months: int = 12,
    tolerance_seconds: float = DRIFT_TOLERANCE_SECONDS,
) -> DataFrame:
    t = _tables(spark, location)
    return churn.monthly_churn(_flagged(t, tolerance_seconds), as_of, months, customers=_customers(t))


def monthly_churn_by_parent(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    clean = _clean(_tables(spark, location), dedupe=False, customer_key=True)
    return churn.monthly_churn(clean, as_of, months, key="customer_id")


def monthly_churn_with_paused(
    spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    t = _tables(spark, location)
    return churn.monthly_churn(_flagged(t), as_of, months, include_paused=True, customers=_customers(t))


def churn_by_plan(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    t = _tables(spark, location)
    return churn.churn_by_plan(_all_with_plan(t), as_of, months, customers=_customers(t))


def mrr_churn_by_plan(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    t = _tables(spark, location)
    return churn.mrr_churn_by_plan(_all_with_plan(t), as_of, months, customers=_customers(t))


def churn_by_parent_plan(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """``mrr_churn_by_plan`` with an account's parent, where it has one, as the customer."""
    t = _tables(spark, location)
    by_customer = _clean(t, customer_key=True).drop("account_id").withColumnRenamed("customer_id", "account_id")
    return churn.mrr_churn_by_plan(staging.subscriptions_with_plan(by_customer, t.plans), as_of, months)


def mrr_movements(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return movements.mrr_movements(_with_plan(_tables(spark, location)), as_of, months)


def customer_periods(spark: SparkSession, location: str) -> DataFrame:
    return lifetimes.customer_periods(_clean(_tables(spark, location)))


def seat_contraction(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return lifetimes.seat_contraction(_clean(_tables(spark, location)), as_of, months)


def plan_survival_curves(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    return lifetimes.plan_survival_curves(_with_plan(_tables(spark, location)), as_of)


def churned_lifetime_quantiles(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12, output: str | None = None) -> DataFrame:
    """Write the monthly summaries of lifetimes to ``output``, a new folder, and answer from them."""
    output = output or fresh_dir(spark, "lifetimes")
    lifetimes.lifetime_summaries(_with_plan(_tables(spark, location))).write.parquet(output)
    return lifetimes.churned_lifetime_quantiles(spark.read.parquet(output), as_of, months)


def plan_change_flows(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return movements.plan_change_flows(_with_plan(_tables(spark, location)), as_of, months)


def cohort_retention(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    return customers.cohort_retention(_clean(_tables(spark, location), dedupe=False), as_of)


def winback_list(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, location)
    return customers.winback_list(_clean(t), staging.clean_accounts(t.accounts), staging.plan_catalog(t.plans), as_of)


def reopened_accounts(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, location)
    clean, accounts = _clean(t), staging.clean_accounts(t.accounts)
    lost = customers.winback_list(clean, accounts, staging.plan_catalog(t.plans), as_of)
    return customers.reopened_accounts(clean, accounts, lost, as_of)


def frequent_plan_paths(spark: SparkSession, location: str, min_share_pct: float = 0.2) -> DataFrame:
    return plan_paths.frequent_plan_paths(_with_plan(_tables(spark, location)), min_share_pct)


def churn_risk_scores(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, learn_months: int = 12, output: str | None = None) -> DataFrame:
    """Score the accounts active at the start of ``as_of``'s month, learning from the ``learn_months`` before it.

    ``output``, a new folder, gets ``account_months`` and ``quality``: how well a model that hasn't
    seen the last full month ranks that month's accounts, and how many it expects to churn.
    """
    output = output or fresh_dir(spark, "churn-risk")
    path = os.path.join(output, "account_months")
    t = _tables(spark, location)
    rows_with_cycle = _clean(t).join(staging.plan_catalog(t.plans).select("plan_id", "billing_cycle"), "plan_id", "left")
    churn_risk.account_months(rows_with_cycle, as_of, learn_months + 1).write.parquet(path)
    rows, this_month = spark.read.parquet(path), mo.window(as_of, 1).last
    last_full = rows.where(F.col("month") == this_month - 1)
    earlier = churn_risk.learn_churn_risk(rows.where(F.col("month") < this_month - 1))
    churn_risk.risk_quality(churn_risk.churn_risk_scores(last_full, earlier)).write.parquet(os.path.join(output, "quality"))
    scored = churn_risk.churn_risk_scores(rows.where(F.col("month") == this_month), churn_risk.learn_churn_risk(rows))
    return scored.select("account_id", "churn_probability")


def churn_by_tier(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    t = _tables(spark, location)
    return churn.churn_by_tier(_all_with_plan(t), as_of, months, customers=_customers(t))


def approx_monthly_churn(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return churn.approx_monthly_churn(_clean(_tables(spark, location), dedupe=False), as_of, months)


def approx_churn_by_plan(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    t = _tables(spark, location)
    return churn.approx_churn_by_plan(_all_with_plan(t), as_of, months, customers=_customers(t))


def first_vs_rechurn_dates(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    t = _tables(spark, location)
    return churn.first_vs_rechurn_dates(_flagged(t), as_of, months, customers=_customers(t))


def first_vs_rechurn_share(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    t = _tables(spark, location)
    return churn.first_vs_rechurn_share(_flagged(t), as_of, months, customers=_customers(t))


def subscription_overlaps(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, location)
    return overlaps.subscription_overlaps(_flagged(t), as_of, customers=_customers(t))


def subscription_overlaps_detail(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, location)
    return overlaps.subscription_overlaps(_flagged(t), as_of, detail=True, customers=_customers(t))


def cancellation_breakdown(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return churn.cancellation_breakdown(_flagged(t), customers=_customers(t))


# --- current state from the change feed ------------------------------------------------


def subscription_history(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return changes.subscription_history(t.subscriptions, t.subscription_changes)


def subscription_state_at(spark: SparkSession, location: str, instants: DataFrame | None = None) -> DataFrame:
    """Subscriptions' states at ``instants`` (``subscription_id, at_time``); by default when changes arrived and subscriptions started."""
    t = _tables(spark, location)
    asked = changes.recorded_instants(t.subscriptions, t.subscription_changes) if instants is None else instants
    return changes.subscription_state_at(asked, t.subscriptions, t.subscription_changes)


def churn_restatement(spark: SparkSession, location: str, as_of=mo.CURRENT_STATE_AS_OF, months: int = 3) -> DataFrame:
    t = _tables(spark, location)
    return restatement.churn_restatement(t.subscriptions, t.subscription_changes, _customers(t), as_of, months)


def merge_subscription_changes(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Apply the change feed and write the current subscriptions table to ``output``.

    The table replaces the previous one at ``output`` (default: a fresh folder
    under the shared checkpoint directory) and is returned as read back.
    """
    t = _tables(spark, location)
    path = output or fresh_dir(spark, "current-subscriptions")
    merged = changes.merge_subscription_changes(t.subscriptions, t.subscription_changes)
    merged.write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.SUBSCRIPTIONS).parquet(path)


def current_monthly_churn(
    spark: SparkSession, location: str, as_of=mo.CURRENT_STATE_AS_OF, months: int = 12
) -> DataFrame:
    t = current_tables(_tables(spark, location))
    return churn.monthly_churn_rolling(_flagged(t), as_of, months, customers=_customers(t))


def current_mrr_churn_by_plan(
    spark: SparkSession, location: str, as_of=mo.CURRENT_STATE_AS_OF, months: int = 6
) -> DataFrame:
    t = current_tables(_tables(spark, location))
    return churn.mrr_churn_by_plan(_all_with_plan(t), as_of, months, customers=_customers(t))


def current_first_vs_rechurn(
    spark: SparkSession, location: str, as_of=mo.CURRENT_STATE_AS_OF, months: int = 12
) -> DataFrame:
    t = current_tables(_tables(spark, location))
    return churn.first_vs_rechurn_share(_flagged(t), as_of, months, customers=_customers(t))


# --- reports ---------------------------------------------------------------------------


def _breakdown(t: BillingTables) -> DataFrame:
    return churn.cancellation_breakdown(_flagged(t), customers=_customers(t))


def _monthly(t: BillingTables, as_of, months: int = 12) -> DataFrame:
    return churn.monthly_churn(_flagged(t), as_of, months, customers=_customers(t))


def churn_trend_dashboard(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return reports.churn_trend(_monthly(_tables(spark, location), as_of, months))


def churn_trend_notebook(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return reports.churn_trend(
        _monthly(_tables(spark, location), as_of, months), fill_zero=False, label_pattern=reports.NOTEBOOK_LABEL
    )


def average_churn(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return reports.average_churn(reports.churn_trend(_monthly(_tables(spark, location), as_of, months)))


def peak_churn_month(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return reports.peak_churn_month(_monthly(_tables(spark, location), as_of, months))


def account_growth(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    return reports.account_growth(_monthly(_tables(spark, location), as_of, months))


def contamination_share(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return reports.contamination_share(churn.cancellation_breakdown(_flagged(t), customers=_customers(t)))


def plan_tiers(plans: DataFrame) -> list[str]:
    """Lower-cased plan names of the catalog, sorted: the columns of the tier grid.

    The catalog is a small dimension table, so its names are read on the driver
    to fix the pivot's columns.
    """
    names = plans.select(F.lower(F.col("plan_name")).alias("n")).filter(F.col("n").isNotNull()).distinct()
    return sorted(r["n"] for r in names.collect())


def tier_month_matrix(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    t = _tables(spark, location)
    by_tier = churn.churn_by_tier(_all_with_plan(t), as_of, months, customers=_customers(t))
    return reports.tier_month_matrix(by_tier, plan_tiers(t.plans))


def tier_average_churn(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    t = _tables(spark, location)
    return reports.tier_average_churn(churn.churn_by_tier(_all_with_plan(t), as_of, months, customers=_customers(t)))


def kpi_summary(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    t = _tables(spark, location)
    return reports.kpi_summary(_monthly(t, as_of, months), _breakdown(t))


def dataset_summary(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return reports.dataset_summary(t.plans, t.accounts, t.subscriptions, _breakdown(t))


# --- quality -------------------------------------------------------------------------


def check_contamination(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_contamination(_clean(_tables(spark, location)))


def check_internal_leakage(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return quality.check_internal_leakage(_clean(t), t.accounts)


def check_overlaps(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, location)
    return quality.check_overlaps(overlaps.overlap_pair_counts(_flagged(t), as_of, customers=_customers(t)))


def check_churn_anomalies(
    spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12, threshold_pct: float = 15
) -> DataFrame:
    return quality.check_churn_anomalies(_monthly(_tables(spark, location), as_of, months), threshold_pct)


def check_orphan_accounts(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return quality.check_orphan_accounts(staging.clean_accounts(t.accounts), t.subscriptions)


def check_missing_end(spark: SparkSession, location: str) -> DataFrame:
    return quality.check_missing_end(_clean(_tables(spark, location)))


def assert_churn_rate_bounded(
    spark: SparkSession,
    location: str,
    as_of=mo.DEFAULT_AS_OF,
    months: int = 12,
    max_pct: float = 15,
    min_active: int = 10,
) -> DataFrame:
    return quality.assert_churn_rate_bounded(_monthly(_tables(spark, location), as_of, months), max_pct, min_active)


def assert_churn_reconciles(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    t = _tables(spark, location)
    return quality.assert_churn_reconciles(_clean(t, dedupe=False), _monthly(t, as_of, months))


def assert_no_internal_accounts(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return quality.assert_no_internal_accounts(t.accounts, staging.clean_accounts(t.accounts))


def assert_unique_keys(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return quality.assert_unique_keys(t.plans, t.accounts, t.subscriptions)


def assert_not_null(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return quality.assert_not_null(t.plans, t.accounts, t.subscriptions)


def assert_accepted_values(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return quality.assert_accepted_values(t.plans, t.accounts, t.subscriptions)


def assert_relationships(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return quality.assert_relationships(t.plans, t.accounts, t.subscriptions)


def constraint_report(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return quality.constraint_report(t.plans, t.accounts, t.subscriptions)


def scorecard_for(t: BillingTables, clean: DataFrame, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """The five live checks of the dashboard over the given clean rows."""
    monthly = churn.monthly_churn(clean, as_of, months)
    return quality.quality_scorecard(
        quality.check_internal_leakage(clean, t.accounts),
        quality.check_overlaps(overlaps.overlap_pair_counts(clean, as_of)),
        quality.check_missing_end(clean),
        quality.check_churn_anomalies(monthly),
        reports.contamination_share(churn.cancellation_breakdown(clean)),
    )


def quality_scorecard(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    t = _tables(spark, location)
    return scorecard_for(t, written_once(_clean(t), "clean-rows"), as_of, months)
