"""Every check and assertion is seen to fire on inputs built to violate it.

The corruptions (repeated keys, NULLs, unknown statuses) are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from churnscope.operators import activity, churn, quality, staging
from churnscope.sources.tables import load_tables

AS_OF = "2026-09-30 12:00:00"


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return load_tables(spark, os.path.join(data_dir, "sf0.001"))


def test_leakage_fires_on_raw_subscriptions(tables):
    r = quality.check_internal_leakage(tables.subscriptions, tables.accounts).first()
    assert r.leakage_count > 0 and r.result == "FAIL"


def test_no_internal_accounts_fires_on_raw_accounts(tables):
    internal = tables.accounts.filter(F.lower("company_name").contains("test") | F.lower("company_name").contains("demo"))
    got = quality.assert_no_internal_accounts(tables.accounts, tables.accounts)
    assert got.count() == internal.select("account_id", "company_name").distinct().count() > 0


def test_anomalies_fire_below_observed_rates(tables):
    clean = staging.clean_subscriptions(tables.subscriptions, tables.accounts)
    monthly = churn.monthly_churn(clean, AS_OF, 12)
    top = monthly.agg(F.max("churn_rate_pct")).first()[0]
    threshold = float(top) - 0.01
    warned = quality.check_churn_anomalies(monthly, threshold).filter("result = 'WARN'").count()
    assert warned >= 1
    assert quality.assert_churn_rate_bounded(monthly, threshold, 0).count() >= 1


def test_reconciliation_fires_without_plan_change_rule(tables):
    clean = staging.clean_subscriptions(tables.subscriptions, tables.accounts)
    unflagged = clean.withColumn("is_plan_change_end", F.lit(False))
    inflated = churn.monthly_churn(unflagged, AS_OF, 12)
    assert quality.assert_churn_reconciles(clean, inflated).count() > 0


def _corrupted(tables):
    subs = tables.subscriptions
    copies = subs.filter(F.col("subscription_id") % 500 == 0)
    nulls = F.when(F.col("subscription_id") % 500 == 1, F.lit(None).cast("bigint")).otherwise(F.col("plan_id"))
    status = F.when(F.col("subscription_id") % 500 == 2, F.lit("expired")).otherwise(F.col("status"))
    return subs.unionByName(copies).withColumn("plan_id", nulls).withColumn("status", status)


def test_source_rules_fire(tables):
    subs = _corrupted(tables)
    keys = quality.assert_unique_keys(tables.plans, tables.accounts, subs)
    assert keys.filter("table_name = 'subscriptions'").count() > 0
    nulls = quality.assert_not_null(tables.plans, tables.accounts, subs)
    assert nulls.filter("table_name = 'subscriptions' AND column_name = 'plan_id'").count() == 1
    accepted = quality.assert_accepted_values(tables.plans, tables.accounts, subs)
    assert accepted.filter("offending_value = 'expired'").count() == 1
    report = {r.rule_name: r for r in quality.constraint_report(tables.plans, tables.accounts, subs).collect()}
    assert len(report) == 18
    for rule in ("unique:subscriptions.subscription_id", "not_null:subscriptions.plan_id", "accepted:subscriptions.status"):
        assert report[rule].violations > 0 and report[rule].passed is False


def test_relationships_fire_against_clean_accounts(tables):
    clean_accounts = staging.clean_accounts(tables.accounts)
    got = quality.assert_relationships(tables.plans, clean_accounts, tables.subscriptions)
    assert got.filter("child_column = 'account_id'").count() > 0


def test_missing_end_counts_only_exact_status(spark, tables):
    clean = staging.clean_subscriptions(tables.subscriptions, tables.accounts)
    direct = clean.filter((F.col("status") == "cancelled") & F.col("ended_at").isNull()).count()
    assert quality.check_missing_end(clean).first().null_ended_at_count == direct
    # Churn events never include rows without an end or with another status spelling.
    other = clean.filter((F.col("status") != "cancelled") | F.col("ended_at").isNull()).select("subscription_id")
    assert activity.churn_events(clean).join(other, "subscription_id", "left_semi").count() == 0
