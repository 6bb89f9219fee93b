"""Golden values on the hand-made edge-case data set (see fixture_tables)."""

from decimal import Decimal

import pytest

import fixture_tables as fx
from churnscope.operators import activity, churn, overlaps, quality, reports, staging

D = Decimal


@pytest.fixture(scope="module")
def tables(spark):
    return fx.build(spark)


@pytest.fixture(scope="module")
def clean(tables):
    return staging.clean_subscriptions(tables.subscriptions, tables.accounts)


@pytest.fixture(scope="module")
def with_plan(clean, tables):
    return staging.subscriptions_with_plan(clean, tables.plans)


def test_plan_change_flags(clean):
    flagged = sorted(r.subscription_id for r in clean.filter("is_plan_change_end").collect())
    assert flagged == [102, 111]


def test_internal_accounts_excluded(clean):
    ids = {r.account_id for r in clean.select("account_id").distinct().collect()}
    assert 11 not in ids and 12 not in ids


def test_churn_events(clean):
    ids = sorted(r.subscription_id for r in activity.churn_events(clean).collect())
    assert ids == [104, 105, 106, 107, 108, 112, 115, 118, 119]


def test_breakdown(clean):
    r = churn.cancellation_breakdown(clean).first()
    assert (r.total_rows, r.cancelled_rows, r.plan_change_rows, r.true_churn_rows) == (19, 12, 2, 10)


def test_monthly_rolling(clean):
    rows = churn.monthly_churn_rolling(clean, fx.AS_OF, 6).collect()
    got = [(r.cohort_month.strftime("%Y-%m"), r.active_start, r.churned, r.churn_rate_pct, r.churn_rate_3mo_avg) for r in rows]
    assert got == [
        ("2024-01", 9, 0, D("0.00"), D("0.00")),
        ("2024-02", 9, 1, D("11.11"), D("5.56")),
        ("2024-03", 9, 1, D("11.11"), D("7.41")),
        ("2024-04", 9, 2, D("22.22"), D("14.81")),
        ("2024-05", 8, 2, D("25.00"), D("19.44")),
        ("2024-06", 7, 1, D("14.29"), D("20.50")),
    ]


def test_mrr_by_plan_rows_with_churn(with_plan):
    rows = churn.mrr_churn_by_plan(with_plan, fx.AS_OF, 6).filter("churned > 0").collect()
    got = [
        (
            r.month.strftime("%Y-%m"),
            f"{r.plan_name} {r.billing_cycle}",
            r.active_start,
            r.mrr_at_start,
            r.churned,
            r.churned_mrr,
            r.logo_churn_rate_pct,
            r.mrr_churn_rate_pct,
        )
        for r in rows
    ]
    assert got == [
        ("2024-02", "Enterprise monthly", 1, D("499.00"), 1, D("998.00"), D("100.00"), D("200.00")),
        ("2024-03", "Growth annual", 1, D("119.00"), 1, D("119.00"), D("100.00"), D("100.00")),
        ("2024-04", "Growth monthly", 4, D("596.00"), 1, D("149.00"), D("25.00"), D("25.00")),
        ("2024-04", "Starter monthly", 4, D("196.00"), 1, D("49.00"), D("25.00"), D("25.00")),
        ("2024-05", "Starter annual", 1, D("39.00"), 1, D("39.00"), D("100.00"), D("100.00")),
        ("2024-06", "Growth monthly", 4, D("596.00"), 1, D("149.00"), D("25.00"), D("25.00")),
    ]


def test_plan_snapshot_tie_goes_to_greater_id(with_plan):
    snap = activity.plan_at_month_start(with_plan, fx.AS_OF, 6).filter("account_id = 16").collect()
    assert {r.subscription_id for r in snap} == {121}


def test_first_vs_rechurn(clean):
    dates = {r.churn_type: r for r in churn.first_vs_rechurn_dates(clean, fx.AS_OF, 12).collect()}
    assert dates["first_churn"].total_accounts == 6
    assert dates["first_churn"].earliest_churn_date.strftime("%Y-%m-%d") == "2024-02-20"
    assert dates["first_churn"].latest_churn_date.strftime("%Y-%m-%d") == "2024-06-28"
    assert dates["re_churn"].total_accounts == 2
    assert dates["re_churn"].latest_churn_date.strftime("%Y-%m-%d") == "2024-05-15"
    share = {r.churn_type: r.pct_of_total_churns for r in churn.first_vs_rechurn_share(clean, fx.AS_OF, 12).collect()}
    assert share == {"first_churn": D("75.0"), "re_churn": D("25.0")}


def test_overlaps(clean):
    rows = overlaps.subscription_overlaps(clean, fx.AS_OF).orderBy("account_id").collect()
    got = [(r.account_id, r.subscription_id_1, r.subscription_id_2, r.overlap_seconds) for r in rows]
    assert got == [(4, 105, 106, 6998400.0), (10, 114, 115, 5616000.0), (16, 120, 121, 15422400.0)]


def test_reports_and_checks(spark, clean, tables):
    monthly = churn.monthly_churn(clean, fx.AS_OF, 6)
    trend = reports.churn_trend(monthly)
    assert reports.average_churn(trend).first().avg_churn_rate == D("13.96")
    peak = reports.peak_churn_month(monthly).first()
    assert (peak.month_label, peak.churn_rate) == ("May 24", D("25.00"))
    growth = reports.account_growth(monthly).first()
    assert (growth.first_active, growth.last_active, growth.growth_pct) == (9, 7, -22)
    assert quality.check_contamination(clean).first().pct_false_churn == D("16.67")
    assert quality.check_internal_leakage(clean, tables.accounts).first().result == "PASS"
    assert quality.check_overlaps(overlaps.overlap_pair_counts(clean, fx.AS_OF)).first().overlap_pair_count == 3
    anomalies = quality.check_churn_anomalies(monthly).collect()
    assert len(anomalies) == 5
    assert sorted(r.month_start.strftime("%Y-%m") for r in anomalies if r.result == "WARN") == ["2024-04", "2024-05"]
    orphans = quality.check_orphan_accounts(staging.clean_accounts(tables.accounts), tables.subscriptions).first()
    assert (orphans.orphan_count, orphans.result) == (1, "INFO")
    missing = quality.check_missing_end(clean).first()
    assert (missing.null_ended_at_count, missing.result) == (1, "FAIL")
    assert quality.assert_churn_rate_bounded(monthly).count() == 0
    assert quality.assert_churn_reconciles(clean, monthly).count() == 0
    assert quality.assert_no_internal_accounts(tables.accounts, staging.clean_accounts(tables.accounts)).count() == 0


def test_drift_tolerance_absorbs_late_replacement(tables):
    exact = staging.clean_subscriptions(tables.subscriptions, tables.accounts)
    drift = staging.clean_subscriptions(tables.subscriptions, tables.accounts, tolerance_seconds=3600)
    assert exact.filter("subscription_id = 112").first().is_plan_change_end is False
    assert drift.filter("subscription_id = 112").first().is_plan_change_end is True
    zero = staging.clean_subscriptions(tables.subscriptions, tables.accounts, tolerance_seconds=0)
    assert sorted(exact.collect()) == sorted(zero.collect())


def test_empty_input_gives_no_months(spark):
    empty = fx.build(spark, subscriptions=[])
    clean = staging.clean_subscriptions(empty.subscriptions, empty.accounts)
    assert churn.monthly_churn(clean, fx.AS_OF, 6).count() == 0


def test_month_without_live_accounts_has_null_rate(spark):
    rows = [(1, 1, 1, "cancelled", "2024-05-10", "2024-05-20")]
    t = fx.build(spark, subscriptions=fx.subscription_rows(rows))
    clean = staging.clean_subscriptions(t.subscriptions, t.accounts)
    got = churn.monthly_churn_rolling(clean, fx.AS_OF, 2).collect()
    may = got[0]
    assert (may.active_start, may.churned, may.churn_rate_pct, may.churn_rate_3mo_avg) == (0, 1, None, None)
