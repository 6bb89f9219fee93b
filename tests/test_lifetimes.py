"""Periods, seats, lookups and lifetimes when large accounts are split; laws that tie the new reports to older ones."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.operators import changes, lifetimes
from churnscope.plans import jobs


@pytest.fixture(scope="module")
def location(data_dir):
    return f"{data_dir}/sf0.001"


def _made_up_rows(spark, rows_of_hot_account=600):
    """Invented subscriptions, most of them of one account and on whole hours, so that many touch; one lies far back."""
    rnd = random.Random(9)
    rows = [(0, 42, "active", dt.datetime(1975, 1, 1), dt.datetime(1975, 1, 2))]
    for k in range(1, rows_of_hot_account):
        start = dt.datetime(2025, 9, 1) + dt.timedelta(hours=rnd.randrange(9000))
        end = None if k % 200 == 0 and start.year == 2026 else start + dt.timedelta(hours=rnd.choice([0, 1, 2, 9, -5]))
        rows.append((k, 42 if k % 10 else k % 7, rnd.choice(["active", "cancelled", "paused"]), start, end))
    return spark.createDataFrame(rows, "subscription_id bigint, account_id bigint, status string, started_at timestamp, ended_at timestamp")


def test_split_accounts_have_the_same_periods_and_seats(spark):
    rows = _made_up_rows(spark)
    for report in (lifetimes.customer_periods, lifetimes.seat_contraction):
        whole = report(rows).collect()
        assert len(whole) > 12 and sorted(whole) == sorted(report(rows, target_rows=5).collect())


def test_periods_neither_overlap_nor_touch(spark):
    rows = _made_up_rows(spark)
    periods = sorted(lifetimes.customer_periods(rows, target_rows=20).collect(), key=lambda r: (r.account_id, r.period_no))
    assert sum(r.subscriptions for r in periods) == rows.where("ended_at is null or ended_at > started_at").count()
    for a, b in zip(periods, periods[1:]):
        if a.account_id == b.account_id:
            assert b.period_no == a.period_no + 1 and a.ended_at is not None and a.ended_at < b.started_at
        else:
            assert b.period_no == 1


def test_opening_seats_are_active_rows(spark, location):
    opening = jobs.active_at_month_start(spark, location).groupBy("month_start", "account_id").count()
    seats = jobs.seat_contraction(spark, location).where("opening_seats > 0").select("month_start", "account_id", "opening_seats")
    assert sorted(opening.collect()) == sorted(seats.collect())


def test_states_of_split_subscriptions_and_after_all_changes(spark, location):
    tables = jobs._tables(spark, location)
    asked = changes.recorded_instants(tables.subscriptions, tables.subscription_changes)
    whole = changes.subscription_state_at(asked, tables.subscriptions, tables.subscription_changes)
    split = changes.subscription_state_at(asked, tables.subscriptions, tables.subscription_changes, target_rows=1)
    assert whole.exceptAll(split).count() == split.exceptAll(whole).count() == 0
    late = asked.select("subscription_id", F.lit("2100-01-01").cast("timestamp").alias("at_time")).union(spark.sql("select -1L, timestamp '2100-01-01'"))
    found = jobs.subscription_state_at(spark, location, late)
    assert found.where("subscription_id = -1 and valid_from is null").count() == 1
    merged = changes.merge_subscription_changes(tables.subscriptions, tables.subscription_changes)
    current = found.where("valid_from is not null").select("subscription_id", "account_id", "plan_id", "status", "started_at", "ended_at", F.col("valid_from").alias("updated_at"))
    assert current.exceptAll(merged).count() == merged.exceptAll(current).count() == 0


def test_restated_months_are_the_current_ones(spark, location):
    restated = jobs.churn_restatement(spark, location, months=4).select("cohort_month", "restated_active", "restated_churned", "restated_rate_pct").collect()
    current = jobs.current_monthly_churn(spark, location, months=4).select("cohort_month", "active_start", "churned", "churn_rate_pct").collect()
    assert [tuple(r) for r in restated] == [tuple(r) for r in current]


def test_months_closed_after_the_last_arrival_agree(spark, location):
    rows = jobs.churn_restatement(spark, location, as_of="2027-06-15", months=3).collect()
    assert all(r.reported_active == r.restated_active and r.churned_change == 0 for r in rows)


@pytest.mark.parametrize("as_of, months", [(mo.DEFAULT_AS_OF, 12), ("2026-03-01", 1), ("2026-09-30", 80)])
def test_lifetime_quantiles_are_within_a_hundredth(spark, data_dir, as_of, months):
    place = f"{data_dir}/sf0.01"
    window = mo.window(as_of, months)
    churned = jobs.subscriptions_with_plan(spark, place).where("status = 'cancelled' and not is_plan_change_end and ended_at >= started_at").where(window.contains(F.col("ended_at")))
    days = ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(86_400e6)).alias("days")
    exact = {}
    for r in churned.select("plan_name", "billing_cycle", days).collect():
        exact.setdefault((r.plan_name, r.billing_cycle), []).append(r.days)
    found = jobs.churned_lifetime_quantiles(spark, place, as_of, months).collect()
    assert {(r.plan_name, r.billing_cycle): r.churned_subscriptions for r in found} == {k: len(v) for k, v in exact.items()}
    for r in found:
        own = sorted(exact[r.plan_name, r.billing_cycle])
        at = lambda percent: own[max(0, math.ceil(len(own) * percent / 100) - 1)]
        for percent, estimate in ((10, r.p10_days), (50, r.p50_days), (90, r.p90_days)):
            assert at(percent - 1) <= estimate <= at(percent + 1)


def test_survival_of_a_worked_example(spark):
    # Invented: four subscriptions, followed for 10, 10, 20 and 30 days; the second is a plan change.
    start = dt.datetime(2026, 1, 1)
    ends = [(10, "cancelled", False), (10, "cancelled", True), (20, "cancelled", False), (None, "active", False)]
    rows = [("Team", "annual", status, start, end and start + dt.timedelta(days=end), flag) for end, status, flag in ends]
    with_plan = spark.createDataFrame(rows, "plan_name string, billing_cycle string, status string, started_at timestamp, ended_at timestamp, is_plan_change_end boolean")
    found = [tuple(r)[2:] for r in lifetimes.plan_survival_curves(with_plan, "2026-01-31").orderBy("day").collect()]
    assert found == [(10, 4, 1, 0.75), (20, 2, 1, 0.375)]
