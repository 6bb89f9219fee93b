"""Reports over many months keep one row for each account, or one for years of months, until accounts are counted."""

import datetime as dt

import pytest

from churnscope import schemas
from churnscope.operators import activity, churn_risk, lifetimes, movements


def _rows(spark):
    at = lambda year, month: dt.datetime(year, month, 5, tzinfo=dt.timezone.utc)
    rows = [(1, 1, 1, "active", at(2020, 1), None, at(2020, 1)), (2, 1, 1, "cancelled", at(2025, 11), at(2026, 3), at(2026, 3))]
    return spark.createDataFrame(rows, schemas.SUBSCRIPTIONS).selectExpr("*", "false as is_plan_change_end", "'annual' as billing_cycle", "cast(9.99 as decimal(10,2)) as price_usd")


@pytest.mark.parametrize("report", [movements.mrr_movements, lifetimes.seat_contraction, churn_risk.account_months])
def test_rows_are_not_multiplied_by_months_before_they_are_added_up(spark, report):
    plan = report(_rows(spark))._jdf.queryExecution().optimizedPlan().toString()
    below = plan[plan.index("Aggregate [account_id") :]
    assert "sequence(" not in below


def test_distinct_months_equal_brute_force(spark):
    spans = [(1, 24_200, 24_320), (1, 24_318, 24_330), (2, 24_247, 24_247), (2, 24_250, 24_250), (2, 24_250, 24_251), (3, 24_300, 24_299), (4, -3, 2), (None, 5, 5)]
    rows = spark.createDataFrame(spans, "k long, first int, last int")
    expected = sorted({(k, m) for k, first, last in spans for m in range(first, last + 1)}, key=str)
    for since in (0, 24_247):
        sets = activity.month_sets(rows, ["k"], since)
        assert sorted(((r.k, r._m) for r in activity.listed_months(sets, since).collect()), key=str) == expected
        assert sets.where("k = 1").count() <= 4
