"""Returning customers, plan paths and churn risk: brute force on made-up rows, and laws on the given tables."""

import datetime as dt
import os
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from churnscope.operators import customers, plan_paths
from churnscope.plans import jobs

DAY = dt.timedelta(days=1)
START = dt.datetime(2025, 1, 1)


@pytest.mark.parametrize("target_rows", [100_000, 7])
def test_successors_of_a_common_name(spark, target_rows):
    # Invented: 60 accounts of one name in several spellings, some of which start after their own last churn.
    rnd = random.Random(4)
    first = {k: START + DAY * rnd.randrange(40) for k in range(60)}
    churned = {k: START + DAY * rnd.randrange(40) for k in range(0, 60, 2)}
    names = [(k, rnd.choice(["Acme  Foods", " acme foods", "ACME\tFoods\n"])) for k in first] + [(90, " "), (91, ""), (92, None), (93, "Acme, Foods")]
    later = [(k, START + DAY * 50) for k in (90, 91, 92, 93)]
    clean = spark.createDataFrame([*first.items(), *later], "account_id bigint, started_at timestamp")
    lost = spark.createDataFrame([*churned.items(), (90, START)], "account_id bigint, last_churned_at timestamp")
    accounts = spark.createDataFrame(names, "account_id bigint, company_name string")
    expected = set()
    for k, end in churned.items():
        after = [(at, other) for other, at in first.items() if other != k and at > end and at <= START + DAY * 35]
        if after:
            expected.add((k, end, min(after)[1], min(after)[0]))
    found = customers.reopened_accounts(clean, accounts, lost, START + DAY * 35, target_rows).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_lost_accounts_are_found_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    # Invented: one lost account, and one of the same name that starts the day after.
    clean = spark.createDataFrame([(1, START - DAY), (2, START + DAY)], "account_id bigint, started_at timestamp")
    accounts = spark.createDataFrame([(1, "Acme"), (2, "acme")], "account_id bigint, company_name string")
    lost = spark.createDataFrame([(1, START)], "account_id bigint, last_churned_at timestamp")
    found = customers.reopened_accounts(clean, accounts, lost.mapInArrow(counted, lost.schema), START + DAY * 35).collect()
    assert [tuple(r) for r in found] == [(1, START, 2, START + DAY)] and seen.value == 1


def _patterns(path):
    return {tuple(path[i] for i in chosen) for n in range(2, len(path) + 1) for chosen in combinations(range(len(path)), n)}


@pytest.mark.parametrize("target_rows", [100_000, 3])
def test_plan_paths_are_those_of_an_enumeration(spark, target_rows):
    # Invented: short histories of 12 accounts on three plans, with equal starts.
    rnd = random.Random(5)
    rows = [(n, n % 12, START + dt.timedelta(hours=rnd.randrange(30)), rnd.choice("ABC"), "monthly") for n in range(90)]
    paths = {}
    for _, account, _, plan, cycle in sorted(rows, key=lambda r: (r[2], r[0])):
        path = paths.setdefault(account, [])
        if path[-1:] != [f"{plan} {cycle}"]:
            path.append(f"{plan} {cycle}")
    followers = {}
    for path in paths.values():
        for pattern in _patterns(path):
            followers[pattern] = followers.get(pattern, 0) + 1
    with_plan = spark.createDataFrame(rows, "subscription_id bigint, account_id bigint, started_at timestamp, plan_name string, billing_cycle string")
    found = plan_paths.frequent_plan_paths(with_plan, 25, target_rows).collect()
    assert {tuple(r.pattern): r.accounts for r in found} == {p: n for p, n in followers.items() if n >= 3}
    assert any(len(r.pattern) > 3 for r in found)
    assert all(round(float(r.share_pct), 2) == round(r.accounts * 100 / 12 + 1e-9, 2) for r in found)


def test_no_subscriptions_have_no_paths(spark):
    nothing = spark.createDataFrame([], "subscription_id bigint, account_id bigint, started_at timestamp, plan_name string, billing_cycle string")
    assert plan_paths.frequent_plan_paths(nothing).collect() == []


def test_risk_scores_rank_churn_and_ignore_later_events(spark, data_dir, scratch_dir):
    location, month = os.path.join(data_dir, "sf0.01"), "timestamp '2026-09-01 00:00:00'"
    scores = {r.account_id: r.churn_probability for r in jobs.churn_risk_scores(spark, location, output=os.path.join(scratch_dir, "risk")).collect()}
    active = jobs.active_at_month_start(spark, location, months=1).select("account_id").distinct().collect()
    assert set(scores) == {r.account_id for r in active}
    churned = {r.account_id for r in jobs.churn_events(spark, location).where(f"churn_month = {month}").collect()} & set(scores)
    stayed = [p for k, p in scores.items() if k not in churned]
    right = sum((scores[k] > p) + (scores[k] == p) / 2 for k in churned for p in stayed)
    assert right > 0.7 * len(churned) * len(stayed)
    assert 0.6 < sum(scores.values()) / len(churned) < 1.6
    assert spark.read.parquet(os.path.join(scratch_dir, "risk", "quality")).where("ranked_right > 0.65 and expected > 0").count() == 1

    # The same tables as they were when the month began.
    known = os.path.join(scratch_dir, "known")
    for name in ("plans", "accounts", "subscriptions"):
        table = spark.read.parquet(os.path.join(location, f"{name}.parquet"))
        if name == "subscriptions":
            later = F.coalesce(F.col("ended_at") >= F.expr(month), F.lit(False))
            table = table.where(f"started_at < {month}").withColumns(
                {
                    "status": F.when(later & (F.col("status") != "paused"), "active").otherwise(F.col("status")),
                    "ended_at": F.when(~later, F.col("ended_at")),
                    "updated_at": F.least("updated_at", F.expr(month)),
                }
            )
        table.write.parquet(os.path.join(known, f"{name}.parquet"))
    again = {r.account_id: r.churn_probability for r in jobs.churn_risk_scores(spark, known).collect()}
    assert again == pytest.approx(scores, abs=1e-6)


def test_no_earlier_months_give_no_risk(spark, data_dir):
    scores = jobs.churn_risk_scores(spark, os.path.join(data_dir, "sf0.001"), as_of="1990-01-01")
    assert scores.collect() == []


@pytest.mark.parametrize("report, exact, keys", [(jobs.approx_monthly_churn, jobs.monthly_churn, ["cohort_month"]), (jobs.approx_churn_by_plan, jobs.churn_by_plan, ["month", "plan_name", "billing_cycle"])])
def test_estimated_counts_are_within_two_percent(spark, data_dir, report, exact, keys):
    location = os.path.join(data_dir, "sf0.1")
    estimates = {tuple(r[k] for k in keys): r for r in report(spark, location).collect()}
    rows = exact(spark, location).collect()
    assert len(rows) == len(estimates) > 0
    for r in rows:
        estimate = estimates[tuple(r[k] for k in keys)]
        assert estimate.active_start == pytest.approx(r.active_start, rel=0.02)
        assert estimate.churned == pytest.approx(r.churned, rel=0.02)
        assert estimate.churn_rate_pct == pytest.approx(100 * r.churned / r.active_start, rel=0.04)
