"""Jobs that write tables: ingest, mart builds and tests, dashboard, and the change stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.functions import months as mo
from churnscope.operators import changes, churn, staging
from churnscope.plans import dashboard, jobs, marts
from churnscope.sources import ingest
from churnscope.sources.tables import load_tables
from churnscope.streaming import changes as streaming
from oracle import compare


def test_ingest_loaded_plus_rejected_is_distinct_read(spark, data_dir, scratch_dir):
    location = os.path.join(data_dir, "odd")
    counts = {r.table_name: r for r in ingest.ingest_billing_tables(spark, location, scratch_dir).collect()}
    for table in ("plans", "accounts", "subscriptions"):
        raw = spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(os.path.join(location, f"{table}.parquet"))
        r = counts[table]
        assert r.rows_read == raw.count()
        assert r.rows_loaded + r.rows_rejected == raw.distinct().count()
    loaded = spark.read.parquet(os.path.join(scratch_dir, "subscriptions"))
    accounts = spark.read.parquet(os.path.join(scratch_dir, "accounts"))
    assert loaded.join(accounts, "account_id", "left_anti").count() == 0
    assert loaded.groupBy("subscription_id").count().filter("count > 1").count() == 0
    assert set(r.status for r in loaded.select("status").distinct().collect()) <= set(schemas.SUBSCRIPTION_STATUSES)
    quarantine = spark.read.parquet(os.path.join(scratch_dir, "quarantine"))
    assert quarantine.filter(F.size("reasons") == 0).count() == 0


def test_changes_load_again_without_a_difference(spark, data_dir, scratch_dir):
    location = os.path.join(data_dir, "odd")
    tables = ("subscription_changes", "quarantine")
    written = lambda: [sorted(spark.read.parquet(os.path.join(scratch_dir, name)).toJSON().collect()) for name in tables]
    report = ingest.ingest_subscription_changes(spark, location, scratch_dir).collect()
    before = written()
    assert ingest.ingest_subscription_changes(spark, location, scratch_dir).collect() == report
    assert written() == before
    assert [sum(r.rows_loaded for r in report), sum(r.rows_rejected for r in report)] == [len(rows) for rows in before]


def test_changes_are_screened_by_operation(spark):
    # Made-up deliveries: good, repeated a day later, and one for each reason; a delete needs nothing but its op.
    at, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [(1, "insert", 1, 1, 1, "active", late), (1, "insert", 1, 1, 1, "active", at), (2, "Insert", 1, 1, 1, "active", at), (3, "update", 1, 9, None, "Active", at), (4, "delete", 1, None, 9, "gone", at), (5, None, 1, 1, 1, "active", at)]
    feed = spark.createDataFrame([(*r[:6], at, None, at, r[6]) for r in rows], schemas.SUBSCRIPTION_CHANGES)
    accounts, plans = spark.sql("select 1L account_id union all select 1L"), spark.sql("select 1L plan_id")
    found = {r.change_id: (r.received_at, r.reasons) for r in ingest.screen_changes(feed, accounts, plans).collect()}
    unknown = ["relationship:account_id", "relationship:plan_id", "accepted:status"]
    assert found == {1: (at, []), 2: (at, ["accepted:op"]), 3: (at, unknown), 4: (at, []), 5: (at, ["accepted:op"])}


def test_marts_build_publish_and_test(spark, data_dir, scratch_dir):
    location = os.path.join(data_dir, "sf0.001")
    built = {r.mart_name: r.row_count for r in marts.build_churn_marts(spark, location, scratch_dir).collect()}
    assert built["mart_monthly_churn"] == jobs.monthly_churn_rolling(spark, location).count()
    assert built["mart_subscription_overlaps"] == jobs.subscription_overlaps(spark, location).count()
    first = sorted(marts.read_mart(spark, scratch_dir, "mart_churn_by_plan").collect())
    marts.build_churn_marts(spark, location, scratch_dir)
    assert sorted(marts.read_mart(spark, scratch_dir, "mart_churn_by_plan").collect()) == first
    assert sorted(spark.read.parquet(os.path.join(scratch_dir, "mart_churn_by_plan")).collect()) == first
    results = {r.test_name: r.failures for r in marts.test_churn_marts(spark, location, scratch_dir).collect()}
    assert len(results) == 31
    assert results["unique:clean_subscriptions.subscription_id"] == 0
    assert results["assert_churn_reconciles"] == 0
    assert results["assert_no_internal_accounts"] == 0
    assert results["not_null:clean_subscriptions.is_plan_change_end"] == 0


def test_marts_are_published_only_if_no_check_fails(spark, data_dir, scratch_dir):
    raw = os.path.join(data_dir, "sf0.001")
    good = os.path.join(scratch_dir, "good")  # without the rows that make a check fail
    for name in ("plans", "accounts", "subscriptions"):
        table = spark.read.parquet(os.path.join(raw, f"{name}.parquet"))
        if name == "subscriptions":
            table = table.where("status <> 'cancelled' or ended_at is not null")
        table.write.parquet(os.path.join(good, f"{name}.parquet"))
    output = os.path.join(scratch_dir, "published")
    blocked = marts.publish_checked_marts(spark, raw, output).collect()
    assert {(r.published, r.failed_checks) for r in blocked} == {(False, "missing_ended_at")}
    assert not os.path.exists(os.path.join(output, "mart_monthly_churn"))
    built = marts.publish_checked_marts(spark, good, output).collect()
    assert {(r.published, r.failed_checks) for r in built} == {(True, None)}
    tables = lambda: {r.mart_name: sorted(spark.read.parquet(os.path.join(output, r.mart_name)).collect()) for r in built}
    before = tables()
    assert {name: len(rows) for name, rows in before.items()} == {r.mart_name: r.row_count for r in built}
    marts.publish_checked_marts(spark, raw, output).collect()
    assert tables() == before


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_marts_follow_the_change_feed(spark, data_dir, scratch_dir, folder):
    location = os.path.join(data_dir, folder)
    output = os.path.join(scratch_dir, "current")
    built = {r.mart_name: r.row_count for r in marts.build_current_churn_marts(spark, location, output).collect()}
    assert set(built) == set(marts.MARTS)
    expected = {
        "mart_monthly_churn": jobs.current_monthly_churn(spark, location),
        "mart_churn_by_plan": jobs.current_mrr_churn_by_plan(spark, location),
        "mart_first_vs_rechurn": jobs.current_first_vs_rechurn(spark, location),
    }
    for name, df in expected.items():
        mart = marts.read_mart(spark, output, name)
        assert mart.columns == df.columns
        assert sorted(mart.collect()) == sorted(df.collect()), name
        assert built[name] == mart.count()


def test_dashboard_parts_agree_with_queries(spark, data_dir, scratch_dir):
    location = os.path.join(data_dir, "sf0.001")
    kpi = dashboard.refresh_dashboard(spark, location, scratch_dir).collect()
    assert kpi == jobs.kpi_summary(spark, location).collect()
    trend = spark.read.parquet(os.path.join(scratch_dir, "trend")).collect()
    assert sorted(trend) == sorted(jobs.churn_trend_dashboard(spark, location).collect())
    card = spark.read.parquet(os.path.join(scratch_dir, "scorecard")).collect()
    assert sorted(card) == sorted(jobs.quality_scorecard(spark, location).collect())


def _split_feed(spark, location, folder, pieces=4):
    """Write the feed in arrival order as ``pieces`` files, as a landing folder receives it."""
    feed = spark.read.schema(schemas.SUBSCRIPTION_CHANGES).parquet(os.path.join(location, "subscription_changes.parquet"))
    ordered = feed.withColumn("_piece", F.ntile(pieces).over(Window.orderBy("received_at", "change_id")))
    paths = []
    for i in range(1, pieces + 1):
        path = os.path.join(folder, f"piece-{i}")
        ordered.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_resumes_and_matches_batch_merge(spark, data_dir, scratch_dir):
    location = os.path.join(data_dir, "odd")
    pieces = _split_feed(spark, location, os.path.join(scratch_dir, "pieces"))
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    state = os.path.join(scratch_dir, "state")
    expected = jobs.merge_subscription_changes(spark, location).collect()

    def land(i):
        for name in os.listdir(pieces[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(pieces[i], name), os.path.join(landing, f"{i}-{name}"))

    land(0)
    land(1)
    streaming.stream_subscription_changes(spark, location, state, feed_path=landing, max_files_per_trigger=1)
    # Stopped here; more of the feed arrives, including a repeated delivery of piece 1.
    land(2)
    land(3)
    for name in os.listdir(pieces[1]):
        if name.endswith(".parquet"):
            os.link(os.path.join(pieces[1], name), os.path.join(landing, f"again-{name}"))
    got = streaming.stream_subscription_changes(spark, location, state, feed_path=landing, max_files_per_trigger=1)
    assert not compare(got.collect(), expected, got.columns)
    # A batch that compacts is replayed after its base was written.
    snapshot, table = load_tables(spark, location).subscriptions, os.path.join(state, "table")
    for _ in range(2):
        streaming._compact(spark, snapshot, table, 2)
    assert not compare(streaming.read_current_subscriptions(spark, snapshot, table).collect(), expected, got.columns)


def test_streamed_monthly_matches_current_state(spark, data_dir, scratch_dir):
    location = os.path.join(data_dir, "sf0.001")
    got = streaming.stream_current_monthly_churn(spark, location, scratch_dir).collect()
    assert got == jobs.current_monthly_churn(spark, location).collect()


def test_every_batch_publishes_the_monthly_churn_of_all_changes_so_far(spark, data_dir, scratch_dir):
    location = os.path.join(data_dir, "odd")
    t = load_tables(spark, location)
    landing, output = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "stream")
    os.makedirs(landing)
    # Besides the feed, made-up changes: a deleted row, and one that moves to another account.
    first = t.subscriptions.where("started_at < '2026-06-01' and ended_at is null and status = 'active'").orderBy("subscription_id").limit(2).collect()
    at = dt.datetime(2027, 6, 1)
    moved = [(-k, op, r.subscription_id, account, r.plan_id, r.status, r.started_at, None, at, at) for k, (op, r, account) in enumerate([("delete", first[0], first[0].account_id), ("update", first[1], first[0].account_id)])]
    spark.createDataFrame(moved, schemas.SUBSCRIPTION_CHANGES).coalesce(1).write.parquet(os.path.join(scratch_dir, "moved"))
    for i, piece in enumerate([*_split_feed(spark, location, os.path.join(scratch_dir, "pieces"), 2), os.path.join(scratch_dir, "moved")]):
        for name in os.listdir(piece):
            if name.endswith(".parquet"):
                os.link(os.path.join(piece, name), os.path.join(landing, f"{i}-{name}"))
    streaming.stream_current_monthly_churn(spark, location, output, feed_path=landing, max_files_per_trigger=1)
    table = os.path.join(output, "table")
    for batch in range(3):
        log = spark.read.parquet(os.path.join(table, "log")).where(F.col("batch") <= batch).select("subscription_id", "v")
        current = changes.current_rows(changes.latest_versions(changes.snapshot_versions(t.subscriptions).unionByName(log)))
        expected = churn.monthly_churn_rolling(staging.clean_subscriptions(current, t.accounts), mo.CURRENT_STATE_AS_OF, 12)
        assert spark.read.parquet(os.path.join(output, "monthly", f"batch={batch}")).orderBy("cohort_month").collect() == expected.collect()


def test_stream_follows_a_changed_reporting_time(spark, data_dir, scratch_dir):
    location = os.path.join(data_dir, "sf0.001")
    streaming.stream_current_monthly_churn(spark, location, output=scratch_dir)
    as_of = "2026-06-30 12:00:00"
    again = streaming.stream_current_monthly_churn(spark, location, output=scratch_dir, as_of=as_of)
    assert again.collect() == jobs.current_monthly_churn(spark, location, as_of=as_of).collect()


def test_change_feed_loads_by_file_system_address(spark, data_dir):
    plain = os.path.join(data_dir, "sf0.001")
    rows = jobs.current_monthly_churn(spark, f"file://{plain}").collect()
    assert rows == jobs.current_monthly_churn(spark, plain).collect()


def test_monthly_churn_filters_reach_the_scan(spark, data_dir):
    plan = jobs.monthly_churn(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert any("LessThan(started_at" in line for line in plan.splitlines() if "PushedFilters" in line)
