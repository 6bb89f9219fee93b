"""Building and testing the four churn marts.

A build stages the clean tables once (written, so every mart reads the same
rows and lost executors do not redo the staging), registers them as SQL views,
computes the marts for one shared ``as_of`` and writes each under a new run
folder. The run becomes visible only when its marker is written to ``_runs``
after all four marts: readers take the newest marked run, so a build stopped
midway leaves no partial mart behind, and a rerun simply publishes a newer run.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.operators import changes, churn, overlaps, quality, staging
from churnscope.plans import validation
from churnscope.plans.workspace import fresh_dir
from churnscope.sources.tables import load_tables, register_views

MARTS = ["mart_monthly_churn", "mart_churn_by_plan", "mart_first_vs_rechurn", "mart_subscription_overlaps"]
STAGED = ["clean_accounts", "plan_catalog", "clean_subscriptions"]


def _run_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def stage_tables(
    spark: SparkSession, location: str, staging_dir: str, current: bool = False
) -> dict[str, DataFrame]:
    """Write the clean accounts, plan catalog and clean rows once; return them read back.

    With ``current`` the clean rows come from the current state: the change
    feed applied to the subscriptions snapshot.
    """
    t = load_tables(spark, location, with_changes=current)
    subscriptions = t.subscriptions
    if current:
        if t.subscription_changes is None:
            raise FileNotFoundError(f"no subscription_changes table under {location}")
        subscriptions = changes.merge_subscription_changes(t.subscriptions, t.subscription_changes)
    frames = {
        "clean_accounts": staging.clean_accounts(t.accounts),
        "plan_catalog": staging.plan_catalog(t.plans),
        "clean_subscriptions": staging.clean_subscriptions(subscriptions, t.accounts),
    }
    out = {}
    for name, df in frames.items():
        path = os.path.join(staging_dir, name)
        df.write.mode("overwrite").parquet(path)
        out[name] = spark.read.parquet(path)
    return out


def _build(spark: SparkSession, location: str, output: str, run: str, as_of, current: bool) -> tuple[dict[str, DataFrame], DataFrame]:
    """Stage the tables and write the marts of a run, apart from the published ones; returns the staged tables and the row counts."""
    staged = stage_tables(spark, location, os.path.join(output, "staging", f"run={run}"), current)
    register_views(staged)
    clean = staged["clean_subscriptions"]
    with_plan = staging.subscriptions_with_plan(clean, staged["plan_catalog"])
    marts = {
        "mart_monthly_churn": churn.monthly_churn_rolling(clean, as_of, 12),
        "mart_churn_by_plan": churn.mrr_churn_by_plan(with_plan, as_of, 6),
        "mart_first_vs_rechurn": churn.first_vs_rechurn_share(clean, as_of, 12),
        "mart_subscription_overlaps": overlaps.subscription_overlaps(clean, as_of),
    }
    counts = None
    for name in MARTS:
        path = os.path.join(output, "builds", f"run={run}", name)
        marts[name].write.mode("overwrite").parquet(path)
        n = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("mart_name"), "row_count"
        )
        counts = n if counts is None else counts.unionByName(n)
    return staged, counts


def _publish(spark: SparkSession, output: str, run: str, counts: DataFrame, as_of) -> None:
    """Replace the published marts by those of a complete run, then mark it as the newest."""
    for name in MARTS:
        build = spark.read.parquet(os.path.join(output, "builds", f"run={run}", name))
        build.write.mode("overwrite").parquet(os.path.join(output, name))
    marker = counts.select("mart_name", "row_count", F.lit(mo.micros_of(as_of)).alias("as_of_micros"))
    marker.coalesce(1).write.mode("overwrite").parquet(os.path.join(output, "_runs", f"run={run}"))


def build_churn_marts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    as_of=mo.DEFAULT_AS_OF,
    current: bool = False,
) -> DataFrame:
    """Rebuild the four marts under ``output`` for one ``as_of``; one row per mart with its row count.

    ``<output>/<mart name>`` holds the rows of the newest build alone. It is replaced
    once all four marts are built, so a build that stops before leaves the earlier
    tables as they are. :func:`read_mart` also reads earlier builds.
    ``output`` defaults to a fresh folder under the shared checkpoint directory.
    With ``current`` the marts are built on the current state (see :func:`stage_tables`).
    """
    output, run = output or fresh_dir(spark, "marts"), _run_id()
    _, counts = _build(spark, location, output, run, as_of, current)
    _publish(spark, output, run, counts, as_of)
    return read_run_marker(spark, output, run)


def publish_checked_marts(spark: SparkSession, location: str, output: str | None = None, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    """Rebuild the four marts and publish them under ``output`` only if no validation check fails.

    The checks read the same staged rows as the marts. If one fails, the published marts stay as
    they are, or absent. One row per mart: ``mart_name``, the new mart's ``row_count``,
    ``published``, and ``failed_checks``, comma-joined in order, NULL if none fails.
    """
    output, run = output or fresh_dir(spark, "marts"), _run_id()
    staged, counts = _build(spark, location, output, run, as_of, current=False)
    t = load_tables(spark, location, with_changes=False)
    checks = validation.validation_checks(staged["clean_subscriptions"], t.accounts, t.subscriptions, as_of)
    failed = [row.check_name for row in checks.where("result = 'FAIL'").orderBy("check_no").collect()]
    if not failed:
        _publish(spark, output, run, counts, as_of)
    return counts.select("mart_name", "row_count", F.lit(not failed).alias("published"), F.lit(",".join(failed) or None).cast("string").alias("failed_checks"))


def build_current_churn_marts(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    as_of=mo.CURRENT_STATE_AS_OF,
) -> DataFrame:
    """Rebuild the four marts on the current state, so published marts follow the change feed.

    The feed is merged into the snapshot once, inside the staging step; the
    marts then read the staged current rows exactly as a snapshot build does.
    """
    return build_churn_marts(spark, location, output, as_of, current=True)


def latest_run(spark: SparkSession, output: str) -> str:
    """Identifier of the newest completed build under ``output``."""
    runs = spark.read.parquet(os.path.join(output, "_runs")).agg(F.max("run").alias("run"))
    return runs.first()["run"]


def read_run_marker(spark: SparkSession, output: str, run: str | None = None) -> DataFrame:
    run = run or latest_run(spark, output)
    return spark.read.parquet(os.path.join(output, "_runs", f"run={run}")).select(
        "mart_name", F.col("row_count").cast("bigint")
    )


def read_mart(spark: SparkSession, output: str, name: str, run: str | None = None) -> DataFrame:
    """A mart of the newest completed build (or of ``run``)."""
    run = run or latest_run(spark, output)
    return spark.read.parquet(os.path.join(output, "builds", f"run={run}", name))


def read_staged(spark: SparkSession, output: str, name: str, run: str | None = None) -> DataFrame:
    run = run or latest_run(spark, output)
    return spark.read.parquet(os.path.join(output, "staging", f"run={run}", name))


def _unique_failures(df: DataFrame, col: str) -> DataFrame:
    return (
        df.filter(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def _null_failures(df: DataFrame, col: str) -> DataFrame:
    return df.agg(F.count_if(F.col(col).isNull()).alias("failures"))


def _rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures"))


def test_churn_marts(
    spark: SparkSession, location: str, output: str | None = None, run: str | None = None
) -> DataFrame:
    """Run the declared column tests and custom assertions on a completed build.

    One row per test (``test_name``, ``failures``); every test runs and is
    reported, whatever the others find. Without ``output`` the marts are first
    built with their defaults into a fresh folder.
    """
    if output is None:
        output = fresh_dir(spark, "marts")
        build_churn_marts(spark, location, output)
    run = run or latest_run(spark, output)
    t = load_tables(spark, location, with_changes=False)
    staged = {name: read_staged(spark, output, name, run) for name in STAGED}
    mart = {name: read_mart(spark, output, name, run) for name in MARTS}

    source_rules = [
        "unique:plans.plan_id",
        "unique:accounts.account_id",
        "unique:subscriptions.subscription_id",
        "not_null:plans.plan_id",
        "not_null:accounts.account_id",
        "not_null:subscriptions.subscription_id",
        "not_null:accounts.company_name",
        "not_null:subscriptions.account_id",
        "not_null:subscriptions.plan_id",
        "not_null:subscriptions.status",
        "not_null:subscriptions.started_at",
        "accepted:subscriptions.status",
    ]
    report = quality.constraint_report(t.plans, t.accounts, t.subscriptions)
    parts = [
        report.filter(F.col("rule_name").isin(source_rules)).select(
            F.col("rule_name").alias("test_name"), F.col("violations").alias("failures")
        )
    ]

    def add(name: str, failures: DataFrame) -> None:
        parts.append(failures.select(F.lit(name).alias("test_name"), F.col("failures").cast("bigint")))

    for table, col in [
        ("clean_accounts", "account_id"),
        ("clean_subscriptions", "subscription_id"),
        ("plan_catalog", "plan_id"),
    ]:
        add(f"unique:{table}.{col}", _unique_failures(staged[table], col))
        add(f"not_null:{table}.{col}", _null_failures(staged[table], col))
    for table, col in [("mart_monthly_churn", "cohort_month"), ("mart_first_vs_rechurn", "churn_type")]:
        add(f"unique:{table}.{col}", _unique_failures(mart[table], col))
        add(f"not_null:{table}.{col}", _null_failures(mart[table], col))
    for table, col, frame in [
        ("clean_subscriptions", "account_id", staged["clean_subscriptions"]),
        ("clean_subscriptions", "is_plan_change_end", staged["clean_subscriptions"]),
        ("mart_monthly_churn", "churn_rate_pct", mart["mart_monthly_churn"]),
        ("mart_churn_by_plan", "logo_churn_rate_pct", mart["mart_churn_by_plan"]),
        ("mart_churn_by_plan", "mrr_churn_rate_pct", mart["mart_churn_by_plan"]),
    ]:
        add(f"not_null:{table}.{col}", _null_failures(frame, col))
    orphans = (
        staged["clean_subscriptions"]
        .filter(F.col("account_id").isNotNull())
        .join(staged["clean_accounts"].select("account_id"), "account_id", "left_anti")
    )
    add("relationship:clean_subscriptions.account_id", _rows(orphans))
    monthly = mart["mart_monthly_churn"]
    add("assert_churn_rate_bounded", _rows(quality.assert_churn_rate_bounded(monthly)))
    add(
        "assert_churn_reconciles",
        _rows(quality.assert_churn_reconciles(staged["clean_subscriptions"], monthly)),
    )
    add(
        "assert_no_internal_accounts",
        _rows(quality.assert_no_internal_accounts(t.accounts, staged["clean_accounts"])),
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
