"""Keeping the current subscriptions table fresh from the change feed, as a stream.

The feed is read with Structured Streaming in arrival order, in micro-batches.
Each micro-batch is reduced to the newest version per subscription it carries
and appended to a version log under ``log/batch=<id>``. The current table is the
newest version per subscription over the snapshot, the latest compacted base
and the log, with deleted subscriptions left out.

Why this is exactly-once without a transactional sink: "newest version wins" is
a ``max`` -- commutative, associative and idempotent. A micro-batch replayed after
a crash rewrites the same ``batch=<id>`` folder with the same rows, repeated
deliveries and late rows fold in like any other, and a stale version can never
replace a newer one. Deletes stay in the log and the base as tombstones, so a
late, older update cannot resurrect a deleted subscription.

Each micro-batch writes only its own rows. Every ``compact_every`` batches the
base is rewritten (snapshot, previous base and log folded into one table under
``base/upto=<id>``), so reads do not grow with the log.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.functions import months as mo
from churnscope.operators import changes, churn, staging
from churnscope.plans.workspace import fresh_dir, written_once

COMPACT_EVERY = 20


def _fs(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm_path, fs = _fs(spark, path)
    return fs.exists(jvm_path)


def _latest_complete_base(spark: SparkSession, base_dir: str, before: int | None = None) -> int | None:
    """Newest ``upto`` (below ``before``) of a compacted base whose write committed (has ``_SUCCESS``)."""
    if not _exists(spark, base_dir):
        return None
    jvm_path, fs = _fs(spark, base_dir)
    done = []
    for status in fs.listStatus(jvm_path):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            done.append(int(name.split("=", 1)[1]))
    return max((n for n in done if before is None or n < before), default=None)


def _read_versions(spark: SparkSession, table_dir: str, before: int | None = None) -> tuple[DataFrame | None, DataFrame | None]:
    """``(base, log)`` versions stored under ``table_dir``; either may be missing."""
    base = log = None
    base_dir = os.path.join(table_dir, "base")
    log_dir = os.path.join(table_dir, "log")
    upto = _latest_complete_base(spark, base_dir, before)
    if upto is not None:
        base = spark.read.parquet(os.path.join(base_dir, f"upto={upto}")).select("subscription_id", "v")
    if _exists(spark, log_dir):
        log = spark.read.parquet(log_dir)
        if upto is not None:
            log = log.filter(F.col("batch") > upto)
        log = log.select("subscription_id", "v")
    return base, log


def current_versions(spark: SparkSession, snapshot: DataFrame, table_dir: str, before: int | None = None) -> DataFrame:
    """Newest version per subscription (tombstones included) over snapshot, base and log. ``before`` leaves out bases from that batch on."""
    versions = changes.snapshot_versions(snapshot.select(*schemas.SUBSCRIPTION_COLUMNS))
    base, log = _read_versions(spark, table_dir, before)
    for part in (base, log):
        if part is not None:
            versions = versions.unionByName(part)
    return changes.latest_versions(versions)


def read_current_subscriptions(spark: SparkSession, snapshot: DataFrame, table_dir: str) -> DataFrame:
    """The current subscriptions table maintained under ``table_dir``."""
    return changes.current_rows(current_versions(spark, snapshot, table_dir))


def _compact(spark: SparkSession, snapshot: DataFrame, table_dir: str, upto: int) -> None:
    # A replayed batch writes its base again, so it must not read that base.
    folded = current_versions(spark, snapshot, table_dir, before=upto)
    folded.write.mode("overwrite").parquet(os.path.join(table_dir, "base", f"upto={upto}"))


def start_change_stream(
    spark: SparkSession,
    feed_path: str,
    snapshot: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    *,
    max_files_per_trigger: int | None = None,
    compact_every: int = COMPACT_EVERY,
    on_batch=None,
    trigger: dict | None = None,
):
    """Start the stream that folds the change feed at ``feed_path`` into ``table_dir``.

    ``checkpoint_dir`` holds the stream's progress; starting again with the same
    folder resumes after the last committed micro-batch. ``on_batch(batch_id)``
    runs after each micro-batch is stored (e.g. to publish derived tables).
    Returns the ``StreamingQuery``.
    """
    reader = spark.readStream.schema(schemas.SUBSCRIPTION_CHANGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm_path, fs = _fs(spark, feed_path)
    if fs.isFile(jvm_path):
        # A file source watches a folder: watch the file's folder, limited to its name.
        feed = reader.option("pathGlobFilter", os.path.basename(feed_path)).parquet(os.path.dirname(feed_path))
    else:
        feed = reader.parquet(feed_path)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        newest = changes.latest_versions(changes.feed_versions(batch))
        newest.write.mode("overwrite").parquet(os.path.join(table_dir, "log", f"batch={batch_id}"))
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            _compact(spark, snapshot, table_dir, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    writer = feed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def touched_states(spark: SparkSession, snapshot: DataFrame, table_dir: str, since: int, upto: int) -> DataFrame:
    """All subscriptions of the accounts that batches after ``since`` up to ``upto`` touch: ``(subscription_id, account_id, before, after)``.

    ``before`` and ``after`` are a subscription's newest versions at ``since`` and ``upto``. There is one
    row for each touched account that either belongs to. Only versions of these subscriptions are
    shuffled; the rest of the table is scanned and left out.
    """
    base_dir = os.path.join(table_dir, "base")
    base = _latest_complete_base(spark, base_dir, since + 1)
    log = spark.read.parquet(os.path.join(table_dir, "log")).where(F.col("batch") <= upto)
    versions = changes.snapshot_versions(snapshot.select(*schemas.SUBSCRIPTION_COLUMNS)).withColumn("new", F.lit(False))
    if base is not None:
        folded = spark.read.parquet(os.path.join(base_dir, f"upto={base}")).select("subscription_id", "v", F.lit(False).alias("new"))
        versions, log = versions.unionByName(folded), log.where(F.col("batch") > base)
    versions = versions.unionByName(log.select("subscription_id", "v", (F.col("batch") > since).alias("new")))

    changed = versions.where("new").select("subscription_id").distinct()
    touched = versions.join(changed, "subscription_id", "left_semi").select(F.col("v.account_id").alias("account_id")).distinct()
    members = versions.withColumn("account_id", F.col("v.account_id")).join(touched, "account_id", "left_semi").select("subscription_id").distinct()
    newest = versions.join(members, "subscription_id", "left_semi").groupBy("subscription_id").agg(F.max(F.when(~F.col("new"), F.col("v"))).alias("before"), F.max("v").alias("after"))
    owners = F.array_distinct(F.array("before.account_id", "after.account_id"))
    return newest.withColumn("account_id", F.explode(owners)).join(touched, "account_id", "left_semi")


def _churn_counts(current: DataFrame, accounts: DataFrame, win: mo.MonthWindow) -> DataFrame:
    """Monthly counts that can be added up over disjoint sets of accounts; the marker counts rows."""
    clean = staging.clean_subscriptions(current, accounts, dedupe=False)
    rows = clean.agg(F.count("*").alias("n")).select(F.lit("E").alias("kind"), F.lit(-1).alias("m"), "n")
    return churn.monthly_counts(clean, win).where("kind <> 'E'").unionByName(rows)


def updated_churn_counts(counts: DataFrame, states: DataFrame, accounts: DataFrame, win: mo.MonthWindow) -> DataFrame:
    """``counts`` after taking out what the accounts of ``states`` added to them before, and adding what they do now."""
    parts = counts
    for side, sign in (("before", -1), ("after", 1)):
        version = F.when(F.col(f"{side}.account_id") == F.col("account_id"), F.col(side)).alias("v")
        own = _churn_counts(changes.current_rows(states.select("subscription_id", version)), accounts, win)
        parts = parts.unionByName(own.withColumn("n", F.col("n") * sign))
    return parts.groupBy("kind", "m").agg(F.sum("n").alias("n")).where("n > 0")


def stream_subscription_changes(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    feed_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the change stream over everything available and return the current table.

    The snapshot is ``location/subscriptions.parquet``; the feed defaults to
    ``location/subscription_changes.parquet``. State lives under ``output``
    (``table`` and ``checkpoint``), so calling again with the same ``output``
    resumes where the last run stopped (default: a fresh folder under the shared
    checkpoint directory).
    """
    output = output or fresh_dir(spark, "subscription-stream")
    snapshot = spark.read.schema(schemas.SUBSCRIPTIONS).parquet(os.path.join(location, "subscriptions.parquet"))
    feed = feed_path or os.path.join(location, "subscription_changes.parquet")
    table_dir = os.path.join(output, "table")
    query = start_change_stream(
        spark,
        feed,
        snapshot,
        table_dir,
        os.path.join(output, "checkpoint"),
        max_files_per_trigger=max_files_per_trigger,
    )
    query.awaitTermination()
    return read_current_subscriptions(spark, snapshot, table_dir)


def stream_current_monthly_churn(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    as_of=mo.CURRENT_STATE_AS_OF,
    months: int = 12,
    feed_path: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the current-state monthly churn table published while the feed streams in.

    After every micro-batch the monthly table is written to ``output/monthly/batch=<id>``; the
    latest one is returned. A run counts the whole table once, after its first micro-batch, so
    that it follows other reporting times and changed accounts. Each further micro-batch only
    counts the accounts that it touches, before and after, and corrects the monthly counts by
    the difference. Counts may fall as well as rise: a late replacement row turns a
    counted churn into a plan change, and a delete removes a row.
    """
    output = output or fresh_dir(spark, "monthly-stream")
    snapshot = spark.read.schema(schemas.SUBSCRIPTIONS).parquet(os.path.join(location, "subscriptions.parquet"))
    accounts = spark.read.schema(schemas.ACCOUNTS).parquet(os.path.join(location, "accounts.parquet"))
    feed = feed_path or os.path.join(location, "subscription_changes.parquet")
    table_dir = os.path.join(output, "table")
    monthly_dir, counts_dir = os.path.join(output, "monthly"), os.path.join(output, "counts")
    win = mo.window(as_of, months)

    published: list[int] = []

    def publish(batch_id: int) -> None:
        if published:
            earlier = spark.read.parquet(os.path.join(counts_dir, f"upto={published[-1]}"))
            states = written_once(touched_states(spark, snapshot, table_dir, published[-1], batch_id), "touched-states")
            counts = updated_churn_counts(earlier, states, accounts, win)
        else:
            counts = _churn_counts(read_current_subscriptions(spark, snapshot, table_dir), accounts, win)
        path = os.path.join(counts_dir, f"upto={batch_id}")
        counts.write.mode("overwrite").parquet(path)
        table = churn.rolling_churn_of_counts(spark.read.parquet(path), win)
        table.write.mode("overwrite").parquet(os.path.join(monthly_dir, f"batch={batch_id}"))
        published.append(batch_id)

    query = start_change_stream(
        spark,
        feed,
        snapshot,
        table_dir,
        os.path.join(output, "checkpoint"),
        max_files_per_trigger=max_files_per_trigger,
        on_batch=publish,
    )
    query.awaitTermination()
    if not published:  # no new changes, but ``as_of`` or ``months`` may differ from the last call's
        earlier = spark.read.parquet(monthly_dir).agg(F.max("batch")).first()[0] if _exists(spark, monthly_dir) else -1
        publish(earlier)
    return latest_published_monthly(spark, output)


def latest_published_monthly(spark: SparkSession, output: str) -> DataFrame:
    """The monthly table published after the newest micro-batch."""
    published = spark.read.parquet(os.path.join(output, "monthly"))
    newest = published.agg(F.max("batch")).first()[0]
    return (
        published.filter(F.col("batch") == newest)
        .drop("batch")
        .select("cohort_month", "active_start", "churned", "churn_rate_pct", "churn_rate_3mo_avg")
        .orderBy("cohort_month")
    )
