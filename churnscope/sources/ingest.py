"""Ingest: typed base tables from raw files, with the source's constraints enforced.

Parquet accepts whatever it is given, so the rules the source database would
enforce on write are applied here: declared NOT NULL columns, allowed values,
unique keys and foreign keys. Violating rows go to a quarantine table with their
reasons; the rest are written as typed tables. Exact repeated rows load once.
A subscription is rejected when its account or plan was not loaded, so children
never point at quarantined parents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.functions.months import MICROS_PER_SECOND, utc_date
from churnscope.plans.workspace import fresh_dir
from churnscope.sources.tables import read_table

CHANGE_OPS = ["insert", "update", "delete"]

# NOT NULL columns enforced on load, per table.
LOAD_NOT_NULL = {
    "plans": ["plan_id", "plan_name", "billing_cycle"],
    "accounts": ["account_id", "company_name"],
    "subscriptions": ["subscription_id", "account_id", "plan_id", "status", "started_at"],
}
LOAD_KEYS = {"plans": "plan_id", "accounts": "account_id", "subscriptions": "subscription_id"}
LOAD_ACCEPTED = {
    "plans": {"billing_cycle": schemas.BILLING_CYCLES},
    "subscriptions": {"status": schemas.SUBSCRIPTION_STATUSES},
}


def _reasons(table: str, extra: list[Column] | None = None) -> Column:
    checks = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in LOAD_NOT_NULL[table]]
    for c, allowed in LOAD_ACCEPTED.get(table, {}).items():
        checks.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)), F.lit(f"accepted:{c}")))
    checks.append(F.when(F.col("_key_rows") > 1, F.lit(f"unique:{LOAD_KEYS[table]}")))
    checks += extra or []
    return F.array_compact(F.array(*checks))


def screen(df: DataFrame, table: str, parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Distinct rows of ``df`` with ``reasons``: an empty array means the row loads.

    ``parents`` maps a foreign-key column to a DataFrame holding the loaded key
    values in a column of the same name.
    """
    key = LOAD_KEYS[table]
    rows = df.distinct()
    key_rows = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_key_rows"))
    checked = rows.join(key_rows, key, "left")
    extra = []
    for col, loaded in (parents or {}).items():
        marker = f"_has_{col}"
        present = loaded.select(col).distinct().withColumn(marker, F.lit(True))
        checked = checked.join(present, col, "left")
        extra.append(
            F.when(F.col(col).isNotNull() & F.col(marker).isNull(), F.lit(f"relationship:{col}"))
        )
    columns = [f.name for f in schemas.TABLE_SCHEMAS[table].fields]
    return checked.select(*columns, _reasons(table, extra).alias("reasons"))


def ingest_billing_tables(spark: SparkSession, location: str, output: str | None = None) -> DataFrame:
    """Load plans, accounts and subscriptions from ``location`` into ``output``.

    Writes ``output/plans``, ``output/accounts``, ``output/subscriptions`` (typed,
    clean) and ``output/quarantine`` (``table_name``, ``reasons``, the row as JSON),
    each replacing an earlier load (default: a fresh folder under the shared
    checkpoint directory). Returns per table: ``rows_read`` (stored rows,
    repeats included), ``rows_loaded`` and ``rows_rejected`` (distinct rows).
    """
    output = output or fresh_dir(spark, "ingest")
    raw = {t: read_table(spark, location, t) for t in ("plans", "accounts", "subscriptions")}
    screened: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    for table in ("plans", "accounts", "subscriptions"):
        parents = None
        if table == "subscriptions":
            parents = {"account_id": loaded["accounts"], "plan_id": loaded["plans"]}
        # Screen once and keep the verdicts, so the joins are not recomputed for the
        # loaded and the quarantined halves (and a lost executor recomputes neither).
        staged_path = os.path.join(output, "_screened", table)
        screen(raw[table], table, parents).write.mode("overwrite").parquet(staged_path)
        screened[table] = spark.read.parquet(staged_path)
        path = os.path.join(output, table)
        screened[table].filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(path)
        loaded[table] = spark.read.schema(schemas.TABLE_SCHEMAS[table]).parquet(path)

    quarantine = None
    for table, df in screened.items():
        bad = df.filter(F.size("reasons") > 0).select(
            F.lit(table).alias("table_name"),
            "reasons",
            F.to_json(F.struct(*[c for c in df.columns if c != "reasons"])).alias("record"),
        )
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    quarantine.write.mode("overwrite").parquet(os.path.join(output, "quarantine"))
    rejected = spark.read.parquet(os.path.join(output, "quarantine")).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_rejected")
    )

    summary = None
    for table in ("plans", "accounts", "subscriptions"):
        counts = (
            raw[table].select(F.lit(1).alias("_read"), F.lit(0).alias("_loaded"))
            .unionByName(loaded[table].select(F.lit(0).alias("_read"), F.lit(1).alias("_loaded")))
            .agg(F.sum("_read").alias("rows_read"), F.sum("_loaded").alias("rows_loaded"))
            .select(F.lit(table).alias("table_name"), "rows_read", "rows_loaded")
        )
        summary = counts if summary is None else summary.unionByName(counts)
    return (
        summary.join(rejected, "table_name", "left")
        .select(
            "table_name",
            F.coalesce("rows_read", F.lit(0)).cast("bigint").alias("rows_read"),
            F.coalesce("rows_loaded", F.lit(0)).cast("bigint").alias("rows_loaded"),
            F.coalesce("rows_rejected", F.lit(0)).cast("bigint").alias("rows_rejected"),
        )
        .orderBy("table_name")
    )


def screen_changes(feed: DataFrame, accounts: DataFrame, plans: DataFrame) -> DataFrame:
    """Each change of ``feed`` once, as first received, with ``reasons``: an empty array means that it loads.

    A delete only needs a valid ``op``. Rejecting one for anything else would revive its subscription.
    """
    others = [c.name for c in schemas.SUBSCRIPTION_CHANGES if c.name not in ("change_id", "received_at")]
    first = feed.groupBy("change_id").agg(F.min(F.struct("received_at", *others)).alias("r")).select("change_id", "r.*")
    known = [parent.select(key).distinct().withColumn(f"_has_{key}", F.lit(True)) for key, parent in (("account_id", accounts), ("plan_id", plans))]
    rows = first.join(known[0], "account_id", "left").join(known[1], "plan_id", "left")
    valid_op = F.coalesce(F.col("op").isin(CHANGE_OPS), F.lit(False))
    needed = {
        "relationship:account_id": F.col("_has_account_id").isNull(),
        "relationship:plan_id": F.col("_has_plan_id").isNull(),
        "accepted:status": ~F.coalesce(F.col("status").isin(schemas.SUBSCRIPTION_STATUSES), F.lit(False)),
    }
    checks = [F.when(~valid_op, F.lit("accepted:op"))]
    checks += [F.when(F.col("op").isin("insert", "update") & broken, F.lit(reason)) for reason, broken in needed.items()]
    return rows.select(*schemas.SUBSCRIPTION_CHANGES.names, F.array_compact(F.array(*checks)).alias("reasons"))


def ingest_subscription_changes(spark: SparkSession, location: str, output: str | None = None, late_after_seconds: int = 3600) -> DataFrame:
    """Load the subscription change feed from ``location`` into ``output`` and report each UTC day of arrival.

    Writes ``output/subscription_changes`` and ``output/quarantine`` (rejected changes with their
    ``reasons``), each replacing an earlier load, so that loading a feed again changes nothing
    (default: a fresh folder under the shared checkpoint directory). ``rows_read`` of a day are
    ``rows_repeated`` (further deliveries of a change), ``rows_rejected`` and ``rows_loaded``.
    ``late_rows`` were loaded, but came more than ``late_after_seconds`` after the change.
    """
    output = output or fresh_dir(spark, "change-ingest")
    path = {name: os.path.join(output, name) for name in ("_screened", "subscription_changes", "quarantine")}
    feed = read_table(spark, location, "subscription_changes")
    screen_changes(feed, read_table(spark, location, "accounts"), read_table(spark, location, "plans")).write.mode("overwrite").parquet(path["_screened"])
    screened = spark.read.parquet(path["_screened"])
    loads = F.size("reasons") == 0
    screened.where(loads).drop("reasons").write.mode("overwrite").parquet(path["subscription_changes"])
    screened.where(~loads).write.mode("overwrite").parquet(path["quarantine"])

    day = utc_date(F.col("received_at")).alias("received_date")
    delay = F.unix_micros("received_at") - F.unix_micros("changed_at")
    late = loads & (delay > F.lit(late_after_seconds * MICROS_PER_SECOND))
    read = feed.groupBy(day).agg(F.count("*").alias("read"), *[F.lit(0).cast("long").alias(c) for c in ("rejected", "loaded", "late")])
    judged = screened.groupBy(day).agg(F.lit(0).cast("long").alias("read"), F.count_if(~loads).alias("rejected"), F.count_if(loads).alias("loaded"), F.count_if(late).alias("late"))
    days = read.unionByName(judged).groupBy("received_date").agg(*[F.sum(c).alias(c) for c in ("read", "rejected", "loaded", "late")])
    return days.select(
        "received_date",
        F.col("read").alias("rows_read"),
        (F.col("read") - F.col("rejected") - F.col("loaded")).alias("rows_repeated"),
        F.col("rejected").alias("rows_rejected"),
        F.col("loaded").alias("rows_loaded"),
        F.col("late").alias("late_rows"),
    ).orderBy("received_date")
