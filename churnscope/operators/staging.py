"""Staging: the cleaned accounts, plans and subscriptions every metric reads.

The central rule lives here. Billing records a plan change as a cancellation
plus a new subscription of the same account starting at the same instant, so a
row whose ``ended_at`` equals some start of its account is flagged
``is_plan_change_end`` and is never counted as churn.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.functions.names import INTERNAL_NAME_PATTERNS, customer_name

FLAG = "is_plan_change_end"
CLEAN_COLUMNS = schemas.SUBSCRIPTION_COLUMNS + [FLAG]


def clean_accounts(
    accounts: DataFrame,
    patterns: Sequence[str] = INTERNAL_NAME_PATTERNS,
    use_internal_flag: bool = False,
) -> DataFrame:
    """Customer accounts: drop test and demo accounts by a case-insensitive substring match.

    Exact repeated rows count once. A NULL name is dropped too. With
    ``use_internal_flag`` an account whose ``is_internal`` is TRUE is also dropped;
    NULL or FALSE leave the name rule in force. All columns are kept unchanged.
    """
    keep = customer_name(F.col("company_name"), patterns)
    if use_internal_flag:
        keep = keep & ~F.coalesce(F.col("is_internal"), F.lit(False))
    return accounts.select(*schemas.ACCOUNT_COLUMNS).filter(keep).distinct()


def customer_account_ids(
    accounts: DataFrame,
    patterns: Sequence[str] = INTERNAL_NAME_PATTERNS,
    use_internal_flag: bool = False,
) -> DataFrame:
    """``account_id`` of customer accounts, possibly repeated: the build side of semi-joins."""
    keep = customer_name(F.col("company_name"), patterns)
    if use_internal_flag:
        keep = keep & ~F.coalesce(F.col("is_internal"), F.lit(False))
    return accounts.filter(keep).select("account_id")


def plan_catalog(plans: DataFrame) -> DataFrame:
    """The four plan columns. ``price_usd`` is monthly for every cycle and never divided."""
    return plans.select("plan_id", "plan_name", "billing_cycle", "price_usd")


def flag_plan_changes(
    subscriptions: DataFrame,
    key: str = "account_id",
    tolerance_seconds: float = 0,
    starts_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``is_plan_change_end``: the row's end equals a start of the same ``key``.

    The test ignores status and plan and does not exclude the row itself, so a
    zero-length row flags itself. A NULL end gives FALSE. With a positive
    ``tolerance_seconds`` a start within ``[ended_at, ended_at + tolerance]``
    (both inclusive) also counts, absorbing billing clock drift.

    Plan: the distinct ``(key, start)`` pairs are the build side of an equi-join
    on ``(key, instant)``, so one very large account spreads over many join keys
    instead of one. With a tolerance both sides are bucketed by the tolerance
    width and an end probes its own bucket and the next one.

    ``starts_from`` is where starts are looked up (default: the rows
    themselves). Since only starts of the same key can match, any superset of
    the rows' own keys gives the same flags, e.g. the raw table.
    """
    source = subscriptions if starts_from is None else starts_from
    starts = source.select(F.col(key).alias("_k"), F.col("started_at").alias("_ts")).distinct()
    rows = subscriptions.alias("_r")
    if not tolerance_seconds:
        hits = starts.withColumn("_hit", F.lit(True))
        joined = rows.join(
            hits,
            (F.col(f"_r.{key}") == F.col("_k")) & (F.col("_r.ended_at") == F.col("_ts")),
            "left",
        )
        return joined.select("_r.*", F.coalesce(F.col("_hit"), F.lit(False)).alias(FLAG))

    width = int(round(float(tolerance_seconds) * 1_000_000))
    ends = (
        subscriptions.filter(F.col("ended_at").isNotNull())
        .select(F.col(key).alias("_ek"), F.col("ended_at").alias("_end"))
        .distinct()
    )
    end_bucket = F.floor(F.unix_micros(F.col("_end")) / F.lit(width))
    probes = ends.withColumn("_b", F.explode(F.sequence(end_bucket, end_bucket + 1)))
    bucketed = starts.withColumn("_b", F.floor(F.unix_micros(F.col("_ts")) / F.lit(width)))
    matched = (
        probes.join(bucketed, (F.col("_ek") == F.col("_k")) & (probes["_b"] == bucketed["_b"]))
        .filter(
            (F.unix_micros(F.col("_ts")) >= F.unix_micros(F.col("_end")))
            & (F.unix_micros(F.col("_ts")) <= F.unix_micros(F.col("_end")) + F.lit(width))
        )
        .select("_ek", "_end")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = rows.join(
        matched,
        (F.col(f"_r.{key}") == F.col("_ek")) & (F.col("_r.ended_at") == F.col("_end")),
        "left",
    )
    return joined.select("_r.*", F.coalesce(F.col("_hit"), F.lit(False)).alias(FLAG))


def clean_subscriptions(
    subscriptions: DataFrame,
    accounts: DataFrame,
    *,
    dedupe: bool = True,
    tolerance_seconds: float = 0,
    customer_key: bool = False,
    patterns: Sequence[str] = INTERNAL_NAME_PATTERNS,
    use_internal_flag: bool = False,
) -> DataFrame:
    """Clean rows: subscriptions of customer accounts, with the plan-change flag.

    Rows of excluded or unknown accounts are dropped; all other values are copied
    unchanged, dirty ones included. ``dedupe`` keeps exact repeated rows once;
    metrics that only count distinct accounts or take maxima pass ``False`` and
    skip that shuffle, since copies cannot change their result.

    With ``customer_key`` a ``customer_id`` column is added, the account's
    ``parent_account_id`` when set, else its own id (one level), and the
    plan-change test compares rows of the same customer.
    """
    subs = subscriptions.select(*schemas.SUBSCRIPTION_COLUMNS)
    if dedupe:
        subs = subs.distinct()
    if customer_key:
        owners = (
            clean_accounts(accounts, patterns, use_internal_flag)
            .select("account_id", F.coalesce("parent_account_id", "account_id").alias("customer_id"))
            .distinct()
        )
        staged = subs.join(owners, "account_id", "inner").select(*schemas.SUBSCRIPTION_COLUMNS, "customer_id")
        return flag_plan_changes(staged, key="customer_id", tolerance_seconds=tolerance_seconds)
    keep = customer_account_ids(accounts, patterns, use_internal_flag)
    staged = subs.join(keep, "account_id", "left_semi")
    flagged = flag_plan_changes(staged, tolerance_seconds=tolerance_seconds, starts_from=subscriptions)
    return flagged.select(*CLEAN_COLUMNS)


def subscriptions_with_plan(clean: DataFrame, plans: DataFrame) -> DataFrame:
    """Clean rows with plan name, billing cycle and monthly price; unknown plans drop out.

    The catalog is a dimension table; Spark broadcasts it when its measured size
    is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
    """
    catalog = plan_catalog(plans)
    cols = [c for c in clean.columns]
    return clean.join(catalog, "plan_id", "inner").select(*cols, "plan_name", "billing_cycle", "price_usd")
