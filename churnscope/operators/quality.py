"""Data-quality checks, assertions and the source constraint report.

Checks return a summary row with a measure and a verdict (``result``: PASS, WARN,
INFO or FAIL). Assertions return the offending rows, so an empty result passes.
Parquet enforces no keys, NOT NULLs or allowed values, so the source's declared
rules are evaluated here instead (:func:`constraint_report`).

Every measure is a single aggregate or an anti/semi join; summary rows from
several checks are stacked with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.functions import rates
from churnscope.functions.names import INTERNAL_NAME_PATTERNS, internal_name
from churnscope.operators import activity, churn
from churnscope.operators.staging import FLAG

# Columns the source declares NOT NULL, per table, in declaration order.
NOT_NULL_RULES = {
    "plans": ["plan_id", "plan_name", "billing_cycle"],
    "accounts": ["account_id", "company_name", "created_at"],
    "subscriptions": ["subscription_id", "account_id", "plan_id", "status", "started_at"],
}
# Declared keys.
UNIQUE_RULES = {"plans": "plan_id", "accounts": "account_id", "subscriptions": "subscription_id"}
# Declared sets of allowed values.
ACCEPTED_RULES = {
    ("subscriptions", "status"): schemas.SUBSCRIPTION_STATUSES,
    ("plans", "billing_cycle"): schemas.BILLING_CYCLES,
}
# Declared references from subscriptions to parent tables.
RELATIONSHIP_RULES = {"account_id": ("accounts", "account_id"), "plan_id": ("plans", "plan_id")}


def _verdict(value: Column, bad: str) -> Column:
    return F.when(value > 0, F.lit(bad)).otherwise(F.lit("PASS"))


def check_contamination(clean: DataFrame) -> DataFrame:
    """How many cancelled clean rows are plan changes rather than churn (no verdict)."""
    return churn.cancellation_breakdown(clean).select(
        F.lit("plan_change_contamination").alias("check_name"),
        F.col("cancelled_rows").alias("total_cancelled"),
        "plan_change_rows",
        "true_churn_rows",
        rates.percent(F.col("plan_change_rows"), F.col("cancelled_rows")).alias("pct_false_churn"),
    )


def internal_account_ids(accounts: DataFrame, patterns: Sequence[str] = INTERNAL_NAME_PATTERNS) -> DataFrame:
    """``account_id`` of accounts whose name marks them as test or demo (may repeat)."""
    return accounts.filter(internal_name(F.col("company_name"), patterns)).select("account_id")


def check_internal_leakage(staged: DataFrame, accounts: DataFrame) -> DataFrame:
    """Staged subscription rows that still belong to test or demo accounts; FAIL if any."""
    leaked = staged.join(internal_account_ids(accounts), "account_id", "left_semi")
    return leaked.agg(F.count(F.lit(1)).alias("leakage_count")).select(
        F.lit("internal_leakage").alias("check_name"),
        "leakage_count",
        _verdict(F.col("leakage_count"), "FAIL").alias("result"),
    )


def check_overlaps(pair_counts: DataFrame) -> DataFrame:
    """Number of overlapping subscription pairs, from the ``pairs`` of each account; WARN if any."""
    return pair_counts.agg(F.coalesce(F.sum("pairs"), F.lit(0)).cast("bigint").alias("overlap_pair_count")).select(
        F.lit("subscription_overlaps").alias("check_name"),
        "overlap_pair_count",
        _verdict(F.col("overlap_pair_count"), "WARN").alias("result"),
    )


def check_churn_anomalies(monthly: DataFrame, threshold_pct: float = 15) -> DataFrame:
    """Months with churn: WARN when the unrounded rate is strictly above ``threshold_pct``.

    The comparison ``churned * 100 > threshold * active`` is exact; a month with no
    live accounts has no rate and passes.
    """
    threshold = F.lit(Decimal(str(threshold_pct)))
    above = (F.col("active_start") > 0) & (
        rates.wide(F.col("churned")) * rates.wide(100) > threshold * rates.wide(F.col("active_start"))
    )
    return (
        monthly.filter(F.col("churned") > 0)
        .select(
            F.col("cohort_month").alias("month_start"),
            "active_start",
            "churned",
            "churn_rate_pct",
            F.when(above, F.lit("WARN")).otherwise(F.lit("PASS")).alias("result"),
        )
        .orderBy("month_start")
    )


def check_orphan_accounts(clean_accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Customer accounts without any subscription row of any status; INFO if any.

    Subscription account ids are de-duplicated map-side before the anti-join, so
    an account with very many rows contributes one key.
    """
    referenced = subscriptions.select("account_id").distinct()
    orphans = clean_accounts.select("account_id").join(referenced, "account_id", "left_anti")
    return orphans.agg(F.countDistinct("account_id").cast("bigint").alias("orphan_count")).select(
        F.lit("orphan_accounts").alias("check_name"),
        "orphan_count",
        _verdict(F.col("orphan_count"), "INFO").alias("result"),
    )


def check_missing_end(clean: DataFrame) -> DataFrame:
    """Cancelled clean rows (status exactly 'cancelled') without an end; FAIL if any."""
    return clean.agg(
        F.count_if((F.col("status") == F.lit("cancelled")) & F.col("ended_at").isNull()).alias("null_ended_at_count")
    ).select(
        F.lit("missing_ended_at").alias("check_name"),
        "null_ended_at_count",
        _verdict(F.col("null_ended_at_count"), "FAIL").alias("result"),
    )


def assert_churn_rate_bounded(monthly: DataFrame, max_pct: float = 15, min_active: int = 10) -> DataFrame:
    """Months whose rounded rate is above ``max_pct`` on more than ``min_active`` live accounts."""
    return monthly.filter(
        (F.col("churn_rate_pct") > F.lit(Decimal(str(max_pct)))) & (F.col("active_start") > F.lit(min_active))
    ).select(*churn.MONTHLY_COLUMNS)


def assert_churn_reconciles(clean: DataFrame, monthly: DataFrame) -> DataFrame:
    """Months where a table's ``churned`` differs from a direct recount of true cancellations.

    Only months present on both sides are compared (inner join).
    """
    expected = (
        activity.churn_events(clean)
        .groupBy(F.col("churn_month").alias("cohort_month"))
        .agg(F.countDistinct("account_id").cast("bigint").alias("expected_churned"))
    )
    table = monthly.select("cohort_month", F.col("churned").alias("mart_churned"))
    return (
        expected.join(table, "cohort_month", "inner")
        .filter(F.col("expected_churned") != F.col("mart_churned"))
        .select("cohort_month", "expected_churned", "mart_churned")
        .orderBy("cohort_month")
    )


def assert_no_internal_accounts(accounts: DataFrame, staged_accounts: DataFrame) -> DataFrame:
    """Test or demo accounts whose id survived into the staged accounts."""
    internal = accounts.filter(internal_name(F.col("company_name"))).select("account_id", "company_name").distinct()
    return internal.join(staged_accounts.select("account_id"), "account_id", "left_semi").orderBy("account_id")


def _tables(plans: DataFrame, accounts: DataFrame, subscriptions: DataFrame) -> dict[str, DataFrame]:
    return {"plans": plans, "accounts": accounts, "subscriptions": subscriptions}


def assert_unique_keys(plans: DataFrame, accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Declared key values stored in more than one row (exact repeats included)."""
    tables = _tables(plans, accounts, subscriptions)
    parts = [
        tables[t]
        .filter(F.col(c).isNotNull())
        .groupBy(F.col(c).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "key_value", "occurrences")
        for t, c in UNIQUE_RULES.items()
    ]
    return _union(parts)


def _null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, null_rows)`` for every declared NOT NULL column, zeros included."""
    parts = []
    for t, cols in NOT_NULL_RULES.items():
        counted = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            counted.select(
                F.lit(t).alias("table_name"),
                F.expr(f"stack({len(cols)}, {stacked}) as (column_name, null_rows)"),
            )
        )
    return _union(parts)


def assert_not_null(plans: DataFrame, accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Declared NOT NULL columns holding NULLs, with the number of stored rows affected."""
    return _null_counts(_tables(plans, accounts, subscriptions)).filter(F.col("null_rows") > 0)


def assert_accepted_values(plans: DataFrame, accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Non-NULL values outside the declared sets (exact comparison), with stored-row counts."""
    tables = _tables(plans, accounts, subscriptions)
    parts = [
        tables[t]
        .filter(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed)))
        .groupBy(F.col(c).alias("offending_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "offending_value", "occurrences")
        for (t, c), allowed in ACCEPTED_RULES.items()
    ]
    return _union(parts)


def assert_relationships(plans: DataFrame, accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Non-NULL subscription references with no parent row, with stored-row counts."""
    tables = _tables(plans, accounts, subscriptions)
    parts = [
        _orphan_references(subscriptions, tables, child).select(
            F.lit(child).alias("child_column"), F.col(child).cast("bigint").alias("child_value"), "child_rows"
        )
        for child in RELATIONSHIP_RULES
    ]
    return _union(parts)


def _orphan_references(subscriptions: DataFrame, tables: dict[str, DataFrame], child: str) -> DataFrame:
    """``(child, child_rows)`` for non-NULL references with no parent row.

    Rows are counted per referenced key first (combined map-side), so the
    anti-join sees one row per key however many rows share it.
    """
    parent_table, parent_col = RELATIONSHIP_RULES[child]
    parents = tables[parent_table].select(F.col(parent_col).alias(child))
    per_key = subscriptions.filter(F.col(child).isNotNull()).groupBy(child).agg(F.count(F.lit(1)).alias("child_rows"))
    return per_key.join(parents, child, "left_anti")


def constraint_report(plans: DataFrame, accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Every declared source rule with its violation count, passing rules included (18 rows)."""
    tables = _tables(plans, accounts, subscriptions)
    parts = []
    for t, c in UNIQUE_RULES.items():
        repeated = (
            tables[t].filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        )
        parts.append(repeated.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit(f"unique:{t}.{c}").alias("rule_name"), "violations"
        ))
    parts.append(
        _null_counts(tables).select(
            F.concat(F.lit("not_null:"), F.col("table_name"), F.lit("."), F.col("column_name")).alias("rule_name"),
            F.col("null_rows").alias("violations"),
        )
    )
    for (t, c), allowed in ACCEPTED_RULES.items():
        parts.append(
            tables[t]
            .agg(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(allowed))).alias("violations"))
            .select(F.lit(f"accepted:{t}.{c}").alias("rule_name"), "violations")
        )
    for child in RELATIONSHIP_RULES:
        parts.append(
            _orphan_references(subscriptions, tables, child)
            .agg(F.coalesce(F.sum("child_rows"), F.lit(0)).alias("violations"))
            .select(F.lit(f"relationship:subscriptions.{child}").alias("rule_name"), "violations")
        )
    report = _union(parts)
    return report.select("rule_name", F.col("violations").cast("bigint"), (F.col("violations") == 0).alias("passed"))


def quality_scorecard(
    leakage: DataFrame,
    overlaps_check: DataFrame,
    missing_end: DataFrame,
    anomalies: DataFrame,
    share: DataFrame,
) -> DataFrame:
    """Five live checks: leakage, overlaps, missing ends, churn spikes and plan-change noise."""
    def row(df: DataFrame, name: str, value: Column, always_pass: bool = False) -> DataFrame:
        v = value.cast("double")
        verdict = F.lit("PASS") if always_pass else F.when(v == 0, F.lit("PASS")).otherwise(F.lit("WARN"))
        return df.select(F.lit(name).alias("check_name"), verdict.alias("result"), v.alias("check_value"))

    spikes = anomalies.agg(F.count_if(F.col("result") == "WARN").alias("_w"))
    return _union(
        [
            row(leakage, "test_demo_leakage", F.col("leakage_count")),
            row(overlaps_check, "subscription_overlaps", F.col("overlap_pair_count")),
            row(missing_end, "missing_ended_at", F.col("null_ended_at_count")),
            row(spikes, "churn_spikes", F.col("_w")),
            row(share, "plan_change_noise", F.col("plan_change_pct"), always_pass=True),
        ]
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
