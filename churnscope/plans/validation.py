"""The post-refresh validation run: six independent checks over the clean rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.operators import churn, overlaps, quality, staging
from churnscope.plans.workspace import written_once
from churnscope.sources.tables import load_tables

VALUE_TYPE = "decimal(20,2)"


def _row(df: DataFrame, no: int, name: str, value: Column, result: Column) -> DataFrame:
    return df.select(
        F.lit(no).cast("bigint").alias("check_no"),
        F.lit(name).alias("check_name"),
        value.cast(VALUE_TYPE).alias("check_value"),
        result.alias("result"),
    )


def validation_checks(
    clean: DataFrame,
    accounts: DataFrame,
    subscriptions: DataFrame,
    as_of=mo.DEFAULT_AS_OF,
    months: int = 12,
    threshold_pct: float = 15,
) -> DataFrame:
    """``check_no, check_name, check_value, result`` for the six checks.

    Each check is its own aggregate; the rows are stacked, so every check is
    reported whatever the others find.
    """
    contamination = quality.check_contamination(clean)
    leakage = quality.check_internal_leakage(clean, accounts)
    pairs = quality.check_overlaps(overlaps.overlap_pair_counts(clean, as_of))
    anomalies = quality.check_churn_anomalies(churn.monthly_churn(clean, as_of, months), threshold_pct).agg(
        F.count_if(F.col("result") == "WARN").alias("warned")
    )
    orphans = quality.check_orphan_accounts(staging.clean_accounts(accounts), subscriptions)
    missing = quality.check_missing_end(clean)
    rows = [
        _row(contamination, 1, "plan_change_contamination", F.col("pct_false_churn"), F.lit(None).cast("string")),
        _row(leakage, 2, "internal_leakage", F.col("leakage_count"), F.col("result")),
        _row(pairs, 3, "subscription_overlaps", F.col("overlap_pair_count"), F.col("result")),
        _row(
            anomalies,
            4,
            "churn_rate_anomalies",
            F.col("warned"),
            F.when(F.col("warned") > 0, F.lit("WARN")).otherwise(F.lit("PASS")),
        ),
        _row(orphans, 5, "orphan_accounts", F.col("orphan_count"), F.col("result")),
        _row(missing, 6, "missing_ended_at", F.col("null_ended_at_count"), F.col("result")),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.orderBy("check_no")


def run_validation_checks(spark: SparkSession, location: str, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    t = load_tables(spark, location, with_changes=False)
    clean = written_once(staging.clean_subscriptions(t.subscriptions, t.accounts), "clean-rows")
    return validation_checks(clean, t.accounts, t.subscriptions, as_of)
