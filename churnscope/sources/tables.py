"""Scanning the billing tables with their declared types."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from churnscope import schemas


@dataclass(frozen=True)
class BillingTables:
    """The raw billing tables. ``subscription_changes`` is optional."""

    plans: DataFrame
    accounts: DataFrame
    subscriptions: DataFrame
    subscription_changes: DataFrame | None = None

    def with_subscriptions(self, subscriptions: DataFrame) -> "BillingTables":
        """Same tables with another subscriptions table, e.g. the merged current state."""
        return BillingTables(self.plans, self.accounts, subscriptions, self.subscription_changes)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<location>/<name>.parquet`` with the declared schema (never inferred).

    Only declared columns are requested, so Parquet column pruning and filter
    pushdown reach the scan.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    path = os.path.join(location, f"{name}.parquet")
    return spark.read.schema(schema).parquet(path)


def load_tables(spark: SparkSession, location: str, with_changes: bool = True) -> BillingTables:
    """Scan plans, accounts, subscriptions (and the change feed, if there is one) under ``location``.

    ``location`` may be in any file system that Spark reads.
    """
    changes = None
    if with_changes:
        try:
            changes = read_table(spark, location, "subscription_changes")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    return BillingTables(
        plans=read_table(spark, location, "plans"),
        accounts=read_table(spark, location, "accounts"),
        subscriptions=read_table(spark, location, "subscriptions"),
        subscription_changes=changes,
    )


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL users as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
