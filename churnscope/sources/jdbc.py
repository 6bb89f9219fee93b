"""Reading the billing tables from a relational database in parallel.

Each table is split into ranges of its key column, one task per range. The
ranges are given as explicit predicates so that together they cover every
row exactly once: the first range also takes NULL keys, the last one is open
upwards, and neighbouring ranges share a boundary on one side only. Rows are
then cast to the declared schema, with timestamps read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.sources.tables import BillingTables

KEYS = {"plans": "plan_id", "accounts": "account_id", "subscriptions": "subscription_id"}


def range_predicates(column: str, lower: int, upper: int, partitions: int) -> list[str]:
    """WHERE clauses splitting ``column`` into ``partitions`` ranges over ``[lower, upper]``.

    Together they select every row exactly once, NULL keys included, whatever
    values lie outside the bounds.
    """
    partitions = max(1, int(partitions))
    if partitions == 1 or upper <= lower:
        return ["1 = 1"]
    span = upper - lower + 1
    partitions = min(partitions, span)
    bounds = [lower + (span * i) // partitions for i in range(1, partitions)]
    preds = [f"{column} < {bounds[0]} OR {column} IS NULL"]
    for lo, hi in zip(bounds, bounds[1:]):
        preds.append(f"{column} >= {lo} AND {column} < {hi}")
    preds.append(f"{column} >= {bounds[-1]}")
    return preds


def _bounds(spark: SparkSession, url: str, table: str, column: str, options: dict) -> tuple[int | None, int | None]:
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=options).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partitions: int = 8,
    options: dict | None = None,
) -> DataFrame:
    """One billing table from the database at ``url``, with the declared schema."""
    options = dict(options or {})
    if url.startswith("jdbc:postgresql"):
        options.setdefault("sessionInitStatement", "SET TIME ZONE 'UTC'")
    key = KEYS[table]
    lo, hi = _bounds(spark, url, table, key, options)
    preds = ["1 = 1"] if lo is None else range_predicates(key, int(lo), int(hi), partitions)
    raw = spark.read.jdbc(url, table, predicates=preds, properties=options)
    schema = schemas.TABLE_SCHEMAS[table]
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_billing_database(
    spark: SparkSession,
    url: str,
    partitions: int = 8,
    options: dict | None = None,
) -> BillingTables:
    """Plans, accounts and subscriptions read in parallel key ranges from the source database."""
    return BillingTables(
        plans=read_table_jdbc(spark, url, "plans", partitions, options),
        accounts=read_table_jdbc(spark, url, "accounts", partitions, options),
        subscriptions=read_table_jdbc(spark, url, "subscriptions", partitions, options),
    )
