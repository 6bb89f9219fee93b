"""Declared schemas of the billing tables.

Keys are BIGINT, the price is a monthly list price as DECIMAL(10,2), and every
timestamp is an instant (Spark ``TimestampType``), interpreted in UTC by the
month helpers in :mod:`churnscope.functions.months`.
"""

from pyspark.sql import types as T

PLANS = T.StructType(
    [
        T.StructField("plan_id", T.LongType()),
        T.StructField("plan_name", T.StringType()),
        T.StructField("billing_cycle", T.StringType()),
        T.StructField("price_usd", T.DecimalType(10, 2)),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("parent_account_id", T.LongType()),
        T.StructField("tier", T.StringType()),
        T.StructField("is_internal", T.BooleanType()),
    ]
)

SUBSCRIPTIONS = T.StructType(
    [
        T.StructField("subscription_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("plan_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SUBSCRIPTION_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("subscription_id", T.LongType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("plan_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

TABLE_SCHEMAS = {
    "plans": PLANS,
    "accounts": ACCOUNTS,
    "subscriptions": SUBSCRIPTIONS,
    "subscription_changes": SUBSCRIPTION_CHANGES,
}

SUBSCRIPTION_COLUMNS = [f.name for f in SUBSCRIPTIONS.fields]
ACCOUNT_COLUMNS = [f.name for f in ACCOUNTS.fields]
PLAN_COLUMNS = [f.name for f in PLANS.fields]

# Allowed values declared by the source system.
SUBSCRIPTION_STATUSES = ["active", "cancelled", "paused"]
BILLING_CYCLES = ["monthly", "annual"]
