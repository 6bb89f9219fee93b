"""A small hand-made billing data set covering the edge cases of the churn rules.

Everything here is invented for the tests. The reporting time is 2024-06-15
12:00 UTC. Account 11 ('Latest Labs') and 12 ('DEMO Corp') are internal by the
name rule; account 13 has no subscriptions.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from churnscope import schemas
from churnscope.sources.tables import BillingTables

AS_OF = "2024-06-15 12:00:00"


def ts(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    fmt = "%Y-%m-%d %H:%M" if " " in text else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt)


PLANS = [
    (1, "Starter", "monthly", Decimal("49.00")),
    (2, "Starter", "annual", Decimal("39.00")),
    (3, "Growth", "monthly", Decimal("149.00")),
    (4, "Growth", "annual", Decimal("119.00")),
    (5, "Enterprise", "monthly", Decimal("499.00")),
    (6, "Enterprise", "annual", Decimal("399.00")),
]

NAMES = {11: "Latest Labs", 12: "DEMO Corp"}

# subscription_id, account_id, plan_id, status, started_at, ended_at
SUBSCRIPTIONS = [
    (101, 1, 1, "active", "2023-01-10", None),
    (102, 2, 1, "cancelled", "2023-11-05", "2024-03-10 09:00"),
    (103, 2, 3, "active", "2024-03-10 09:00", None),
    (104, 3, 3, "cancelled", "2023-09-01", "2024-04-01"),
    (105, 4, 5, "cancelled", "2023-10-15", "2024-02-20"),
    (106, 4, 5, "cancelled", "2023-12-01", "2024-02-20"),
    (107, 5, 2, "cancelled", "2022-08-01", "2023-03-15"),
    (108, 5, 2, "cancelled", "2023-08-01", "2024-05-15"),
    (109, 6, 1, "paused", "2023-06-01", None),
    (110, 7, 1, "cancelled", "2023-07-01", None),
    (111, 8, 1, "cancelled", "2024-03-05", "2024-03-05"),
    (112, 9, 1, "cancelled", "2023-10-01", "2024-04-10 10:00"),
    (113, 9, 3, "active", "2024-04-10 10:30", None),
    (114, 10, 1, "active", "2023-05-01", None),
    (115, 10, 4, "cancelled", "2024-01-15", "2024-03-20"),
    (116, 11, 1, "cancelled", "2023-05-01", "2024-03-03"),
    (117, 12, 1, "cancelled", "2023-05-01", "2024-03-04"),
    (118, 14, 6, "cancelled", "2024-05-03", "2024-05-25"),
    (119, 15, 3, "cancelled", "2024-02-01", "2024-06-28"),
    (120, 16, 1, "active", "2023-12-20", None),
    (121, 16, 3, "active", "2023-12-20", None),
]


def subscription_rows(rows=SUBSCRIPTIONS):
    return [(s, a, p, st, ts(b), ts(e), ts(e) or ts(b)) for s, a, p, st, b, e in rows]


def account_rows(ids=range(1, 17)):
    created = ts("2022-01-01")
    return [(i, NAMES.get(i, f"Account {i}"), created, None, None, None) for i in ids]


def build(spark: SparkSession, subscriptions=None, accounts=None) -> BillingTables:
    subs = subscription_rows() if subscriptions is None else subscriptions
    accts = account_rows() if accounts is None else accounts
    return BillingTables(
        plans=spark.createDataFrame(PLANS, schemas.PLANS),
        accounts=spark.createDataFrame(accts, schemas.ACCOUNTS),
        subscriptions=spark.createDataFrame(subs, schemas.SUBSCRIPTIONS),
    )
