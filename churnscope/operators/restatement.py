"""Churn as it was known when a month closed, compared with what is known today.

Late and corrected billing rows change past months. A subscription has one current version
for each closing time, the newest among the rows that had arrived by then, and one for today.
All of them come from a single aggregate over the version history. Each month then looks at
two sets of versions, which only differ in the key that the month's counts are grouped by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.functions import rates
from churnscope.operators.changes import feed_versions, snapshot_versions

REPORTED, RESTATED = "reported", "restated"


def _at(month: int) -> Column:
    return F.timestamp_micros(F.lit(mo.month_start_micros(month)))


def versions_by_arrival(subscriptions: DataFrame, changes: DataFrame, closings: list[int]) -> DataFrame:
    """``subscription_id`` with its newest version of all (``restated``) and of what arrived before each closing month ended (``reported_<month>``).

    The snapshot counts as known from the start.
    """
    feed = feed_versions(changes.withColumn("op", F.struct("op", "received_at"))).select("subscription_id", F.col("v.op.received_at").alias("arrived"), F.col("v").withField("op", F.col("v.op.op")).alias("v"))
    known = snapshot_versions(subscriptions).select("subscription_id", F.lit(None).cast("timestamp").alias("arrived"), "v", F.lit(True).alias("always"))
    every = known.unionByName(feed.withColumn("always", F.lit(False)))
    by_closing = [F.max(F.when(F.col("always") | (F.col("arrived") < _at(m + 1)), F.col("v"))).alias(f"{REPORTED}_{m}") for m in closings]
    return every.groupBy("subscription_id").agg(F.max("v").alias(RESTATED), *by_closing)


def churn_restatement(subscriptions: DataFrame, changes: DataFrame, customers: DataFrame, as_of=mo.CURRENT_STATE_AS_OF, months: int = 3) -> DataFrame:
    """Opening accounts, churned accounts and churn rate of each month, as reported at its close and as restated today.

    Accounts count as in :func:`churnscope.operators.churn.monthly_churn`. An end is a plan change
    if the same set of versions has a start of the account at that instant. ``customers`` holds the
    customer ``account_id`` values.
    """
    win = mo.window(as_of, months)
    calendar = list(range(win.first, win.last + 1))
    views = [F.struct(F.lit(m).alias("month"), F.lit(side).alias("side"), _at(m).alias("opens"), _at(m + 1).alias("closes"), F.col(f"{side}_{m}" if side == REPORTED else side).alias("v")) for m in calendar for side in (REPORTED, RESTATED)]
    rows = versions_by_arrival(subscriptions, changes, calendar).select(F.inline(F.array(*views))).where(F.col("v.op") != F.lit("delete")).select("month", "side", "opens", "closes", "v.account_id", "v.status", "v.started_at", "v.ended_at")

    key = ["month", "side", "account_id"]
    live = (F.col("started_at") < F.col("opens")) & (F.col("ended_at").isNull() | (F.col("ended_at") >= F.col("opens"))) & (F.col("status") != F.lit("paused"))
    inside = lambda c: (F.col(c) >= F.col("opens")) & (F.col(c) < F.col("closes"))
    ended = F.struct(F.col("ended_at").alias("at"), ((F.col("status") == F.lit("cancelled")) & inside("ended_at")).alias("ends"), F.lit(False).alias("starts"))
    started = F.struct(F.col("started_at").alias("at"), F.lit(False).alias("ends"), inside("started_at").alias("starts"))
    moments = rows.select(*key, F.inline(F.array(ended, started))).where("ends or starts").groupBy(*key, "at").agg(F.max("ends").alias("ends"), F.max("starts").alias("starts"))
    cells = rows.where(live).select(*key, F.lit("active").alias("kind")).unionByName(moments.where("ends and not starts").select(*key, F.lit("churned").alias("kind"))).distinct()
    counts = cells.join(customers.select("account_id"), "account_id", "left_semi").groupBy("month").agg(*[F.count_if((F.col("side") == side) & (F.col("kind") == kind)).alias(f"{side}_{kind}") for side in (REPORTED, RESTATED) for kind in ("active", "churned")])

    window = subscriptions.sparkSession.range(win.first, win.last + 1).select(F.col("id").cast("int").alias("month"))
    filled = window.join(counts, "month", "left").fillna(0)
    figures = [c for side in (REPORTED, RESTATED) for c in (F.col(f"{side}_active"), F.col(f"{side}_churned"), rates.percent(F.col(f"{side}_churned"), F.col(f"{side}_active")).alias(f"{side}_rate_pct"))]
    return filled.select(mo.month_start(F.col("month")).alias("cohort_month"), *figures, (F.col("restated_churned") - F.col("reported_churned")).alias("churned_change")).orderBy("cohort_month")
