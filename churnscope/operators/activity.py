"""Per-row activity: which months a row is live in, true cancellations, plan snapshots.

"Live at the start of month M" means ``started_at < M``, ``ended_at`` NULL or
``>= M``, and status not exactly ``'paused'``. A row starting exactly at M is not
live at M; one ending exactly at M is. Status is the current one, so a paused row
leaves every past month, and a cancelled row without an end stays live forever.

Instead of joining every row against a month calendar (a range join Spark can
only run as a nested loop), each row's live months are computed as an integer
range clipped to the reporting window and exploded; rows outside the window
produce nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.operators.staging import FLAG

#: Months whose bits go into one BIGINT.
MONTHS_IN_SET = 62


def live_month_range(win: mo.MonthWindow, include_paused: bool = False) -> tuple[Column, Column, Column]:
    """``(first, last, ok)`` month indexes of the window in which the row is live at month start."""
    first = F.greatest(mo.month_index(F.col("started_at")) + 1, F.lit(win.first))
    last = F.least(F.coalesce(mo.month_index(F.col("ended_at")), F.lit(win.last)), F.lit(win.last))
    ok = first <= last
    if not include_paused:
        ok = ok & (F.col("status") != F.lit("paused"))
    return first, last, ok


def month_sets(spans: DataFrame, keys: list[str], since: int = 0) -> DataFrame:
    """For each key the distinct months from ``first`` to ``last`` of its rows, for :func:`listed_months`.

    Months are gathered as bits, counted from month ``since``. A key thus takes one row for each
    ``MONTHS_IN_SET`` months while it is aggregated and joined, instead of one for each month.
    """
    size, one = F.lit(MONTHS_IN_SET), F.lit(1).cast("bigint")
    number = lambda month: F.floor((F.col(month) - since) / size)
    begin = F.col("_set") * size + F.lit(since)
    bit = lambda place: F.call_function("shiftleft", one, place.cast("int"))
    months = bit(F.least(F.col("last") - begin + 1, size)) - bit(F.greatest(F.col("first") - begin, F.lit(0)))
    return (
        spans.where("first <= last")
        .select(*keys, "first", "last", F.explode(F.sequence(number("first"), number("last"))).alias("_set"))
        .groupBy(*keys, "_set")
        .agg(F.bit_or(months).alias("_months"))
    )


def listed_months(sets: DataFrame, since: int = 0) -> DataFrame:
    """The rows of :func:`month_sets`, one for each of their months ``_m``."""
    listed = sets.withColumn("_bit", F.explode(F.sequence(F.lit(0), F.length(F.bin("_months")) - 1)))
    month = F.col("_set") * MONTHS_IN_SET + F.col("_bit") + since
    return listed.where(F.getbit("_months", F.col("_bit")) == 1).withColumn("_m", month.cast("int")).drop("_set", "_months", "_bit")


def is_true_churn() -> Column:
    """Status exactly 'cancelled', an end, and not a plan change."""
    return (F.col("status") == F.lit("cancelled")) & F.col("ended_at").isNotNull() & ~F.col(FLAG)


def active_at_month_start(
    clean: DataFrame,
    as_of=mo.DEFAULT_AS_OF,
    months: int = 12,
    include_paused: bool = False,
) -> DataFrame:
    """One row per window month and clean row live at its start."""
    win = mo.window(as_of, months)
    first, last, ok = live_month_range(win, include_paused)
    return (
        clean.filter(win.may_be_live())
        .filter(ok)
        .select(F.explode(F.sequence(first, last)).alias("_m"), "subscription_id", "account_id", "plan_id", "status")
        .select(mo.month_start(F.col("_m")).alias("month_start"), "subscription_id", "account_id", "plan_id", "status")
    )


def churn_events(clean: DataFrame) -> DataFrame:
    """True cancellations over all history, tagged with the UTC month of their end."""
    return clean.filter(is_true_churn()).select(
        "subscription_id",
        "account_id",
        "plan_id",
        "ended_at",
        mo.month_start(mo.month_index(F.col("ended_at"))).alias("churn_month"),
    )


def plan_snapshot(with_plan: DataFrame, win: mo.MonthWindow) -> DataFrame:
    """``(_m, account_id, top)``: per window month, the account's most recently started live row.

    ``top`` is the greatest ``(started_at, subscription_id, plan_name,
    billing_cycle, price_usd)`` struct, so ties on the start go to the greater
    id. It is a plain ``max`` aggregate, combined map-side before the shuffle, so
    an account with very many live seats never lands whole in one task.
    """
    first, last, ok = live_month_range(win)
    return (
        with_plan.filter(win.may_be_live())
        .filter(ok)
        .select(
            F.explode(F.sequence(first, last)).alias("_m"),
            "account_id",
            F.struct("started_at", "subscription_id", "plan_name", "billing_cycle", "price_usd").alias("_row"),
        )
        .groupBy("_m", "account_id")
        .agg(F.max("_row").alias("top"))
    )


def plan_at_month_start(with_plan: DataFrame, as_of=mo.DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Each account's plan at each window month start: its most recently started live row."""
    win = mo.window(as_of, months)
    return plan_snapshot(with_plan, win).select(
        mo.month_start(F.col("_m")).alias("month_start"),
        "account_id",
        F.col("top.subscription_id").alias("subscription_id"),
        F.col("top.plan_name").alias("plan_name"),
        F.col("top.billing_cycle").alias("billing_cycle"),
        F.col("top.price_usd").alias("price_usd"),
    )


def first_churn_keys(events: DataFrame) -> DataFrame:
    """``(account_id, ended_at, subscription_id)`` of each account's first true cancellation.

    A ``min`` aggregate per account (combined map-side), so a hot account is not
    gathered into one task.
    """
    return (
        events.groupBy("account_id")
        .agg(F.min(F.struct("ended_at", "subscription_id")).alias("_f"))
        .select("account_id", F.col("_f.ended_at").alias("ended_at"), F.col("_f.subscription_id").alias("subscription_id"))
    )


def typed_churn_events(events: DataFrame) -> DataFrame:
    """Churn events with ``churn_type``: 'first_churn' for an account's first, else 're_churn'.

    Matching the first-event keys on ``(account, end, id)`` keeps the join key
    composite, so it does not skew on a large account.
    """
    firsts = first_churn_keys(events).withColumn("_first", F.lit(True))
    return events.join(firsts, ["account_id", "ended_at", "subscription_id"], "left").withColumn(
        "churn_type",
        F.when(F.col("_first"), F.lit("first_churn")).otherwise(F.lit("re_churn")),
    ).drop("_first")
