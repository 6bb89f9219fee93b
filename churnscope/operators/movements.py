"""Where recurring revenue comes from and goes to: the monthly bridge, and moves between plans."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.functions import rates
from churnscope.operators.activity import live_month_range
from churnscope.operators.staging import FLAG

MONEY = "decimal(20,2)"


def mrr_movements(with_plan: DataFrame, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Opening to closing revenue of each window month: new, expansion, contraction and churned.

    ``with_plan`` must hold exact copies once, since every seat's price counts. Each account
    gets one row with its revenue at every month start, in cents; rows aren't multiplied by
    months before that. Each sum then serves as the opening of its month and the closing of
    the month before, so no self-join is needed.
    """
    win = mo.window(as_of, months)
    starts = mo.MonthWindow(win.as_of.replace(day=1) + dt.timedelta(days=32), win.months + 1)
    first, last, live = live_month_range(starts)
    cents = (F.coalesce("price_usd", F.lit(0)).cast(MONEY) * 100).cast("bigint")
    seats = with_plan.filter(starts.may_be_live()).filter(live).select("account_id", first.alias("first"), last.alias("last"), cents.alias("cents"))
    at_starts = seats.groupBy("account_id").agg(*[F.sum(F.when(F.lit(m).between(F.col("first"), F.col("last")), F.col("cents"))).alias(f"at_{m}") for m in range(starts.first, starts.last + 1)])
    money = lambda m: (F.col(f"at_{m}").cast("decimal(20,0)") / 100).cast(MONEY)
    by_month = F.array(*[F.struct(F.lit(m).alias("month"), money(m).alias("opening"), money(m + 1).alias("closing")) for m in range(win.first, win.last + 1)])
    accounts = at_starts.select(F.inline(by_month))
    opening, closing = F.col("opening"), F.col("closing")
    sums = {
        "opening_mrr": opening,
        "new_mrr": F.when(opening.isNull(), closing),
        "expansion_mrr": F.when(closing > opening, closing - opening),
        "contraction_mrr": F.when(closing < opening, opening - closing),
        "churned_mrr": F.when(closing.isNull(), opening),
        "closing_mrr": closing,
    }
    totals = accounts.groupBy("month").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    calendar = with_plan.sparkSession.range(win.first, win.last + 1).select(F.col("id").cast("int").alias("month"))
    filled = calendar.join(totals, "month", "left").select(
        mo.month_start(F.col("month")).alias("month_start"),
        *[F.coalesce(F.col(name), F.lit(0)).cast(MONEY).alias(name) for name in sums],
    )
    lost = F.col("churned_mrr") + F.col("contraction_mrr") - F.col("expansion_mrr")
    net = rates.percent(rates.to_units(lost, 2), rates.to_units(F.col("opening_mrr"), 2))
    return filled.withColumn("net_mrr_churn_pct", net).orderBy("month_start")


def plan_change_flows(with_plan: DataFrame, as_of=mo.DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Moves between plans and billing cycles per month, with the revenue they add.

    A cancelled row's replacement is the row with the smallest id among the others that
    start when it ends. Two rows for each account and instant are enough to find it, as
    the cancelled row itself can be one of them.
    """
    win = mo.window(as_of, months)
    ranked = Window.partitionBy("account_id", "started_at").orderBy("subscription_id")
    candidates = (
        with_plan.filter(F.col("started_at") >= F.timestamp_micros(F.lit(win.start_micros())))
        .withColumn("place", F.row_number().over(ranked))
        .filter("place <= 2")
        .groupBy("account_id", F.col("started_at").alias("ended_at"))
        .agg(F.sort_array(F.collect_list(F.struct("subscription_id", "plan_name", "billing_cycle", "price_usd"))).alias("next"))
    )
    ended = with_plan.filter((F.col("status") == "cancelled") & F.col(FLAG) & win.contains(F.col("ended_at")))
    own_is_first = F.get("next", F.lit(0))["subscription_id"] == F.col("subscription_id")
    replaced = ended.join(candidates, ["account_id", "ended_at"]).withColumn("to", F.get("next", F.when(own_is_first, 1).otherwise(0)))
    return (
        replaced.filter("to is not null")
        .groupBy(
            mo.month_start(mo.month_index(F.col("ended_at"))).alias("month_start"),
            F.col("plan_name").alias("from_plan"),
            F.col("billing_cycle").alias("from_cycle"),
            F.col("to.plan_name").alias("to_plan"),
            F.col("to.billing_cycle").alias("to_cycle"),
        )
        .agg(F.count("*").alias("changes"), F.sum(F.col("to.price_usd") - F.col("price_usd")).cast(MONEY).alias("mrr_change"))
    )
