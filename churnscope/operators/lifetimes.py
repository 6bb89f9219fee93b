"""How long customers and subscriptions last: unbroken periods, seats held, survival and typical lifetimes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.functions.rates import integral_div
from churnscope.operators.activity import is_true_churn, live_month_range
from churnscope.operators.ranking import SLICE, TARGET_ROWS_PER_SLICE, add_carried, add_slices

#: Ranks that a month's summary of lifetimes keeps. Merged summaries are off by one part in as many at most.
SUMMARY_POINTS = 400
#: Lifetimes that the summary's own ranks may be off by: one in this many.
SUMMARY_ACCURACY = 10_000

_FOREVER = 2**63 - 1


def customer_periods(clean: DataFrame, target_rows: int = TARGET_ROWS_PER_SLICE) -> DataFrame:
    """Merge each account's overlapping or touching subscriptions into unbroken periods, numbered from 1.

    ``clean`` must hold exact copies once. Rows that end at or before their start are left out.
    A period starts where a row starts after all earlier rows have ended. The latest end so far
    and the number of periods so far are carried between slices of a large account.
    """
    rows = clean.where("ended_at is null or ended_at > started_at").select("account_id", "started_at", "ended_at", F.unix_micros("started_at").alias("s"), F.coalesce(F.unix_micros("ended_at"), F.lit(_FOREVER)).alias("e"))
    sliced = add_carried(add_slices(rows, "account_id", "started_at", target_rows), "account_id", "earlier_end", F.col("e"))
    in_order = Window.partitionBy("account_id", SLICE).orderBy("s", "e")
    latest_end = F.coalesce(F.max("e").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-(2**63)))
    opens = sliced.withColumn("opens", (F.col("s") > F.greatest(latest_end, "earlier_end")).cast("long")).drop("earlier_end")
    counted = add_carried(opens, "account_id", "earlier_periods", F.col("opens"), F.sum)
    number = F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.coalesce("earlier_periods", F.lit(0))
    return (
        counted.withColumn("period_no", number)
        .groupBy("account_id", "period_no")
        .agg(F.min("started_at").alias("started_at"), F.when(F.max("e") < _FOREVER, F.max("ended_at")).alias("ended_at"), F.count("*").alias("subscriptions"))
    )


def seat_contraction(clean: DataFrame, as_of=mo.DEFAULT_AS_OF, months: int = 12, target_rows: int = TARGET_ROWS_PER_SLICE) -> DataFrame:
    """Seats that each account held at the start, peak and end of each window month, and how many a remaining customer gave up.

    ``clean`` must hold exact copies once. A seat is held after its start up to and including its
    end. Seats at the month starts are counted directly. Between them, starts and ends within the
    window are swept in order of time, with the running sum carried between slices of a large
    account; its highest value of a month, added to the seats at the window's start, is the peak.
    All months of an account are columns of one row until the end.
    """
    win = mo.window(as_of, months)
    starts = mo.MonthWindow(win.as_of.replace(day=1) + dt.timedelta(days=32), win.months + 1)
    rows = clean.where((F.col("status") != F.lit("paused")) & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("started_at"))))
    first, last, live = live_month_range(starts)
    held = rows.where(starts.may_be_live()).where(live).select("account_id", first.alias("first"), last.alias("last"))

    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    moves = rows.select("account_id", F.inline(F.array(change("started_at", 1), change("ended_at", -1)))).where(win.contains(F.col("at"))).groupBy("account_id", "at").agg(F.sum("by").alias("by"))
    sliced = add_carried(add_slices(moves, "account_id", "at", target_rows), "account_id", "earlier", F.col("by"), F.sum)
    gained = F.sum("by").over(Window.partitionBy("account_id", SLICE).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)) + F.coalesce("earlier", F.lit(0))
    swept = sliced.select("account_id", mo.month_index(F.col("at")).alias("month"), gained.alias("gained"))

    seats = [F.count_if(F.lit(m).between(F.col("first"), F.col("last"))).alias(f"at_{m}") for m in range(starts.first, starts.last + 1)]
    highest = [F.max(F.when(F.col("month") == m, F.col("gained"))).alias(f"gained_{m}") for m in range(win.first, win.last + 1)]
    totals = held.unionByName(swept, allowMissingColumns=True).groupBy("account_id").agg(*seats, *highest)
    by_month = F.array(*[F.struct(F.lit(m).alias("month"), F.col(f"at_{m}").alias("opening"), F.col(f"at_{m + 1}").alias("closing"), F.col(f"gained_{m}").alias("gained")) for m in range(win.first, win.last + 1)])
    opening, closing = F.col("opening"), F.col("closing")
    return (
        totals.select("account_id", F.col(f"at_{win.first}").alias("base"), F.inline(by_month))
        .withColumn("peak_seats", F.greatest(opening, F.col("base") + F.col("gained")))
        .where("peak_seats > 0")
        .select(
            mo.month_start(F.col("month")).alias("month_start"),
            "account_id",
            opening.alias("opening_seats"),
            "peak_seats",
            closing.alias("closing_seats"),
            F.when((closing > 0) & (opening > closing), opening - closing).otherwise(0).alias("contracted_seats"),
        )
    )


def plan_survival_curves(with_plan: DataFrame, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    """Share of each plan's subscriptions that survive a number of days, as a product-limit estimate.

    ``with_plan`` must hold exact copies once. Subscriptions are followed until they end or until
    ``as_of``. Those that haven't churned by then, plan changes included, only count as having
    survived so far. Rows are counted by day first, so the windows hold one row for each day.
    """
    now = mo.instant_lit(as_of)
    rows = with_plan.where((F.col("started_at") < now) & (F.col("ended_at").isNull() | (F.col("ended_at") >= F.col("started_at"))))
    followed = F.unix_micros(F.least("ended_at", now)) - F.unix_micros("started_at")
    plan = ["plan_name", "billing_cycle"]
    churned = F.count_if(is_true_churn() & (F.col("ended_at") <= now))
    days = rows.groupBy(*plan, integral_div(followed, F.lit(mo.MICROS_PER_DAY)).alias("day")).agg(F.count("*").alias("n"), churned.alias("churned"))
    by_day = Window.partitionBy(*plan).orderBy("day")
    at_risk = F.sum("n").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    with_churn = days.withColumn("at_risk", at_risk).where("churned > 0")
    survival = F.product(1 - F.col("churned") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return with_churn.select(*plan, "day", "at_risk", "churned", survival.alias("survival"))


def lifetime_summaries(with_plan: DataFrame) -> DataFrame:
    """One row per month, plan name and billing cycle: how many subscriptions churned, and their lifetimes at evenly spaced ranks.

    ``with_plan`` must hold exact copies once. Lifetimes are in microseconds.
    """
    rows = with_plan.where(is_true_churn() & (F.col("ended_at") >= F.col("started_at")))
    ranks = [k / SUMMARY_POINTS for k in range(1, SUMMARY_POINTS + 1)]
    lifetime = F.unix_micros("ended_at") - F.unix_micros("started_at")
    month = mo.month_start(mo.month_index(F.col("ended_at"))).alias("churn_month")
    return rows.groupBy(month, "plan_name", "billing_cycle").agg(F.count("*").alias("churned_subscriptions"), F.percentile_approx(lifetime, ranks, SUMMARY_ACCURACY).alias("lifetimes"))


def churned_lifetime_quantiles(summaries: DataFrame, as_of=mo.DEFAULT_AS_OF, months: int = 12, levels: Sequence[int] = (10, 50, 90)) -> DataFrame:
    """Typical lifetimes in days per plan over any span of months, from the monthly summaries alone.

    Each kept lifetime stands for its share of its month's subscriptions. An estimate for level
    ``p`` (in percent) is the smallest one up to which these shares reach ``p``. It lies at most
    ``1 / SUMMARY_POINTS + 1 / SUMMARY_ACCURACY`` above the exact level, whatever the span.
    """
    plan = ["plan_name", "billing_cycle"]
    chosen = summaries.where(mo.window(as_of, months).contains(F.col("churn_month")))
    weight = F.col("churned_subscriptions")
    points = chosen.select(*plan, weight.alias("weight"), F.explode("lifetimes").alias("lifetime")).groupBy(*plan, "lifetime").agg(F.sum("weight").alias("weight"))
    of_plan = Window.partitionBy(*plan)
    up_to = F.sum("weight").over(of_plan.orderBy("lifetime").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = points.withColumns({"up_to": up_to, "total": F.sum("weight").over(of_plan)})
    quantiles = [(F.min(F.when(100 * F.col("up_to") >= level * F.col("total"), F.col("lifetime"))) / F.lit(float(mo.MICROS_PER_DAY))).alias(f"p{level}_days") for level in levels]
    return placed.groupBy(*plan).agg(integral_div(F.max("total"), F.lit(SUMMARY_POINTS)).alias("churned_subscriptions"), *quantiles)
