"""Customers over their lifetime: how long cohorts stay, and who is lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.functions import rates
from churnscope.operators.activity import churn_events, listed_months, month_sets
from churnscope.operators.ranking import SLICE, TARGET_ROWS_PER_SLICE, add_carried, add_slices
from churnscope.plans.workspace import ensure_checkpoint_dir


def cohort_retention(clean: DataFrame, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    """Share of the accounts that first subscribed in a month which are live each month after.

    An account counts as live at a month's start however often it left and came back.
    Months in which none of a cohort is live are reported with 0.
    """
    last = mo.window(as_of, 1).last
    rows = clean.filter(F.col("status") != F.lit("paused"))
    joined = rows.groupBy("account_id").agg(mo.month_index(F.min("started_at")).alias("cohort")).filter(F.col("cohort") < last)
    begin = mo.month_index(F.col("started_at")) + 1
    end = F.least(F.coalesce(mo.month_index(F.col("ended_at")), F.lit(last)), F.lit(last))
    live = month_sets(rows.select("account_id", begin.alias("first"), end.alias("last")), ["account_id"])
    retained = listed_months(live.join(joined, "account_id")).groupBy("cohort", "_m").agg(F.count("*").alias("retained"))
    sizes = joined.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    curve = sizes.withColumn("_m", F.explode(F.sequence(F.col("cohort") + 1, F.lit(last)))).join(retained, ["cohort", "_m"], "left")
    kept = F.coalesce("retained", F.lit(0)).cast("bigint")
    return curve.select(
        mo.month_start(F.col("cohort")).alias("cohort_month"),
        (F.col("_m") - F.col("cohort")).cast("bigint").alias("month_number"),
        "cohort_size",
        kept.alias("retained"),
        rates.percent(kept, F.col("cohort_size")).alias("retention_pct"),
    ).orderBy("cohort_month", "month_number")


def winback_list(clean: DataFrame, accounts: DataFrame, plans: DataFrame, as_of=mo.DEFAULT_AS_OF) -> DataFrame:
    """Accounts that had churned by ``as_of`` and had nothing open then, with the plan they left last.

    The number of an account's last churn is the count of its churns so far, so one
    aggregate per account gives both. ``clean`` must hold exact copies once.
    """
    now = mo.instant_lit(as_of)
    open_ = clean.filter((F.col("started_at") <= now) & (F.col("ended_at").isNull() | (F.col("ended_at") > now)))
    lost = (
        churn_events(clean)
        .filter(F.col("ended_at") <= now)
        .groupBy("account_id")
        .agg(F.count("*").alias("churn_count"), F.max(F.struct("ended_at", "subscription_id", "plan_id")).alias("last"))
        .join(open_.select("account_id").distinct(), "account_id", "left_anti")
    )
    names = accounts.select("account_id", "company_name").distinct()
    left = lost.join(names, "account_id").withColumn("plan_id", F.col("last.plan_id")).join(plans, "plan_id", "left")
    return left.select(
        "account_id",
        "company_name",
        F.when(F.col("churn_count") == 1, F.lit("first_churn")).otherwise(F.lit("re_churn")).alias("churn_type"),
        "churn_count",
        F.col("last.ended_at").alias("last_churned_at"),
        "plan_name",
        "billing_cycle",
        "price_usd",
    )


def comparable_name(name: Column) -> Column:
    """``name`` in lower case, with single spaces between its words and none around them."""
    return F.trim(F.regexp_replace(F.lower(name), "[\\x09-\\x0D\\x20]+", " "))


def reopened_accounts(clean: DataFrame, accounts: DataFrame, lost: DataFrame, as_of=mo.DEFAULT_AS_OF, target_rows: int = TARGET_ROWS_PER_SLICE) -> DataFrame:
    """Lost accounts whose customer came back under another account of the same name.

    ``lost`` has ``account_id`` and ``last_churned_at``, such as :func:`winback_list`; the latest
    churn of an account counts. The successor
    is the account that started first after the churn (of several, the smallest id).

    Starts and churns of a name go in one order of time, the latest first. The successor is then
    the least start so far, a running minimum that is carried between slices of a very common
    name, so accounts of one name are never paired with each other. An account can itself start
    after its last churn, if its data has an end before the start. It then asks a second time,
    for the first start after its own.
    """
    names = accounts.select("account_id", comparable_name(F.col("company_name")).alias("name")).where("name <> ''")

    # Each account is one narrow row, written once, until the events of its name are put in order. By then the
    # sorts that find lost accounts have given back their memory.
    ensure_checkpoint_dir(clean.sparkSession)
    churned = lost.select("account_id", "last_churned_at").checkpoint()
    times = clean.select("account_id", F.col("started_at").alias("first_at")).unionByName(churned, allowMissingColumns=True)
    dated = times.groupBy("account_id").agg(F.min("first_at").alias("first_at"), F.max("last_churned_at").alias("last_churned_at")).join(names, "account_id").checkpoint()

    def event(happens: Column, at: str, start: Column, after_id: Column, last_churned_at: Column) -> Column:
        return F.when(happens, F.struct(F.col(at).alias("at"), start.alias("start"), after_id.alias("after_id"), last_churned_at.alias("last_churned_at")))

    none, churn, own_id = F.lit(None), F.col("last_churned_at"), F.col("account_id")
    started = event(F.col("first_at") <= mo.instant_lit(as_of), "first_at", F.struct(F.col("first_at").alias("at"), "account_id"), none.cast("long"), none.cast("timestamp"))
    asked = event(churn.isNotNull(), "last_churned_at", none, none.cast("long"), churn)
    asked_again = event(F.col("first_at") > churn, "first_at", none, own_id, churn)
    events = dated.select("account_id", "name", F.inline(F.array_compact(F.array(started, asked, asked_again)))).withColumn("before", F.timestamp_micros(-F.unix_micros("at")))

    # Starts at the very time of a churn aren't after it, so they follow it here. Who asks again comes right before its own start.
    latest_first = Window.partitionBy("name", SLICE).orderBy("before", F.coalesce("after_id", F.when(F.col("start").isNotNull(), F.col("account_id"))).desc_nulls_first(), F.col("start").isNotNull())
    sliced = add_carried(add_slices(events, "name", "before", target_rows), "name", "later", F.col("start"), F.min)
    nearest = F.coalesce(F.min("start").over(latest_first.rowsBetween(Window.unboundedPreceding, -1)), "later")
    found = sliced.withColumn("next", nearest).where("last_churned_at is not null and next.account_id <> account_id")
    return found.groupBy("account_id", "last_churned_at").agg(F.min("next").alias("next")).select("account_id", "last_churned_at", F.col("next.account_id").alias("new_account_id"), F.col("next.at").alias("returned_at"))
