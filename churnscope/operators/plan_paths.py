"""Frequent routes between plans: patterns of steps that many accounts move through in order."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions import rates
from churnscope.operators.ranking import SLICE, TARGET_ROWS_PER_SLICE, add_carried, add_slices
from churnscope.plans.workspace import written_once


def plan_steps(with_plan: DataFrame, target_rows: int = TARGET_ROWS_PER_SLICE) -> DataFrame:
    """Each account's path, one row a step, without those that repeat the step before; large accounts are cut into slices."""
    step = F.concat_ws(" ", "plan_name", "billing_cycle").alias("step")
    rows = with_plan.select("account_id", "subscription_id", "started_at", step)
    sliced = add_carried(add_slices(rows, "account_id", "started_at", target_rows), "account_id", "earlier", F.struct("started_at", "subscription_id", "step"))
    before = F.lag("step").over(Window.partitionBy("account_id", SLICE).orderBy("started_at", "subscription_id"))
    return sliced.withColumn("before", F.coalesce(before, "earlier.step")).where("before is null or before <> step").drop("before", "earlier")


def next_steps(path: DataFrame, names: list[str]) -> DataFrame:
    """For each row of ``path``, where each step comes next: ``moves`` holds the step's number in ``names`` and the row that has it."""
    place = F.struct("started_at", "subscription_id")
    first = [F.min(F.when(F.col("step") == name, place)) for name in names]
    backwards = Window.partitionBy("account_id").orderBy(F.desc(SLICE)).rowsBetween(Window.unboundedPreceding, -1)
    slices = path.groupBy("account_id", SLICE).agg(*[c.alias(f"s{k}") for k, c in enumerate(first)])
    later = slices.select("account_id", SLICE, F.array(*[F.min(f"s{k}").over(backwards) for k in range(len(names))]).alias("later"))
    in_slice = Window.partitionBy("account_id", SLICE).orderBy(F.desc("started_at"), F.desc("subscription_id")).rowsBetween(Window.unboundedPreceding, -1)
    nearest = path.join(later, ["account_id", SLICE]).select("subscription_id", "later", *[c.over(in_slice).alias(f"s{k}") for k, c in enumerate(first)])
    found = [F.coalesce(F.col(f"s{k}"), F.col("later")[k])["subscription_id"] for k in range(len(names))]
    moves = [F.when(row.isNotNull(), F.struct(F.lit(k).alias("step"), row.alias("to"))) for k, row in enumerate(found)]
    return nearest.select("subscription_id", F.array_compact(F.array(*moves)).alias("moves"))


def frequent_plan_paths(with_plan: DataFrame, min_share_pct: float = 0.2, target_rows: int = TARGET_ROWS_PER_SLICE) -> DataFrame:
    """Patterns of two or more steps that at least two accounts and ``min_share_pct`` percent of all follow.

    ``with_plan`` must hold exact copies once. Other steps may lie between those of a pattern.
    Patterns grow by one step a turn, and only frequent ones grow on, since a longer pattern never
    has more followers. An account's row for a pattern is the earliest place where the pattern is
    complete, which leaves the most steps to come. Places are subscriptions, so the join that
    finds what comes next has unique keys and spreads even the path of a very large account.

    Only the names of the steps, as many as the catalog has plans, and two counts reach the driver.
    """
    path = written_once(plan_steps(with_plan, target_rows), "plan-steps")
    names = sorted(r.step for r in path.select("step").distinct().collect())
    total = path.select("account_id").distinct().count()
    least = max(2, math.ceil(Decimal(str(min_share_pct)) * total / 100))
    label = F.array(*[F.lit(name) for name in names]) if names else F.array().cast("array<string>")

    moves = written_once(next_steps(path, names), "plan-moves") if names else None
    number = F.array_position(label, F.col("step")).cast("int") - 1
    starts = path.groupBy("account_id", F.array(number).alias("pattern")).agg(F.min(F.struct("started_at", "subscription_id")).alias("at"))
    followed = starts.select("pattern", F.col("at.subscription_id").alias("subscription_id"))
    found = followed.groupBy("pattern").agg(F.count("*").alias("accounts")).where("false")
    while names:
        longer = followed.join(moves, "subscription_id").select("pattern", F.inline("moves")).select(F.concat("pattern", F.array("step")).alias("pattern"), F.col("to").alias("subscription_id"))
        longer = written_once(longer, "plan-paths")
        frequent = written_once(longer.groupBy("pattern").agg(F.count("*").alias("accounts")).where(F.col("accounts") >= least), "frequent-plan-paths")
        if frequent.isEmpty():
            break
        found = found.unionByName(frequent)
        followed = longer.join(frequent, "pattern", "left_semi")
    return found.select(F.transform("pattern", lambda k: label[k]).alias("pattern"), "accounts", rates.percent(F.col("accounts"), total).alias("share_pct"))
