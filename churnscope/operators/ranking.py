"""Ordered work within groups without gathering a large group into one task.

A window over ``Window.partitionBy(group)`` sends each group to a single task. When one
group holds a large share of all rows, that task does most of the work. Here a large group
is cut into slices that follow each other in time and hold about the same number of rows.
A window then covers one ``(group, slice)``, and what earlier slices contribute (their row
count, a running sum, a latest end) is carried over from one row for each slice.

Slices come from the number of rows in each hour, so hours without rows take no slice and a
single far-off date changes nothing. They depend on the data alone: a recomputed task
slices rows the same way. One hour's rows of a group stay together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.functions.rates import integral_div

TARGET_ROWS_PER_SLICE = 100_000
MICROS_PER_HOUR = 3_600_000_000

SLICE = "_slice"


def add_slices(df: DataFrame, group: str, time_col: str, target_rows: int = TARGET_ROWS_PER_SLICE) -> DataFrame:
    """Add ``_slice``, which ascends with ``time_col`` within ``group``; 0 throughout for groups of up to ``target_rows``.

    Only large groups are counted by hour, so the table of slices is small and is usually broadcast.
    """
    hour = F.floor(F.unix_micros(F.col(time_col)) / F.lit(MICROS_PER_HOUR))
    large = df.groupBy(group).agg(F.count("*").alias("_n")).where(F.col("_n") > target_rows).select(group)
    hours = df.select(group, hour.alias("_hour")).join(large, group, "left_semi").groupBy(group, "_hour").agg(F.count("*").alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy(group).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    slices = hours.select(F.col(group).alias("_group"), F.col("_hour").alias("_from"), integral_div(before, F.lit(target_rows)).alias(SLICE))
    rows = df.withColumn("_hour", hour)
    joined = rows.join(slices, (F.col(group) == F.col("_group")) & (F.col("_hour") == F.col("_from")), "left")
    return joined.withColumn(SLICE, F.coalesce(F.col(SLICE), F.lit(0).cast("long"))).drop("_hour", "_group", "_from")


def add_carried(sliced: DataFrame, group: str, name: str, value: Column, combine: Callable = F.max) -> DataFrame:
    """Add ``name``: ``combine`` (such as ``max`` or ``sum``) of ``value`` over all earlier slices of the group; NULL if there is nothing."""
    own = sliced.groupBy(group, SLICE).agg(combine(value).alias("_own"))
    earlier = Window.partitionBy(group).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = own.select(group, SLICE, combine("_own").over(earlier).alias(name)).where(F.col(name).isNotNull())
    return sliced.join(carried, [group, SLICE], "left")


def number_within_groups(
    df: DataFrame,
    group: str,
    time_col: str,
    order: list[Column],
    name: str = "seq",
    target_rows_per_slice: int = TARGET_ROWS_PER_SLICE,
    keep_groups: DataFrame | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within ``group`` in ``order`` (whose first key is ``time_col`` ascending).

    ``keep_groups`` (a frame with the ``group`` column) restricts the result to those groups.
    """
    if keep_groups is not None:
        df = df.join(keep_groups.select(group), group, "left_semi")
    sliced = add_carried(add_slices(df, group, time_col, target_rows_per_slice), group, "_earlier", F.lit(1), F.sum)
    local = F.row_number().over(Window.partitionBy(group, SLICE).orderBy(*order))
    return sliced.withColumn(name, (local + F.coalesce("_earlier", F.lit(0))).cast("bigint")).drop(SLICE, "_earlier")
