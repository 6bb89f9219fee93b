"""Overlapping subscription rows of one account: an interval self-join that tolerates skew.

Two rows of an account overlap when the greater start is strictly before the
lesser end, with a NULL end closed at ``as_of``. Touching and zero-length rows
never overlap, so rows with ``start >= end`` are dropped up front.

A plain self-join on ``account_id`` compares every pair of an account's rows,
which is quadratic in the largest account and lands in a single task. Instead,
the starts and ends of a large account are numbered in order of time, and each run
of ``2 * target_rows_per_bin`` numbers is a bin. A pair ``(a, b)`` with ``a`` starting
first is found in exactly one place: the bin holding ``b``'s start, where ``b`` probes
with one copy and ``a`` is present because it is copied into every bin from its
start to its end. The join key becomes ``(account_id, bin)``, every bin has as many
starts and ends however they are spread over time, and a hot account is dealt to
many tasks. Overlapping pairs themselves are the output, so all of them are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.functions import months as mo
from churnscope.operators.ranking import number_within_groups

OVERLAP_COLUMNS = [
    "account_id",
    "subscription_id_1",
    "subscription_id_2",
    "status_1",
    "status_2",
    "overlap_start",
    "overlap_end",
    "overlap_seconds",
]

# Rows of one account above which it is split into bins. Candidate pairs per bin grow
# with its square, so bins are kept small; a long row is copied into every bin it spans,
# but then it also overlaps most rows starting there.
TARGET_ROWS_PER_BIN = 64


def subscription_overlaps(
    clean: DataFrame,
    as_of=mo.DEFAULT_AS_OF,
    detail: bool = False,
    target_rows_per_bin: int = TARGET_ROWS_PER_BIN,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Pairs of one account's rows (``id_1 < id_2``) whose lifetimes overlap strictly.

    ``overlap_seconds`` is elapsed time (difference of epoch microseconds, so
    daylight-saving changes play no part), microseconds as fractions. ``detail``
    adds both start times. Any status qualifies and there is no date window.
    With ``customers``, ``clean`` may hold all accounts' rows and is restricted to them.
    """
    end_cap = mo.micros_of(as_of)
    rows = (
        clean.select(
            "account_id",
            "subscription_id",
            "status",
            F.unix_micros("started_at").alias("s"),
            F.coalesce(F.unix_micros("ended_at"), F.lit(end_cap)).alias("e"),
        )
        .filter(F.col("s") < F.col("e"))
        .distinct()
    )

    if customers is not None:
        rows = rows.join(customers.select("account_id"), "account_id", "left_semi")
    placed = _placed(rows, target_rows_per_bin)
    probes = placed.select("account_id", F.col("first_bin").alias("bin"), *[F.col(c).alias(f"{n}_b") for c, n in _SIDE.items()])
    bins = F.explode(F.sequence("first_bin", "last_bin")).alias("bin")
    builds = placed.select("account_id", bins, *[F.col(c).alias(f"{n}_a") for c, n in _SIDE.items()])
    a_first = (F.col("s_a") < F.col("s_b")) | ((F.col("s_a") == F.col("s_b")) & (F.col("id_a") < F.col("id_b")))
    pairs = probes.join(builds, ["account_id", "bin"]).filter(a_first & (F.col("s_b") < F.col("e_a")))

    a_low = F.col("id_a") < F.col("id_b")
    start = F.col("s_b")
    end = F.least(F.col("e_a"), F.col("e_b"))
    out = [
        "account_id",
        F.when(a_low, F.col("id_a")).otherwise(F.col("id_b")).alias("subscription_id_1"),
        F.when(a_low, F.col("id_b")).otherwise(F.col("id_a")).alias("subscription_id_2"),
        F.when(a_low, F.col("status_a")).otherwise(F.col("status_b")).alias("status_1"),
        F.when(a_low, F.col("status_b")).otherwise(F.col("status_a")).alias("status_2"),
        F.timestamp_micros(start).alias("overlap_start"),
        F.timestamp_micros(end).alias("overlap_end"),
        ((end - start).cast("double") / F.lit(1_000_000.0)).alias("overlap_seconds"),
    ]
    if detail:
        out += [
            F.timestamp_micros(F.when(a_low, F.col("s_a")).otherwise(F.col("s_b"))).alias("started_1"),
            F.timestamp_micros(F.when(a_low, F.col("s_b")).otherwise(F.col("s_a"))).alias("started_2"),
        ]
    return pairs.select(*out)


_SIDE = {"subscription_id": "id", "status": "status", "s": "s", "e": "e"}


def _placed(rows: DataFrame, target_rows_per_bin: int) -> DataFrame:
    """Rows with the bins that hold their start and their end: one bin for an ordinary account."""
    large = rows.groupBy("account_id").agg(F.count("*").alias("n")).where(F.col("n") > target_rows_per_bin).select("account_id")
    only = F.lit(0).cast("long")
    ordinary = rows.join(large, "account_id", "left_anti").withColumns({"first_bin": only, "last_bin": only})
    moments = rows.join(large, "account_id", "left_semi").withColumn("at", F.explode(F.array(F.timestamp_micros("s"), F.timestamp_micros("e"))))
    numbered = number_within_groups(moments, "account_id", "at", [F.col("at").asc(), F.col("subscription_id").asc()], name="place")
    bin_ = F.floor(F.col("place") / F.lit(2 * target_rows_per_bin))
    return ordinary.unionByName(numbered.groupBy(*rows.columns).agg(F.min(bin_).alias("first_bin"), F.max(bin_).alias("last_bin")))


def overlap_pair_counts(clean: DataFrame, as_of=mo.DEFAULT_AS_OF, customers: DataFrame | None = None) -> DataFrame:
    """``account_id, pairs``: how many pairs ``subscription_overlaps`` has, without building them.

    Of an account's n (n - 1) / 2 pairs, those don't overlap in which one row ends by the
    time the other starts. With starts and ends in one order, ends first at equal times, a
    start's number is its rank among the starts plus the ends before it. The ranks sum up to
    n (n + 1) / 2, so the sum of the numbers tells the pairs apart.
    """
    end = F.coalesce("ended_at", mo.instant_lit(as_of))
    rows = clean.select("account_id", "subscription_id", F.col("started_at").alias("s"), end.alias("e")).filter("s < e").distinct()
    moments = rows.select("account_id", F.inline(F.array(F.struct(F.col("s").alias("at"), F.lit(1).alias("starts")), F.struct(F.col("e").alias("at"), F.lit(0).alias("starts")))))
    numbered = number_within_groups(moments, "account_id", "at", [F.col("at").asc(), F.col("starts").asc()], name="place", keep_groups=customers)
    n, places = F.count("*").cast("decimal(19,0)"), F.sum(F.col("place").cast("decimal(19,0)"))
    # n (n - 1) / 2 - (places - n (n + 1) / 2)
    return numbered.filter("starts = 1").groupBy("account_id").agg((n * n - places).cast("bigint").alias("pairs"))
