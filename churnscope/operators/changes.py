"""Applying the subscription change feed to a snapshot: the current subscriptions table.

Every version of a subscription is either its snapshot row, dated by
``updated_at``, or a feed row (a full after-image), dated by ``changed_at``. The
current version is the greatest by ``(date, source, change_id)``: among feed rows
with equal dates the greater ``change_id`` wins, and the snapshot wins a tie with a
feed row. Arrival order and ``received_at`` play no part, so late rows apply and
stale re-sends older than the snapshot lose; a current version that is a delete
removes the subscription.

"Greatest version" is a ``max`` over a struct, an aggregate that is commutative,
associative and idempotent: repeated deliveries need no separate de-duplication,
partial results combine map-side, and the same function folds a streamed feed
into stored state batch by batch (see :mod:`churnscope.streaming.changes`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope import schemas
from churnscope.operators.ranking import SLICE, TARGET_ROWS_PER_SLICE, add_carried, add_slices

VERSION_FIELDS = ["op", "account_id", "plan_id", "status", "started_at", "ended_at"]
SNAPSHOT_SOURCE = 1
FEED_SOURCE = 0


def snapshot_versions(subscriptions: DataFrame) -> DataFrame:
    """Snapshot rows as versions ``(subscription_id, v)``."""
    return subscriptions.select(
        "subscription_id",
        F.struct(
            F.col("updated_at").alias("at"),
            F.lit(SNAPSHOT_SOURCE).alias("source"),
            F.lit(None).cast("bigint").alias("change_id"),
            F.lit("snapshot").alias("op"),
            *[F.col(c) for c in VERSION_FIELDS[1:]],
        ).alias("v"),
    )


def feed_versions(changes: DataFrame) -> DataFrame:
    """Change-feed rows as versions ``(subscription_id, v)``."""
    return changes.select(
        "subscription_id",
        F.struct(
            F.col("changed_at").alias("at"),
            F.lit(FEED_SOURCE).alias("source"),
            F.col("change_id"),
            *[F.col(c) for c in VERSION_FIELDS],
        ).alias("v"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Greatest version per subscription, deletes included."""
    return versions.groupBy("subscription_id").agg(F.max("v").alias("v"))


def current_rows(latest: DataFrame) -> DataFrame:
    """Subscriptions whose latest version is not a delete, in the subscriptions layout."""
    return latest.filter(F.col("v.op") != F.lit("delete")).select(
        "subscription_id",
        F.col("v.account_id").alias("account_id"),
        F.col("v.plan_id").alias("plan_id"),
        F.col("v.status").alias("status"),
        F.col("v.started_at").alias("started_at"),
        F.col("v.ended_at").alias("ended_at"),
        F.col("v.at").alias("updated_at"),
    )


def merge_subscription_changes(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Current subscriptions after applying ``changes`` to the snapshot ``subscriptions``."""
    versions = snapshot_versions(subscriptions.select(*schemas.SUBSCRIPTION_COLUMNS)).unionByName(
        feed_versions(changes)
    )
    return current_rows(latest_versions(versions))


def subscription_history(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every subscription with the period in which it was the current one.

    Of versions with the same date the greatest counts, as in the merge. A delete ends the
    period before it and has no row of its own.
    """
    versions = snapshot_versions(subscriptions).unionByName(feed_versions(changes))
    dated = versions.groupBy("subscription_id", F.col("v.at").alias("valid_from")).agg(F.max("v").alias("v"))
    later = F.lead("valid_from").over(Window.partitionBy("subscription_id").orderBy("valid_from"))
    return (
        dated.withColumn("valid_to", later)
        .filter(F.col("v.op") != F.lit("delete"))
        .select("subscription_id", *[F.col(f"v.{c}").alias(c) for c in VERSION_FIELDS[1:]], "valid_from", "valid_to")
    )


def subscription_state_at(instants: DataFrame, subscriptions: DataFrame, changes: DataFrame, target_rows: int = TARGET_ROWS_PER_SLICE) -> DataFrame:
    """The version of a subscription in force at given instants.

    ``instants`` has ``subscription_id`` and ``at_time``; repeated pairs count once. A version
    counts from its own date on, however late it arrived. Where none is that old, the version in
    force is a delete or the subscription is unknown, the row stays with NULLs.

    Versions and instants go in one order of time. The version in force is then the greatest so
    far, a running maximum that is carried between slices of a subscription with very many rows.
    """
    no_version = F.lit(None)
    versions = snapshot_versions(subscriptions).unionByName(feed_versions(changes)).select("subscription_id", F.col("v.at").alias("at_time"), F.lit(False).alias("asked"), "v")
    asked = instants.select("subscription_id", "at_time").distinct().select("*", F.lit(True).alias("asked"), no_version.cast(versions.schema["v"].dataType).alias("v"))
    sliced = add_carried(add_slices(versions.unionByName(asked), "subscription_id", "at_time", target_rows), "subscription_id", "earlier", F.col("v"))
    so_far = Window.partitionBy("subscription_id", SLICE).orderBy("at_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = sliced.withColumn("v", F.coalesce(F.max("v").over(so_far), "earlier")).where("asked")
    in_force = found.withColumn("v", F.when(F.col("v.op") != F.lit("delete"), F.col("v")))
    return in_force.select("subscription_id", "at_time", *[F.col(f"v.{c}").alias(c) for c in VERSION_FIELDS[1:]], F.col("v.at").alias("valid_from"))


def recorded_instants(subscriptions: DataFrame, changes: DataFrame) -> DataFrame:
    """When each change arrived and each subscription started, as instants to look up."""
    arrived = changes.select("subscription_id", F.col("received_at").alias("at_time"))
    return arrived.union(subscriptions.select("subscription_id", "started_at"))
