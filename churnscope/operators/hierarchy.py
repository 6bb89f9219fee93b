"""Resolving accounts to their top-level parent.

Each account follows ``parent_account_id`` step by step and stops at an account
whose parent is NULL, unknown, or already visited on this walk. ``depth`` counts
the links followed and ``in_cycle`` marks walks that stopped at a revisit.

Parent links form a functional graph (at most one outgoing link per account),
so every walk is a chain that either ends at a top-level account or runs into
a cycle. Instead of following links one at a time, the walk uses pointer
doubling: each round replaces every open account's pointer by its target's
pointer, so the number of rounds grows with the logarithm of the longest chain
rather than its length, and each round is one join over the open accounts.

* Chains ending at a top-level account resolve when their pointer reaches an
  account already resolved; the round count is about ``log2`` of the depth.
* Accounts that never resolve lead into a cycle. Doubling their pointers
  further shrinks the set of pointer targets until it is exactly the cycle
  members; cycle members then take the smallest id on their cycle as its label
  (again by doubling) and the label's member count as the cycle length. The
  accounts leading into a cycle resolve to their entry account the same way
  chains resolve to a top-level account. A walk that enters a cycle at ``e``
  after ``t`` links goes once around and stops at ``e``'s predecessor on the
  cycle: depth ``t + length - 1``.

Every round's state is checkpointed to the session's reliable checkpoint
directory, so a long walk neither grows the plan nor leaves a lineage that
lost executors would have to recompute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROOT_COLUMNS = ["account_id", "root_account_id", "depth", "in_cycle"]


def _null(kind: str) -> Column:
    return F.lit(None).cast(kind)


def _jump_to_resolved(state: DataFrame) -> DataFrame:
    """Double pointers until no open row resolves in a round.

    ``state`` has ``id, ptr, dist, root, depth``: resolved rows carry ``root``
    and ``depth``; open rows point ``dist`` links ahead to ``ptr``, which is
    itself a row of ``state``. Rows that can never resolve (they lead into a
    cycle) are returned still open, pointing far ahead on their walk.
    """
    state = state.checkpoint()
    open_rows = state.filter(F.col("root").isNull()).count()
    while open_rows:
        target = state.select(
            F.col("id").alias("_id"),
            F.col("ptr").alias("_ptr"),
            F.col("dist").alias("_dist"),
            F.col("root").alias("_root"),
            F.col("depth").alias("_depth"),
        )
        todo = state.filter(F.col("root").isNull())
        hit = F.col("_root").isNotNull()
        stepped = todo.join(target, todo["ptr"] == target["_id"], "inner").select(
            "id",
            F.when(hit, _null("bigint")).otherwise(F.col("_ptr")).alias("ptr"),
            F.when(hit, _null("bigint")).otherwise(F.col("dist") + F.col("_dist")).alias("dist"),
            F.col("_root").alias("root"),
            F.when(hit, F.col("dist") + F.col("_depth")).alias("depth"),
        )
        state = state.filter(F.col("root").isNotNull()).unionByName(stepped).checkpoint()
        still_open = state.filter(F.col("root").isNull()).count()
        if still_open == open_rows:
            break
        open_rows = still_open
    return state


def _cycle_members(pointers: DataFrame) -> DataFrame:
    """Accounts on a cycle, given ``id, ptr`` for every account leading into one.

    Doubling the pointers shrinks the set of targets; once a round leaves its
    size unchanged the targets map onto themselves, so they are the cycle members.
    """
    pointers = pointers.checkpoint()
    targets = pointers.select("ptr").distinct().count()
    while True:
        ahead = pointers.select(F.col("id").alias("_id"), F.col("ptr").alias("_ptr"))
        pointers = pointers.join(ahead, pointers["ptr"] == ahead["_id"], "inner").select("id", F.col("_ptr").alias("ptr"))
        pointers = pointers.checkpoint()
        now = pointers.select("ptr").distinct().count()
        if now == targets:
            return pointers.select(F.col("ptr").alias("id")).distinct()
        targets = now


def _cycle_labels(members: DataFrame) -> DataFrame:
    """``id, label, length`` per cycle member: the cycle's smallest id and its size.

    ``members`` has ``id, next`` for cycle members only. Each round the label
    becomes the minimum over twice as many links ahead; when no label changes
    the labels are the cycle minimum.
    """
    state = members.select("id", F.col("next").alias("ptr"), F.col("id").alias("label")).checkpoint()
    while True:
        ahead = state.select(F.col("id").alias("_id"), F.col("ptr").alias("_ptr"), F.col("label").alias("_label"))
        state = (
            state.join(ahead, state["ptr"] == ahead["_id"], "inner")
            .select(
                "id",
                F.col("_ptr").alias("ptr"),
                F.least("label", "_label").alias("label"),
                (F.col("_label") < F.col("label")).alias("changed"),
            )
            .checkpoint()
        )
        if state.filter("changed").isEmpty():
            break
        state = state.drop("changed")
    sizes = state.groupBy("label").agg(F.count(F.lit(1)).alias("length"))
    return state.select("id", "label").join(sizes, "label").select("id", "label", "length")


def account_hierarchy_roots(accounts: DataFrame) -> DataFrame:
    """One row per account: ``account_id, root_account_id, depth, in_cycle``."""
    nodes = accounts.select("account_id", "parent_account_id").filter(F.col("account_id").isNotNull()).distinct()
    # A parent is followed only when that account exists.
    known = nodes.select(F.col("account_id").alias("_p")).distinct()
    links = nodes.join(known, nodes["parent_account_id"] == known["_p"], "left").select(
        F.col("account_id").alias("id"), F.col("_p").alias("next")
    )
    links = links.checkpoint()

    top = F.col("next").isNull()
    first = _jump_to_resolved(
        links.select(
            "id",
            F.col("next").alias("ptr"),
            F.when(top, _null("bigint")).otherwise(F.lit(1).cast("bigint")).alias("dist"),
            F.when(top, F.col("id")).alias("root"),
            F.when(top, F.lit(0).cast("bigint")).alias("depth"),
        )
    )
    chains = first.filter(F.col("root").isNotNull()).select(
        F.col("id").alias("account_id"),
        F.col("root").alias("root_account_id"),
        "depth",
        F.lit(False).alias("in_cycle"),
    )
    looping = first.filter(F.col("root").isNull()).select("id", "ptr")
    if looping.isEmpty():
        return chains

    on_cycle = _cycle_members(looping)
    looping_links = links.join(looping.select("id"), "id", "left_semi")
    member_links = looping_links.join(on_cycle, "id", "left_semi")
    labels = _cycle_labels(member_links)

    # Resolve every looping account to the cycle member where it enters.
    member = F.col("_m").isNotNull()
    flagged = looping_links.join(on_cycle.select("id", F.lit(True).alias("_m")), "id", "left")
    entry = _jump_to_resolved(
        flagged.select(
            "id",
            F.when(member, _null("bigint")).otherwise(F.col("next")).alias("ptr"),
            F.when(member, _null("bigint")).otherwise(F.lit(1).cast("bigint")).alias("dist"),
            F.when(member, F.col("id")).alias("root"),
            F.when(member, F.lit(0).cast("bigint")).alias("depth"),
        )
    )
    # The walk stops at the entry's predecessor on the cycle after going once around.
    before_entry = member_links.select(F.col("next").alias("root"), F.col("id").alias("last"))
    lengths = labels.select(F.col("id").alias("root"), "length")
    cycles = (
        entry.join(before_entry, "root")
        .join(lengths, "root")
        .select(
            F.col("id").alias("account_id"),
            F.col("last").alias("root_account_id"),
            (F.col("depth") + F.col("length") - 1).alias("depth"),
            F.lit(True).alias("in_cycle"),
        )
    )
    return chains.unionByName(cycles)
