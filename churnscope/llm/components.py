"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(edges: DataFrame, turns: int | None = None) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a, b``, integers) reaches.

    Returns ``node, root`` for every node with an edge. Union by smallest root, done for
    all nodes at once: each turn hooks a root onto the smallest root next to it and halves
    the paths to roots, so turns grow with the logarithm of a component's width. Each turn
    is written to the session's checkpoint folder, so that a lost executor costs one turn.

    After at most ``turns`` turns, nodes with the same root are still connected, but a
    component may have several roots.
    """
    ties = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct().checkpoint()
    roots = ties.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    done = 0
    while True:
        of_b = roots.select(F.col("node").alias("b"), F.col("root").alias("near"))
        nearest = ties.join(of_b, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        seen = roots.join(nearest, "node").select("node", "root", F.least("root", "near").alias("near"))
        hooked = seen.groupBy(F.col("root").alias("r")).agg(F.min("near").alias("next"))
        jumped = seen.join(hooked, F.col("root") == F.col("r"), "left").select("node", "root", F.least("near", F.coalesce("next", "near")).alias("new"))
        turn = jumped.checkpoint()
        roots = turn.select("node", F.col("new").alias("root"))
        done += 1
        if done == turns or turn.where("new <> root").isEmpty():
            return roots
