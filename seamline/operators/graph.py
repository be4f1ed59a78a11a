"""Graph operators on edge DataFrames: connected components and breadth-first
reachability.

Both iterate joins and aggregations on the driver's loop; each round is a
distributed job and only a row count returns to the driver. The state is
checkpointed every round (to the shared checkpoint folder), so lineage stays
short and a lost executor costs at most one round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.session import checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its
    connected component (undirected).

    Each round propagates the smallest label over every edge (a partial
    ``min`` aggregation, so a high-degree node is combined map-side) and then
    jumps each label to its own label (pointer jumping), which shortens
    long chains geometrically."""
    checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    e = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    e = e.checkpoint(eager=True)
    labels = (e.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label"))
              .withColumnRenamed("a", "node").checkpoint(eager=True))
    while True:
        via_edges = (e.join(labels.withColumnRenamed("node", "a"), "a")
                     .groupBy("b").agg(F.min("label").alias("cand"))
                     .withColumnRenamed("b", "node"))
        step = labels.join(via_edges, "node", "left").select(
            "node", "label", F.least("label", F.coalesce("cand", "label")).alias("new"))
        step = step.checkpoint(eager=True)
        parents = step.select(F.col("node").alias("p"), F.col("new").alias("p_label"))
        jumped = (step.join(parents, step["new"] == parents["p"], "left")
                  .select("node", "label",
                          F.least("new", F.coalesce("p_label", "new")).alias("new")))
        jumped = jumped.checkpoint(eager=True)
        changed = jumped.filter(F.col("new") != F.col("label")).count()
        labels = jumped.select("node", F.col("new").alias("label"))
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def bfs_depth(starts: DataFrame, edges: DataFrame, keys: list[str], node: str = "url") -> DataFrame:
    """Fewest hops from the start nodes, per group of ``keys``.

    ``starts`` holds ``keys + [node]`` at depth 0; ``edges`` holds ``keys``,
    ``src`` and ``dst``. Returns ``keys + [node, depth]`` for every reached node.
    """
    checkpoint_dir(starts.sparkSession)
    e = (edges.select(*keys, F.col("src").alias(node), "dst").distinct()
         .checkpoint(eager=True))
    frontier = starts.select(*keys, node).distinct().withColumn("depth", F.lit(0))
    frontier = frontier.checkpoint(eager=True)
    visited = frontier
    for depth in count(1):
        nxt = (frontier.join(e, keys + [node]).select(*keys, F.col("dst").alias(node))
               .distinct().join(visited.select(*keys, node), keys + [node], "left_anti")
               .withColumn("depth", F.lit(depth))).checkpoint(eager=True)
        if nxt.count() == 0:
            return visited
        visited = visited.unionByName(nxt).checkpoint(eager=True)
        frontier = nxt
