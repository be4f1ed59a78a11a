"""Connected components of a large undirected graph, and their numpy form for
the links found inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seamline.session import checkpoint_dir


def star_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; ``component`` is
    the smallest node that can be reached.

    Alternates two contractions until nothing changes: link every larger
    neighbour to the smallest one, then every node's smaller neighbours to their
    smallest. The edge set never grows, the number of steps follows the logarithm
    of the longest path, and minima are combined before the shuffle, so a hub costs
    no more than other nodes. Every step is checkpointed. Loops (a = b) keep
    isolated nodes in the result; edges with a null end are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    given = edges.select("a", "b").filter("a IS NOT NULL AND b IS NOT NULL")
    loops = given.filter("a = b").select("a").distinct()
    pairs = given.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = pairs.distinct().checkpoint()
    seen = None
    while True:
        state = pairs.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                          F.expr("bit_xor(xxhash64(b, a, 7))")).first()
        if state == seen:
            break
        seen = state
        pairs = _to_smallest_below(_to_smallest(pairs)).checkpoint()
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component"))
    alone = loops.select(F.col("a").alias("node"), F.col("a").alias("component"))
    return (stars.unionByName(roots).unionByName(alone)
            .groupBy("node").agg(F.min("component").alias("component")))


def _to_smallest(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.join(smallest, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _to_smallest_below(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    moved = (pairs.join(smallest, "a").filter("b <> low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(smallest.select("a", F.col("low").alias("b"))).distinct()


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of ``a[i]`` and ``b[i]`` in place. ``labels[i]`` names the
    smallest index of the set that i belongs to."""
    while a.size:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            jumped = labels[labels]
            if np.array_equal(jumped, labels):
                break
            labels[:] = jumped
