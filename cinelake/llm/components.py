"""Connected components of an edge table, by contracting neighbourhoods to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For edges (u, v) with u > v: link every node to the smallest neighbour of its hub."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    onward = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return onward.union(smallest).where("u > v").distinct()


def _to_hub(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``(u, v)``; a component is named by its least node.

    The rounds needed grow with the logarithm of the number of nodes. Each round's edges are
    written to the session's checkpoint folder, so lost executors cost one round at most. Loops
    and repeated edges are allowed; an empty table gives an empty one.
    """
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v")
    edges, before = edges.distinct().checkpoint(), None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        edges = _to_smallest(_to_hub(edges)).checkpoint()
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
