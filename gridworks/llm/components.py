"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridworks.llm.storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that has an edge.

    ``edges`` has two columns of one orderable type; self-loops, repeated and null
    edges are ignored. Returns ``node`` and ``component``, without rows for nodes
    that have no edge.

    Alternating large-star and small-star steps re-hang every node on the smallest
    neighbour known until nothing changes. Each step is an aggregate and a join, so
    no component is ever held by one task, and the number of rounds grows with the
    logarithm of the longest path. The joins merge, so no table of nodes passes through the driver.
    """
    a, b = edges.columns
    links = saved(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .filter("u <> v").distinct(), "edges")
    before = None
    while True:
        after = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v")).groupBy("node").agg(F.min("component").alias("component"))
        before = after
        links = saved(_small_star(_large_star(links)), "edges")


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour."""
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.join(smallest.hint("merge"), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest.hint("merge"), "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest).distinct()
