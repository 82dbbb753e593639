"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.storage import saved


def _with_smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with ``m``, the smallest node among u and its neighbours.

    A join, not a window, so that a node with very many neighbours can be split.
    """
    smallest = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Each round
    is saved, so its cost doesn't build up.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .filter("u != v").distinct(), "links")
    before = None
    while True:
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = after
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _with_smallest(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        known = _with_smallest(larger.filter("u != v").distinct())
        smaller = known.select("u", F.col("m").alias("v")).union(known.select("v", "m"))
        edges = saved(smaller.filter("u != v").distinct(), "links")
