"""Connected groups of a graph whose edges fill many machines.

Every vertex is to learn the smallest vertex it can reach.  Two steps alternate
on the edges, each written smaller vertex last: *large star* links the larger
neighbours of a vertex to its smallest neighbour, *small star* does so with
the smaller ones.  Long chains fold up in a number of rounds that grows with
the logarithm of their length, and no vertex gains more edges than it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenlog.session import durable


def _linked_to_least(edges: DataFrame, node: str, other: str, least: DataFrame) -> DataFrame:
    """``other`` with the smallest neighbour of ``node``."""
    return edges.join(least, node).select(F.col(other).alias("a"), F.col("least").alias("b")).where("a <> b")


def _large_star(edges: DataFrame) -> DataFrame:
    # a > b holds for every edge; a vertex has edges on both sides
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return _linked_to_least(both.where("v > u"), "u", "v", least).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = _linked_to_least(edges, "a", "b", least)
    return linked.union(least.select("a", "least")).distinct()


def smallest_reachable(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for each vertex that has an edge to a smaller one in its group; ``root`` is the smallest.

    The smallest vertex of a group, and vertices without edges, have no row.
    Repeated edges, loops and edges in either direction do no harm.
    """
    edges = durable(
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
    seen = None
    while True:
        edges = durable(_small_star(_large_star(edges)))
        # The graph no longer changes once every vertex hangs on its root.
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
