"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.llm.common import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b"), F.col("a")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    links = _both_ways(edges)
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return links.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Return ``(node, root)`` for every node of ``edges`` (two bigint columns).

    ``root`` is the smallest node that can be reached. Alternates the large-star
    and small-star steps, which shorten every path while the number of edges does
    not grow, until the edge set stands still. A hub's links are aggregated before
    the shuffle, and no step gathers a node's neighbours in one place. Self-links
    and repeated edges are allowed; null ends are not. An empty list gives no rows.
    """
    first, second = edges.columns
    edges = edges.select(F.col(first).alias("a"), F.col(second).alias("b"))
    edges = stored(edges.where("a != b").distinct(), "edges")
    seen = None
    for _ in range(max_rounds):
        edges = stored(_small_star(_large_star(edges)).where("a != b").distinct(), "edges")
        state = edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == seen:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        seen = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
