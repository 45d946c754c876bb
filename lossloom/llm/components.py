"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It converges in a
polylogarithmic number of steps even on a long chain, and never increases the edge count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossloom.llm.frames import salted_join
from lossloom.workspace import ScratchFolder


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _with_min_neighbour(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Add ``lowest``, the minimum ID among each edge's ``node`` and that node's neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("other")).alias("lowest"), F.count("*").alias("weight")
    )
    return salted_join(edges, min_neighbours, ["node"], ["other"], scratch)


def _large_star(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    edges_to_larger = _with_min_neighbour(_symmetrize_edges(edges), scratch).filter(
        F.col("other") > F.col("node")
    )
    return edges_to_larger.select("other", "lowest").toDF("node", "other")


def _small_star(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    endpoints = F.explode(F.array("node", "other"))
    rewired = (
        _with_min_neighbour(edges, scratch)
        .select(endpoints, "lowest")
        .toDF("node", "other")
    )
    return rewired.filter(F.col("node") != F.col("other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    ranges = neighbours.agg(
        F.min("other").alias("lowest"), F.max("other").alias("highest")
    )
    return ranges.filter("lowest < node AND lowest < highest").count() == 0


def connected_components(edges: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the minimum reachable node ID (the root).

    ``edges`` has two node ID columns. Direction, self-loops, nulls and duplicates are ignored.
    """
    pairs = edges.toDF("node", "other").filter(F.col("node") != F.col("other"))
    canonical_edges = pairs.select(
        F.greatest("node", "other"), F.least("node", "other")
    )
    current_edges = scratch.staged(canonical_edges.toDF("node", "other").distinct())
    step, next_step = _large_star, _small_star
    while not _is_star_forest(current_edges):
        current_edges = scratch.staged(step(current_edges, scratch))
        step, next_step = next_step, step
    return current_edges.toDF("node", "component").distinct()
