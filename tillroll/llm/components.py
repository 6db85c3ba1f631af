"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import Stage


def connected_components(edges: DataFrame, stage: Stage) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    Takes columns a and b (long) and returns node and component. Alternates two
    steps until the edges stop changing: every larger neighbour of a node moves
    to the node's smallest neighbour, then the node and its smaller neighbours
    do. What remains are stars around the smallest node of each component. The
    smallest neighbours come from a map-side combined minimum, so a node with
    very many edges is no burden on a single task.
    """
    edges = stage.keep(_tidy(edges), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        edges = stage.keep(_small_star(_large_star(edges)), "edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.unionByName(centres)


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, larger node first."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return _tidy(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _tidy(moved.unionByName(least.select("a", F.col("least").alias("b"))))
