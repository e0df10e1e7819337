"""Connected components of a large graph, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of ``edges`` (``a``, ``b``), as ``node``, ``root``.

    Alternates large-star and small-star steps: each ties a node's neighbours
    to the smallest of them, until every component is one star.  Roots have no
    row of their own.  Every round is checkpointed, so its plan stays short
    and survives lost executors.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    known = None
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = _tie(both, both.filter("b > a"))
        edges = _tie(edges, edges).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == known:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        known = state


def _tie(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Tie the nodes ``b`` of ``moved``, and ``a`` itself, to the smallest neighbour of ``a``."""
    smallest = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    tied = moved.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.union(smallest).filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
