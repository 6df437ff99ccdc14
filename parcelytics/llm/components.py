"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lineage import settled


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign every node of ``edges`` (``a``, ``b``) the smallest node that it
    is connected with: ``node``, ``component``.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node in sight. Long chains shrink to stars in a number of
    rounds that grows with the logarithm of their length, and no step gathers
    the neighbours of a node.
    """
    edges = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        edges = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        hung = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a > b")
        edges = settled(hung.union(smallest).distinct())
        previous, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == previous:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
