"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeops.llm.batches import written


def _stars(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step: every node is linked to smaller and smaller nodes of
    its component, and no node gets more links than the graph has edges around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    large = large.where("a > b").distinct()
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a")
    return (
        small.select(F.col("b").alias("a"), F.col("low").alias("b"))
        .where("a > b")
        .unionByName(low.select("a", F.col("low").alias("b")))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``. Rows with a null end and loops are no links;
    repeated and reversed rows are one link. A graph without links gives no rows. Each step is
    written to the shared work folder; the number of steps grows with the logarithm of the graph.
    """
    clean = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, mark = written(clean.distinct(), "links"), None
    while True:
        sums = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if tuple(sums) == mark or not sums[0]:
            break
        mark = tuple(sums)
        now = written(_stars(now), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
