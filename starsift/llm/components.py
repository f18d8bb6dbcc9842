"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (columns ``a, b``): the smallest id reachable.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest of them.  The number of rounds grows with the
    logarithm of the graph, and the table of links never grows.  Minima are aggregates and
    the hand-over is a join, so a node with very many links needs no task of its own.
    """
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges, before = stored(edges, "component-links"), None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
            F.struct(F.col("a"), F.col("low").alias("b")))).alias("e")).select("e.*").where("a != b").distinct()
        edges = stored(small, "component-links")
        # Each step only lowers ends of links, so equal sums mean an unchanged table.
        now = edges.agg(F.count("*"), F.sum(F.col("a").cast("decimal(38,0)")),
                        F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
        before = now
