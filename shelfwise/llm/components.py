"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import Stages


def connected_components(edges: DataFrame, stages: Stages) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (columns ``a`` and ``b``) but the roots themselves.

    ``root`` is the smallest node of the component. Each round links every
    node's larger neighbours, then its smaller ones, to the least node it
    knows, until nothing changes; the number of rounds grows with the logarithm
    of the longest chain. An empty graph gives an empty table.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, turn = stages.store(edges, "edges-0"), None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        # Larger neighbours go to the least node around, which keeps every component connected.
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        small_least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(small_least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        turn += 1
        edges = stages.store(small.union(small_least).distinct(), f"edges-{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
