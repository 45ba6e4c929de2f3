"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revgov.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``: long ids).

    ``component`` is the smallest id that can be reached. Edges are rewired in
    turns: first every node's larger neighbours, then its smaller ones, are
    linked to the smallest id near it, until each node points straight at its
    component's smallest id. The number of turns grows with the logarithm of
    the graph's size. Repeated edges, loops and rows with nulls do no harm.
    """
    edges = stored(_downward(edges.select("a", "b")), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "nearest")
        large = edges.select(F.col("b").alias("node"), F.col("a").alias("far"))
        large = large.join(nearest.withColumnRenamed("a", "node"), "node").select(F.col("far").alias("a"), F.col("low").alias("b"))
        large = stored(_downward(large), "large")
        lowest = stored(large.groupBy("a").agg(F.min("b").alias("low")), "lowest")
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(_downward(small.unionByName(lowest.select("a", F.col("low").alias("b")))), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller id."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
