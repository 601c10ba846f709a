"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celltally.llm.shared import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round hangs the larger neighbours of every node, and then the smaller
    ones, on the smallest neighbour. Paths shorten to stars in a number of rounds
    that grows with the logarithm of their length. A node with very many links is one
    row of partial minima and a join that Spark can split.
    """
    edges = stored(_downward(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "edges")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = _downward(both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u")
        edges = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(low)
        edges = stored(_downward(edges), "edges")
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.select("node", F.col("node").alias("component")))


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller node, loops left out."""
    return edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
