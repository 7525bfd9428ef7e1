"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failscope.llm.arrow import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest neighbour.

    With ``larger``, only neighbours above the node move; else those below it
    do, and the node with them. Neither step changes what is connected.
    """
    both = edges.union(edges.select("b", "a")) if larger else edges
    low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(low, "a")
    if larger:
        out = moved.where("b > a").select("b", "m")
    else:
        out = moved.select("b", "m").union(low.select("a", "m"))
    return out.toDF("a", "b").where("a != b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is connected to, for every node with an edge.

    ``edges`` has two integer columns. The edges are turned into stars round by
    round, in about as many rounds as the logarithm of the longest path; each
    round is written, so a lost executor costs one round at most.
    """
    edges = edges.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        edges = stored(_star(_star(edges, larger=True), larger=False), "components")
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == state:
            break
        state = sums
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
