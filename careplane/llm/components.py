"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careplane.llm.texts import stored


def _least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with `m`, the smallest node next to u or u itself.

    Minima are combined before the shuffle and joined back, so the join can split a node with very
    many neighbours.
    """
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u").withColumn("m", F.least("u", "m"))


def components(edges: DataFrame) -> DataFrame:
    """Columns `node` and `root`, the smallest node of its component, from edges `a`, `b`.

    Alternates two steps that hang neighbours onto the smallest one, until nothing changes: first
    every larger neighbour of a node, then the node with its smaller neighbours. Nodes without an edge
    to another node are left out.
    """
    def both(e: DataFrame) -> DataFrame:
        return e.select("u", "v").union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))

    current = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        large = _least(both(current)).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _least(large.filter("u <> v").distinct())
        current = stored(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                         .union(small.select("u", F.col("m").alias("v"))).filter("u <> v").distinct(), "edges")
        state = tuple(current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            roots = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        before = state
