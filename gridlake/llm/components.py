"""Connected components of a graph given as pairs, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.shared import kept


def _fold(edges: DataFrame) -> tuple[int, int]:
    """Count and order-free sum over the edges, to see when they stop changing."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], int(row[1] or 0)


def components(pairs: DataFrame) -> DataFrame:
    """The component, named by its least node, of every node in ``pairs`` (a, b).

    Each round links a node's larger neighbours to the least of its
    neighbourhood, then its smaller ones; it ends when every node hangs on
    its component's least node, after about log(nodes) rounds. Minima are
    aggregated before the shuffle, and edges are checkpointed between rounds.
    """
    edges = kept(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    before = _fold(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
        edges = kept(small.where("a > b").distinct())
        now = _fold(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
