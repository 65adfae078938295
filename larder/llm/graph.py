"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tables import written


def _stars(edges: DataFrame) -> DataFrame:
    """Join every node's neighbours to the smallest of them: first the larger, then the smaller.

    Both steps keep components whole and bring their nodes closer to their smallest one.
    Minima are taken before the shuffle, stored and joined back, so Spark can split the
    neighbours of a node that has very many.
    """
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = written(both.groupBy("a").agg(F.min("b").alias("least")), "least_neighbours")
    larger = written(both.where("b > a").join(least, "a").select(
        F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct(), "edges")
    least = written(larger.groupBy("a").agg(F.min("b").alias("least")), "least_neighbours")
    smaller = larger.join(least, "a").where("b > least").select(
        F.col("b").alias("a"), F.col("least").alias("b"))
    return smaller.unionByName(least.withColumnRenamed("least", "b")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Nodes are numbers; edges that are NULL at either end or join a node to itself count for
    nothing, and the smallest nodes of components are not listed.
    """
    known = written(edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        # Sums of hashes tell whether a step changed any edge.
        now = known.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or now is None or not now[0]:
            return known.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, known = now, written(_stars(known), "edges")
