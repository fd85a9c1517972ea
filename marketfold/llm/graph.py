"""Connected components of a graph whose edges never meet in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfold.llm.tables import landed


def components(edges: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, for every node of ``edges`` (``a``, ``b``, both long).

    Each round hangs all neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones, until nothing changes. A node with
    very many neighbours is only ever aggregated and joined, and both sides of
    each join are dealt out for it, so that Spark can split such a node.
    """
    # A sum hides that an aggregation has dealt its rows out by ``a``, else the join would take them as they lie.
    own = (F.col("a") + F.lit(0)).alias("a")
    edges = landed(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(own, F.least("a", "m").alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        larger = landed(larger, "edges")
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = larger.join(least.select(own, "m"), "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = landed(moved.unionByName(least.withColumnRenamed("m", "b")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
