"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerflow.llm.corpus import stored


def hang(edges: DataFrame, least: DataFrame) -> DataFrame:
    return edges.join(least, "a").select("a", "b", "least")


def components(links: DataFrame) -> DataFrame:
    """Give every node of the links (a, b) the smallest node that it is connected to.

    Rounds alternate between hanging larger neighbours and smaller ones on the smallest one, until
    each component is a star. Returns node and root; links of a node with itself are ignored.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = stored(edges.distinct(), "component-links"), None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if size == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = size
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        larger = hang(both, least).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = stored(larger.distinct(), "component-links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = hang(larger, least).where("b <> least").select(F.col("b").alias("a"), "least")
        edges = stored(smaller.union(least).toDF("a", "b").distinct(), "component-links")
