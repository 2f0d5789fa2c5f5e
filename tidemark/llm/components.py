"""Connected components of links between documents, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored


def _settled(edges: DataFrame) -> bool:
    """True if every document ``u`` hangs on a single ``v``, which itself hangs on none."""
    ends = edges.select(F.col("u").alias("doc_id"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        edges.select(F.col("v").alias("doc_id"), F.lit(0).alias("hangs"), F.lit(1).alias("holds")))
    ends = ends.groupBy("doc_id").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return ends.agg(F.count_if(F.col("hangs") + F.col("holds") > 1)).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """``doc_id, root`` of every document in ``links`` (``a, b``); the root is the smallest id reachable.

    Each step hangs neighbours on the smallest document around them, which takes few steps even for long
    chains. Minima are combined before the shuffle, so a document with very many links is no hot spot.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        outer = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        low = outer.groupBy("u").agg(F.min("v").alias("low"))
        inner = outer.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = stored(inner.unionByName(low.select("u", F.col("low").alias("v"))).distinct())
        if _settled(edges):
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("doc_id"), F.col("v").alias("root")).distinct())
