"""Connected components of a graph kept in Spark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalscope.sources.storage import saved


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, both bigint.

    ``component`` is the smallest node that can be reached.  Repeated links and
    links to oneself are allowed; nulls are ignored.  Each round points all
    neighbours of a node at the smallest of them (first the larger neighbours,
    then the smaller ones), so long chains shrink to stars in about log(n)
    rounds.  A node with very many links is only ever aggregated and joined,
    never gathered.
    """
    edges = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    while _tangled(edges):
        both = edges.union(edges.select("low", "high")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(lowest, "u")
                 .select(F.col("v").alias("high"), F.col("m").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("m"))
        small = large.join(lowest, "high")
        edges = saved(small.select(F.col("low").alias("high"), F.col("m").alias("low")).where("high <> low")
                      .union(lowest.select("high", "m")).distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def _tangled(edges: DataFrame) -> bool:
    """Whether some node has two lower neighbours, or both a lower and a higher one."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("low", F.lit(0), F.lit(1)))
    return not ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where(
        "up > 1 or up + down > 1").isEmpty()
