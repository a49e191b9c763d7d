"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelstat.session import stage_table


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Each linked node with the smallest node of its component.

    Alternates two local steps until the edges stop changing: every node first
    hands its larger neighbours to the smallest node it knows, then its smaller
    ones. The graph ends as one star per component, after a number of passes
    that grows with the logarithm of its size. Each step is an aggregation and
    a join on one endpoint, so a node with very many neighbours is combined
    before the shuffle and split in the join. Edges with a null end and loops
    are ignored. Returns ``node`` and ``component``; the smallest node of a
    component is not listed.
    """
    a, b = F.col(left), F.col(right)
    links = stage_table(
        edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links"
    )
    before = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        before = mark
        links = stage_table(_small_star(_large_star(links)), "links")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where(F.col("low") > F.col("least")).select("low", "least")
    return least.union(moved).toDF("high", "low").distinct()
