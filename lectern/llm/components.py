"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import cut_lineage


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("high") > F.col("low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; a component is named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger neighbours, then its
    smaller ones, to the smallest node it knows. Each step aggregates on the map side and keeps at
    most as many edges as before, so a node with very many neighbours costs no more than its edges.
    """
    edges = cut_lineage(_downward(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))))
    state = None
    while True:
        both = edges.select("high", "low").union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")) \
            .select("node", F.least("node", "least").alias("least"))
        larger = _downward(both.where(F.col("other") > F.col("node")).join(least, "node")
                           .select(F.col("other").alias("high"), F.col("least").alias("low")))
        smallest = larger.groupBy("high").agg(F.min("low").alias("least"))
        edges = cut_lineage(_downward(
            larger.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
            .union(smallest.select("high", F.col("least").alias("low")))))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("component"))
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
        state = now
