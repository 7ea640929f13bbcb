"""Connected components of an undirected graph, without bringing nodes or edges to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.session import materialize


def _least(pairs: DataFrame) -> DataFrame:
    """For each node ``u``, the smaller of itself and its smallest neighbour ``v``."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b`` long) with the smallest node reachable from it.

    Alternates large-star and small-star steps, which end in one star around the smallest node of
    each component after a number of steps that grows with the logarithm of its size. Every step
    is a grouped minimum and a join, written to the checkpoint folder. Returns ``node``,
    ``component``; nodes without an edge to another node do not appear, NULL ends are ignored.
    """
    now = materialize(spark, edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least(both), "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").distinct()
        least = _least(large)
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = materialize(spark, small.unionAll(least.select("u", F.col("m").alias("v"))).filter("u <> v").distinct(), "edges")
        state = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == before:
            break
        before = state
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
