"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.session import run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of the component of each node that has an edge.

    ``edges`` has the columns ``a`` and ``b`` (long). Each round links every node
    and its neighbours to the smallest node among them, first for the larger
    neighbours and then for the smaller ones, until each component is a star
    around its smallest node; that takes a number of rounds that grows with the
    logarithm of the nodes. Rounds are written to the shared folder, so a lost
    executor costs one round. Returns ``node`` and ``component``.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if larger else pairs
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(
            F.col("a").alias("node"), F.least("a", "least").alias("least"))
        linked = both.join(least, both["a"] == least["node"])
        if larger:
            linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
                least.select("node", "least"))
        return linked.where("a <> b").distinct()

    # Edges point from the larger node to the smaller one.
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = (F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")))
    pairs = keep(pairs, "0")
    before, step = pairs.agg(*mark).first(), 0
    while True:
        step += 1
        pairs = keep(star(star(pairs, larger=True), larger=False), str(step))
        now = pairs.agg(*mark).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        pairs.select("b", "b").distinct())
