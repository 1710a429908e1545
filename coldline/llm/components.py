"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldline.session import materialize


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """For each ``node`` the smallest of its neighbours and itself, beside every neighbour."""
    smallest = pairs.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root"))
    return pairs.join(smallest, "node")


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every linked node but the roots.

    ``links`` has two integer columns, ``a`` and ``b``. Links are replaced by links to ever
    smaller neighbours until only stars are left, which takes a number of rounds that
    grows with the logarithm of the longest path. Each round is written to storage.
    """
    links = materialize(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (_to_smallest(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("root").alias("other")).distinct())
        stars = _to_smallest(larger)
        links = materialize(spark, stars.select("node", F.col("root").alias("other")).unionByName(
            stars.where("other <> root").select(F.col("other").alias("node"), F.col("root").alias("other")))
            .distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("root"))
        before = state
