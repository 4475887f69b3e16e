"""Connected components of a link table, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.texts import stored


def connected_components(links: DataFrame, name: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node it can reach) for every linked node other than the roots.

    ``links`` has ``u`` and ``v``.  Two steps alternate until nothing changes:
    each node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows.  The links shrink to stars after a few turns, since
    each turn about halves the longest path.
    """
    edges = stored(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), name
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        edges = stored(smaller.union(least.select("u", F.col("m").alias("v"))).distinct(), name)
