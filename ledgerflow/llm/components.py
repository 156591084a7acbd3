"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, from rows (a, b): (id, component).

    Turns links into stars: each id hands its larger neighbours, then its smaller
    ones, to the smallest id it knows, until nothing changes.  Every step is a
    grouping and a join; its result is stored, so that lost executors cost one step.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = larger.where("u <> v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        smaller = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(smaller.unionByName(least.withColumnRenamed("m", "v")).where("u <> v").distinct(), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
