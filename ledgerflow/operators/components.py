"""Groups of rows that hang together through links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: rows (a, b) give rows (id, group_id).

    Links turn into stars around the smallest id: every id hands its larger neighbours,
    then its smaller ones, to the smallest id it knows, until nothing changes.  That takes
    a number of rounds that grows with the logarithm of the longest chain.  Each round moves
    a link three times and is checkpointed, so a lost executor costs one round.  Ids without
    a link to another id give no row.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))
    stars, before = pairs.distinct().checkpoint(), None
    known = F.min("to").over(Window.partitionBy("id"))
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("id"), F.col("id").alias("to")))
        up = both.withColumn("least", F.least(known, "id")).where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        # The link to the smallest id stays; every other one becomes a link of its smaller end.
        down = up.withColumn("least", known).select(F.when(F.col("to") == F.col("least"), F.col("id")).otherwise(F.col("to")).alias("id"), F.col("least").alias("to"))
        stars = down.checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = stars.distinct().withColumnRenamed("to", "group_id")
    return members.unionByName(members.select(F.col("group_id").alias("id"), "group_id").distinct())
