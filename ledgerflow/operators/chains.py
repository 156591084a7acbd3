"""Following reposted money from transaction to transaction.

A hop from transaction X to Y is a document holding a negative reposting entry
of X and a positive reposting entry of Y.  From a start transaction the walk
hops repeatedly; a path ends where no hop leaves to a transaction the path has
not visited yet.  Branches are separate paths.

The walk is a frontier expansion: each round joins the open paths with the
documents their last transaction leaves through, and those with the
transactions the money enters.  A document's entries are never paired with each
other beforehand, so one with many repostings costs only the paths through it.
Stretches without branches are found first, by doubling, and crossed in one
round, so the rounds grow with the number of branches on a path and the
logarithm of its length.  The walk starts from the distinct start transactions
only, and every round's frontier is checkpointed to the shared checkpoint
folder, so the lineage stays one round long and a lost executor costs one
round.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, LedgerRules
from ledgerflow.session import ensure_checkpoint_dir


def repost_sides(entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> tuple[DataFrame, DataFrame]:
    """Both sides of the reposting documents: ``(src, document_id)`` for money that leaves
    a transaction and ``(document_id, dst)`` for money that enters one."""
    repost = entries.filter(F.col("entry_text") == F.lit(rules.repost_text))
    leaving = repost.filter(F.col("credit") < 0).select(F.col("txn_id").alias("src"), "document_id").distinct()
    entering = repost.filter(F.col("credit") > 0).select("document_id", F.col("txn_id").alias("dst")).distinct()
    return leaving, entering


def stretches(leaving: DataFrame, entering: DataFrame) -> DataFrame:
    """Where money is bound to arrive: ``at``, ``end`` and the ``steps`` between them.

    A transaction has no choice when it leaves through one document that holds one
    receiver.  The chains of such transactions are joined to themselves, which doubles
    their length each time, so the rounds grow with the logarithm of the longest chain.
    Chains that run in a circle have no end and are left out.
    """
    exits = leaving.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.min("document_id").alias("document_id")).where("n = 1")
    entries = entering.groupBy("document_id").agg(F.count(F.lit(1)).alias("n"), F.min("dst").alias("end")).where("n = 1")
    ways = exits.join(entries, "document_id").select(F.col("src").alias("at"), "end", F.lit(1).cast("bigint").alias("steps")).checkpoint()
    longest, reach = ways.count(), 1
    while reach <= longest:
        onward = ways.select(F.col("at").alias("end"), F.col("end").alias("next"), F.col("steps").alias("more"))
        if ways.join(onward, "end", "left_semi").isEmpty():
            return ways
        longer = ways.join(onward, "end", "left")
        ways = longer.select("at", F.coalesce("next", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")).checkpoint()
        reach *= 2
    return ways.join(ways.select(F.col("at").alias("end")), "end", "left_anti")


def walk_paths(roots: DataFrame, leaving: DataFrame, entering: DataFrame) -> DataFrame:
    """Every maximal path from each root: ``root, final_txn_id, hops``.

    ``roots`` has one column ``root``; the sides are those of ``repost_sides``.
    ``hops`` is 1 for a path that ends at its root.

    A path crosses each stretch without branches in one round and keeps only the places
    where stretches begin and end.  That tells whether it comes back to itself: whoever
    meets a visited transaction again is led to the same end of its stretch again.  Roots
    for which this happens are walked once more, hop by hop, to find out where to stop.
    """
    ensure_checkpoint_dir(roots.sparkSession)
    leaving, entering = (side.persist(StorageLevel.MEMORY_AND_DISK) for side in (leaving, entering))
    ways = stretches(leaving, entering).persist(StorageLevel.MEMORY_AND_DISK)

    def cross(df: DataFrame, column: str) -> DataFrame:
        return df.join(ways.withColumnRenamed("at", column), column, "left").withColumn("steps", F.coalesce("steps", F.lit(0)))

    def extended(*parts) -> list:
        return ["root", F.filter(F.concat(*parts), lambda x: x.isNotNull()).alias("path")]

    start = cross(roots.select("root").distinct(), "root")
    frontier = start.select(*extended(F.array("root", "end")), (F.col("steps") + 1).alias("hops")).checkpoint()
    ended, looping = [], []
    while not frontier.isEmpty():
        ahead = frontier.join(leaving, F.element_at("path", -1) == F.col("src"), "left").join(entering, "document_id", "left")
        ahead = cross(ahead.select("root", "path", "hops", "dst").distinct(), "dst")
        again = F.array_contains("path", F.col("dst")) | F.coalesce(F.array_contains("path", F.col("end")), F.lit(False))
        ahead = ahead.withColumn("again", F.coalesce(again, F.lit(False))).persist(StorageLevel.MEMORY_AND_DISK)
        looping.append(ahead.where("again").select("root").distinct().checkpoint())
        stopped = ahead.groupBy("root", "path", "hops").agg(F.count("dst").alias("n")).where("n = 0")
        ended.append(stopped.select("root", F.element_at("path", -1).alias("final_txn_id"), "hops").checkpoint())
        onward = ahead.where("dst is not null").join(looping[-1], "root", "left_anti")
        frontier = onward.select(*extended("path", F.array("dst", "end")), (F.col("hops") + 1 + F.col("steps")).alias("hops")).checkpoint()
        ahead.unpersist()
    if not ended:
        paths = roots.select("root", F.col("root").alias("final_txn_id"), F.lit(1).cast("bigint").alias("hops"))
    else:
        circular = reduce(DataFrame.unionByName, looping).distinct()
        straight = reduce(DataFrame.unionByName, ended).join(circular, "root", "left_anti")
        paths = straight.unionByName(_walk_hop_by_hop(circular, leaving, entering))
    for df in (ways, leaving, entering):
        df.unpersist()
    return paths


def _walk_hop_by_hop(roots: DataFrame, leaving: DataFrame, entering: DataFrame) -> DataFrame:
    """As ``walk_paths``, for roots whose money can come back: one hop in each round."""
    frontier = roots.select(F.array(F.col("root")).alias("path")).distinct().checkpoint()
    ended = []
    while not frontier.isEmpty():
        cand = frontier.join(leaving, F.element_at("path", -1) == F.col("src"), "left").join(entering, "document_id", "left")
        cand = cand.select("path", "dst").distinct()
        ok = F.col("dst").isNotNull() & ~F.array_contains("path", F.col("dst"))
        cand = cand.withColumn("ok", F.coalesce(ok, F.lit(False))).persist(StorageLevel.MEMORY_AND_DISK)
        done = cand.groupBy("path").agg(F.max("ok").alias("any")).filter(~F.col("any")).select("path")
        ended.append(done.checkpoint())
        frontier = cand.filter("ok").select(F.concat("path", F.array("dst")).alias("path")).checkpoint()
        cand.unpersist()
    if not ended:
        ended = [frontier]
    paths = reduce(DataFrame.unionByName, ended)
    return paths.select(
        F.col("path")[0].alias("root"),
        F.element_at("path", -1).alias("final_txn_id"),
        F.size("path").cast("bigint").alias("hops"),
    )


def reached_transactions(starts: DataFrame, leaving: DataFrame, entering: DataFrame) -> DataFrame:
    """``txn_id`` of every transaction that money from the starts reaches, the starts
    included, each once.

    ``starts`` has ``txn_id``; the sides are those of ``repost_sides``.  Only whole sets
    are kept, never the ways through the hops, so branches that meet again cost nothing.
    Each round passes on through the documents of the transactions found last.
    """
    ensure_checkpoint_dir(starts.sparkSession)
    leaving, entering = (side.persist(StorageLevel.MEMORY_AND_DISK) for side in (leaving, entering))
    found = latest = starts.select("txn_id").distinct().checkpoint()
    while not latest.isEmpty():
        left_through = leaving.join(latest, leaving["src"] == latest["txn_id"], "left_semi").select("document_id")
        entered = entering.join(left_through, "document_id", "left_semi").select(F.col("dst").alias("txn_id")).distinct()
        latest = entered.join(found, "txn_id", "left_anti").checkpoint()
        found = found.unionByName(latest)
    leaving.unpersist()
    entering.unpersist()
    return found


def follow_reposts(starts: DataFrame, entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Where the money of each reposting start ended up.

    ``starts`` has ``payment_id, document_id, amount, target_id`` (one row
    per start, repeats allowed).  Equal starts are walked once and their rows
    repeated afterwards.
    """
    ensure_checkpoint_dir(starts.sparkSession)
    grouped = starts.groupBy("payment_id", "document_id", "amount", "target_id").agg(
        F.count(F.lit(1)).alias("times")
    ).checkpoint()  # read for the roots and again for the result, but traced once
    roots = grouped.select(F.col("target_id").alias("root")).distinct()
    walks = walk_paths(roots, *repost_sides(entries, rules))
    out = grouped.join(walks, grouped["target_id"] == walks["root"])
    out = out.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("times").cast("int"))))
    return out.select("payment_id", "document_id", "amount", "final_txn_id", "hops")
