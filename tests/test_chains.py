"""The repost chain walk against a plain Python walk of the same hops."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.operators.chains import follow_reposts, repost_sides, walk_paths
from tests.small_ledger import ENTRIES, PERIOD, TRANSACTIONS, build

REPOST = "Przeksięgowanie wpłaty"


def brute_walk(root, hops):
    ends, todo = [], [[root]]
    while todo:
        path = todo.pop()
        nexts = sorted({d for s, d in hops if s == path[-1] and d not in path})
        if not nexts:
            ends.append((path[-1], len(path)))
        todo.extend(path + [d] for d in nexts)
    return Counter(ends)


def test_walk_with_branches_and_cycles(spark):
    # made-up hops: a branch at 2, a cycle 4 -> 5 -> 2, a self loop at 6
    hops = [(1, 2), (2, 3), (2, 4), (4, 5), (5, 2), (6, 6), (3, 7)]
    roots = [1, 4, 6, 9]
    documents = spark.createDataFrame([(i, *hop) for i, hop in enumerate([*hops, hops[0]])], "document_id bigint, src bigint, dst bigint")
    sides = documents.select("src", "document_id"), documents.select("document_id", "dst")
    got = walk_paths(spark.createDataFrame([(r,) for r in roots], "root bigint"), *sides)
    got = Counter((r.root, r.final_txn_id, r.hops) for r in got.collect())
    want = Counter()
    for r in roots:
        for (final, n), times in brute_walk(r, hops).items():
            want[(r, final, n)] += times
    assert got == want


def walked(spark, hops, roots):
    documents = spark.createDataFrame([(i, *hop) for i, hop in enumerate(hops)], "document_id bigint, src bigint, dst bigint")
    sides = documents.select("src", "document_id").distinct(), documents.select("document_id", "dst").distinct()
    return Counter((r.root, r.final_txn_id, r.hops) for r in walk_paths(spark.createDataFrame([(r,) for r in roots], "root bigint"), *sides).collect())


@pytest.mark.parametrize("seed", range(6))
def test_random_hops_match_a_plain_walk(spark, seed):
    rng = random.Random(seed)
    hops = {(rng.randrange(14), rng.randrange(14)) for _ in range(13 + seed)}
    want = Counter({(r, *end): n for r in range(15) for end, n in brute_walk(r, hops).items()})
    assert walked(spark, sorted(hops), range(15)) == want


def test_long_chains_take_few_rounds(spark, monkeypatch):
    # made-up hops: a chain of 300 transactions that forks into two of 100, and a circle of 5
    hops = [(i, i + 1) for i in range(300)] + [(300, 1000)] + [(j + i, j + i + 1) for j in (301, 1000) for i in range(99)] + [(300, 301)]
    hops += [(5000 + i, 5000 + (i + 1) % 5) for i in range(5)]
    rounds = []
    frame = type(spark.range(1))
    whole = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *a: rounds.append(1) or whole(df, *a))
    got = walked(spark, hops, [0, 150, 5000])
    assert got == Counter({(0, 400, 401): 1, (0, 1099, 401): 1, (150, 400, 251): 1, (150, 1099, 251): 1, (5000, 5004, 5): 1})
    assert len(rounds) < 60


def test_hops_come_from_reposting_documents(spark):
    entries = ENTRIES + [
        (104, 20, "-100.00", REPOST, "200-01"),
        (201, 20, "100.00", REPOST, "200-01"),
        (201, 21, "-100.00", "Czesne", "200-01"),
        (101, 21, "100.00", "Rozliczenie", "200-01"),
    ]
    led = build(spark, transactions=TRANSACTIONS + [(201, "UNI-PRZ-WPL", None, None, None, "second reposting")], entries=entries)
    leaving, entering = repost_sides(led.entries)
    hops = sorted(map(tuple, leaving.join(entering, "document_id").select("src", "dst").collect()))
    assert hops == [(3, 104), (104, 201)]
    starts = spark.createDataFrame([(3, 6, 100, 104), (3, 6, 100, 104)], "payment_id bigint, document_id bigint, amount int, target_id bigint")
    starts = starts.withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    rows = follow_reposts(starts, led.entries).collect()
    assert sorted((r.payment_id, r.final_txn_id, r.hops) for r in rows) == [(3, 201, 2), (3, 201, 2)]


def test_chain_job_on_small_ledger(spark):
    from ledgerflow.plans.controls import repost_chain_follow

    rows = repost_chain_follow(build(spark), PERIOD).collect()
    assert [(r.payment_id, r.document_id, r.final_txn_id, r.hops) for r in rows] == [(3, 6, 104, 1)]
