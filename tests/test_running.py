"""Running values and overlapping intervals against plain loops, with one key holding most rows."""

import random
from itertools import accumulate

import pytest

from ledgerflow.operators.running import overlaps, with_running


@pytest.fixture
def rows():
    rng = random.Random(3)
    keys = ["big"] * 600 + [None] * 40 + [f"k{i}" for i in range(60)]
    return [(k, i, rng.choice([None, 1, 2, 7])) for i, k in enumerate(rng.sample(keys, len(keys)))]


def test_running_values_match_a_loop(spark, rows):
    df = spark.createDataFrame(rows, "k string, i int, v int").repartition(7)
    got = with_running(df, ["k"], ["i"], sums={"total": "v"}, lasts={"latest": "v"}).collect()
    want = set()
    for key in {k for k, _, _ in rows}:
        total = latest = None
        for i, v in sorted((i, v) for k, i, v in rows if k == key):
            total = v if total is None else total + (v or 0)
            latest = latest if v is None else v
            want.add((key, i, v, total, latest))
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_large_key_is_spread_over_tasks(spark, rows):
    df = spark.createDataFrame(rows, "k string, i int, v int").repartitionByRange(8, "k", "i")
    parts = [sum(r[0] == "big" for r in part) for part in df.rdd.glom().collect()]
    assert max(parts) < 300  # the split that running values start from
    numbered = with_running(spark.range(500), [], ["id"], sums={"n": "id"})
    assert {tuple(r) for r in numbered.collect()} == set(zip(range(500), accumulate(range(500))))


def test_overlaps_match_all_pairs(spark):
    rng = random.Random(5)

    def intervals(counts, gap):
        out = []
        for key, n in counts.items():
            at = 0
            for i in range(n):
                at += rng.choice([0, gap])
                size = rng.choice([1, 2, 50])
                out.append((key, at, at + size, i))
                at += size
        return out

    left = intervals({"big": 300, "a": 3, None: 2, "left only": 2}, 0)
    right = intervals({"big": 200, "a": 5, None: 4, "right only": 2}, 3)
    schema = "k string, start long, end long, i int"
    got = overlaps(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k"]).collect()
    want = [
        (k, max(a, c), min(b, d), i, j)
        for k, a, b, i in left for other, c, d, j in right if k == other and max(a, c) < min(b, d)
    ]
    assert sorted(((r.k, r.start, r.end, r.left.i, r.right.i) for r in got), key=str) == sorted(want, key=str)
