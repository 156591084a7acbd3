"""Joins on a key that a few values dominate.

A shuffled join sends all rows of one key to one task.  The payer account is
such a key: a sponsor who pays for many students can own a large share of all
payments, and every report that names the payer joins on it.  ``hot_keys``
finds the keys that hold more than an average partition's share of rows, and
``spread_join`` splits each of them over several join keys: its left rows get
a number from a hash of their own columns (the same on every run, so a task
that is run again after a lost executor sends each row to the same place), and
the right rows of the key are repeated once per number.  Cold keys join as
before.  At most ``parts`` keys can be hot, so the list of hot keys that is
broadcast and the repeated right rows stay bounded whatever the data size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPREAD = "__spread"
_SPREAD_PARTS = "__spread_parts"


def shuffle_parts(spark: SparkSession) -> int:
    """The number of partitions a shuffle starts with in this session.

    With adaptive execution that is ``initialPartitionNum`` when it is set
    (small partitions are merged later), else ``spark.sql.shuffle.partitions``.
    """
    conf = spark.conf
    adaptive = conf.get("spark.sql.adaptive.enabled", "true") == "true"
    initial = conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) if adaptive else None
    for value in (initial, conf.get("spark.sql.shuffle.partitions", None)):
        if value and str(value).isdigit():
            return max(1, int(value))
    return 200


def hot_keys(df: DataFrame, key: str, parts: int | None = None) -> list[tuple[object, int]]:
    """Keys of ``df`` with more rows than an average partition, and into how many
    parts to split each.

    A key with ``n`` of ``total`` rows is hot when ``n > total / parts``; it is
    split into ``ceil(n * parts / total)`` parts (at most ``parts``), so each
    part is about one partition's worth of rows.  No more than ``parts`` keys
    can pass the test.  The counts are a map-side combined aggregate, so a hot
    key costs one row per input partition in that shuffle.  NULL keys never
    match in a join and are left out.
    """
    parts = parts or shuffle_parts(df.sparkSession)
    if parts <= 1:
        return []
    # One job: the row count is observed on the way into the aggregate, and
    # since at most ``parts`` keys can pass the test, the ``parts`` largest
    # keys hold them all.  The count only sets the threshold, so a map task
    # that is run twice can move it a little without changing any result.
    seen = Observation("key_rows")
    keyed = df.select(key).where(F.col(key).isNotNull()).observe(seen, F.count(F.lit(1)).alias("rows"))
    top = keyed.groupBy(key).count().orderBy(F.desc("count")).limit(parts).collect()
    total = seen.get["rows"] if top else 0
    if total == 0:
        return []
    share = total / parts
    return [(r[key], min(parts, math.ceil(r["count"] / share))) for r in top if r["count"] > share]


def spread_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str,
    hot: Sequence[tuple[object, int]],
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """``left.join(right, key, how)`` with each hot key's rows spread over its parts.

    ``how`` is ``inner`` or ``left``: the spread is on the left side, and every
    left row still meets each right row of its key exactly once.  ``spread_by``
    names the left columns whose hash picks a row's part (all columns by
    default).  Without hot keys this is the plain join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"spread_join supports inner and left joins, not {how!r}")
    hot = [(k, int(n)) for k, n in hot if k is not None and int(n) > 1]
    if not hot:
        return left.join(right, key, how)
    spark = left.sparkSession
    key_type = left.schema[key].dataType
    parts = spark.createDataFrame(
        hot, T.StructType([T.StructField(key, key_type, False), T.StructField(_SPREAD_PARTS, T.IntegerType(), False)])
    )
    # ``hot`` holds at most one row per shuffle partition, so this broadcast is bounded.
    parts = F.broadcast(parts)
    cols = list(spread_by) if spread_by else left.columns
    n = F.coalesce(F.col(_SPREAD_PARTS), F.lit(1))
    left_spread = (
        left.join(parts, key, "left")
        .withColumn(_SPREAD, F.pmod(F.xxhash64(*cols), n.cast("long")).cast("int"))
        .drop(_SPREAD_PARTS)
    )
    right_spread = (
        right.join(parts, key, "left")
        .withColumn(_SPREAD, F.explode(F.sequence(F.lit(0), n - 1)))
        .drop(_SPREAD_PARTS)
    )
    return left_spread.join(right_spread, [key, _SPREAD], how).drop(_SPREAD)
