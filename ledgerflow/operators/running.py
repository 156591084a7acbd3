"""Running totals and overlaps of intervals over groups of any size.

A window puts all rows of a key into one task, which a key holding a large share of
the rows does not allow.  Here rows are sorted into blocks first: a block is one range
of (key, order), so a large key lies in several blocks.  Totals run within each block,
and what the earlier blocks of the same key hold is added afterwards.  At most one key
crosses the border between two blocks, so what is carried over has fewer rows than
there are blocks, whatever the data size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import ensure_checkpoint_dir


def with_running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str | Column] | None = None,
    lasts: Mapping[str, str | Column] | None = None,
) -> DataFrame:
    """``df`` with running values per key, in ascending ``order`` (NULL first).

    ``sums`` maps new columns to what they add up, from the key's first row to the row
    itself; ``lasts`` maps new columns to what they repeat, the latest value that is not
    NULL.  ``order`` must tell a key's rows apart wherever the running values depend on
    it.  NULL keys form a group of their own; without ``keys`` all rows are one group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    sums, lasts = ({n: F.col(c) if isinstance(c, str) else c for n, c in (d or {}).items()} for d in (sums, lasts))
    key = F.struct(*keys) if keys else F.struct(F.lit(0))
    # Written out, since a second evaluation could draw the borders elsewhere.
    rows = df.repartitionByRange(*keys, *order).withColumns({"__key": key, "__block": F.spark_partition_id()}).checkpoint()

    place = F.struct(*order)
    blocks = rows.groupBy("__key", "__block").agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.sum(c).alias(n) for n, c in sums.items()],
        *[F.max_by(c, F.when(c.isNotNull(), place)).alias(n) for n, c in lasts.items()],
    )
    earlier = Window.partitionBy("__key").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(
        "__key",
        "__block",
        F.count("__rows").over(earlier).alias("__earlier"),
        *[F.sum(n).over(earlier).alias(f"__{n}") for n in sums],
        *[F.last(n, ignorenulls=True).over(earlier).alias(f"__{n}") for n in lasts],
    ).where("__earlier > 0")

    within = Window.partitionBy("__block", "__key").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    running = rows.withColumns(
        {n: F.sum(c).over(within) for n, c in sums.items()}
        | {n: F.last(c, ignorenulls=True).over(within) for n, c in lasts.items()}
    )
    joined = running.join(F.broadcast(carried), ["__key", "__block"], "left")
    whole = {n: F.coalesce(F.col(n) + F.col(f"__{n}"), n, f"__{n}") for n in sums} | {n: F.coalesce(n, f"__{n}") for n in lasts}
    return joined.select(*df.columns, *[c.alias(n) for n, c in whole.items()])


def overlaps(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The parts that intervals of ``left`` and ``right`` have in common, per key.

    Both have the ``keys`` and an interval ``[start, end)`` that is not empty; the
    intervals of one side and key do not overlap each other.  The result has the keys,
    ``start`` and ``end`` of each common part, and the structs ``left`` and ``right``
    with the rows it comes from.  There are fewer parts than intervals.  NULL keys match
    each other.

    All starts are sorted together; at each of them, the latest interval of either side
    is the only one that can hold it.
    """
    row = {side: F.struct(*frame.columns) for side, frame in (("left", left), ("right", right))}
    starts = left.select(*keys, "start", F.lit(0).alias("side"), row["left"].alias("one")).unionByName(
        right.select(*keys, "start", F.lit(1).alias("side"), row["right"].alias("other")), allowMissingColumns=True
    )
    found = with_running(starts, keys, ["start", "side"], lasts={"left": "one", "right": "other"})
    end = F.when(F.col("left").isNotNull() & F.col("right").isNotNull(), F.least("left.end", "right.end"))
    return found.select(*keys, "start", end.alias("end"), "left", "right").where("end > start")
