"""Totals, distinct rows and report orderings.

A summary is defined as a window sum per account pair followed by
DISTINCT.  Catalyst does not turn that into an aggregate: a
window sorts every row inside one partition per key, and with a few hundred,
skewed product accounts that puts most rows on a few tasks.  Here the same
result comes from a hash aggregate with map-side partial sums (A3), and the
"total on each row" forms (W1, W2) join the small per-key totals back to the
rows, those of frequent accounts spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.expressions import resolve_account
from ledgerflow.operators.skew import hot_keys, spread_join


def group_dedup(df: DataFrame, cols) -> DataFrame:
    """GROUP BY all the given columns with no aggregate: identical rows merge."""
    return df.select(*cols).distinct()


def select_distinct(df: DataFrame) -> DataFrame:
    """DISTINCT over all columns."""
    return df.distinct()


def grouped_total(df: DataFrame, keys, value: str = "amount", name: str = "total") -> DataFrame:
    """Signed sum of ``value`` per key; NULL keys form their own groups."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def pair_summary(df: DataFrame, value: str = "amount") -> DataFrame:
    """(total, ledger_account) per (fee account, interest account) pair, merged.

    Equals ``SUM(amount) OVER (PARTITION BY fee_account, interest_account)``
    followed by DISTINCT on (total, ledger_account): one account can appear
    twice with different totals, and two pairs with equal totals and the same
    shown account merge into one row.
    """
    totals = grouped_total(df, ["fee_account", "interest_account"], value)
    return select_distinct(
        totals.select(
            "total", resolve_account("fee_account", "interest_account").alias("ledger_account")
        )
    )


def merged_pair_totals(folded: DataFrame) -> DataFrame:
    """(total, ledger_account) from totals already summed per account pair, merged."""
    return select_distinct(
        folded.select("total", resolve_account("fee_account", "interest_account").alias("ledger_account"))
    )


def total_over_keys(df: DataFrame, keys, value: str = "amount", name: str = "total") -> DataFrame:
    """Each row with the total of ``value`` over all rows of its key (NULL = NULL).

    The result of a window sum with no ordering, computed as an aggregate
    joined back to the rows.  A few accounts hold most rows, so keys with more than an
    average partition's share are split (``spread_join``).  NULL parts of a key are equal
    to each other, as the key is one struct.
    """
    keyed = df.withColumn("__key", F.struct(*keys))
    totals = grouped_total(keyed, ["__key"], value, name)
    return spread_join(keyed, totals, "__key", "inner", hot_keys(keyed, "__key"), df.columns).select(*df.columns, name)


def total_over_fee_account(df: DataFrame, name: str = "fee_account_total") -> DataFrame:
    """Each row with the total of its fee account."""
    return total_over_keys(df, ["fee_account"], name=name)


def total_over_account_pair(df: DataFrame, name: str = "pair_total") -> DataFrame:
    """Each row with the total of its (fee account, interest account) pair."""
    return total_over_keys(df, ["fee_account", "interest_account"], name=name)


def _sort(df: DataFrame, key: str, ties) -> DataFrame:
    """Sort by ``key`` (NULL last); the ``ties`` columns only break ties.

    A global sort range-partitions on its columns, and equal keys cannot be
    split over partitions: many payments share a midnight timestamp, and a
    single-payer trail has one payer account.  Tie columns let the range
    partitioner spread equal keys; the order by ``key`` stays as required.
    """
    cols = [F.asc_nulls_last(key)] + [F.asc_nulls_last(c) for c in ties if c in df.columns and c != key]
    return df.orderBy(*cols)


def sort_by_date(df: DataFrame, ties=("payment_id", "document_id", "target_id", "person", "account_name", "amount")) -> DataFrame:
    return _sort(df, "paid_at", ties)


def sort_by_ledger_account(df: DataFrame, ties=("total",)) -> DataFrame:
    return _sort(df, "ledger_account", ties)


def sort_by_payer_account(df: DataFrame, ties=("paid_at", "document_id", "target_id", "amount")) -> DataFrame:
    return _sort(df, "payer_account", ties)


def sort_by_fee_account(df: DataFrame, ties=("total",)) -> DataFrame:
    return _sort(df, "fee_account", ties)
