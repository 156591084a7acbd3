"""Totals of the allocation relation without building its rows.

A summary only needs, per group, the number of allocation rows and the sum of
their amounts.  An allocation row is a spend x counterpart pair of one document
(times the target's interest entries), and its amount is the counterpart's.  So

    rows(group)  = sum over documents of  spends(doc) x counterparts(doc, target)
    total(group) = sum over documents of  spends(doc) x amount(doc, target)

where the spends are counted per document before they meet the counterpart
entries.  The join pairs each counterpart entry with one row per document (per
grouping key): no spend x counterpart pairs are formed, so a document holding
a huge share of the entries costs linear work.  The weighted amounts are then
summed per target with map-side partial sums, and the target, interest and fee
joins run on one row per target instead of one per pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, LedgerRules, Policy
from ledgerflow.operators import joins as J
from ledgerflow.sources.schemas import MONEY_SUM
from ledgerflow.sources.tables import Ledger


def fold_allocations(
    spends: DataFrame,
    ledger: Ledger,
    policy: Policy,
    rules: LedgerRules = DEFAULT_RULES,
    counterpart_keys: dict[str, Column] | None = None,
    target_columns: dict[str, str] | None = None,
) -> DataFrame:
    """``rows`` and ``total`` of the allocations per group, from spend rows.

    ``spends`` has one row per spend entry of the traced payments: its
    ``document_id`` and any grouping keys taken from the payment or the spend
    (a month, a payment id, a title).  ``counterpart_keys`` adds grouping keys
    computed on the counterpart entry (columns ``amount``, ``counterpart_text``).
    ``target_columns`` maps more grouping keys to columns of the transaction
    that was paid (such as its ``account_symbol``).  The result has the keys, ``fee_account``, ``interest_account``, ``rows`` and
    ``total`` (``decimal(28,2)``).
    """
    policy = Policy(policy)
    keys = [c for c in spends.columns if c != "document_id"]
    ckeys = dict(counterpart_keys or {})
    per_doc = spends.groupBy("document_id", *keys).agg(F.count(F.lit(1)).alias("__spends"))

    cp = J.counterpart_rows(ledger.entries, policy, rules)
    if ckeys:
        cp = cp.withColumns(ckeys)
    weight = F.col("__spends").cast("decimal(20,0)")
    met = cp.join(per_doc, "document_id").groupBy(*keys, *ckeys, "target_id").agg(
        F.sum(F.col("amount") * weight).alias("__amount"),
        F.sum("__spends").alias("__rows"),
    )
    tcols = dict(target_columns or {})
    if tcols:
        targets = ledger.transactions.select(
            F.col("txn_id").alias("target_id"), "proposal_id", *[F.col(c).alias(n) for n, c in tcols.items()]
        )
        met = met.join(targets, "target_id", "inner")
    else:
        met = J.join_target(met, ledger.transactions)
    if policy.joins_interest:
        met = J.join_interest(met, ledger.entries, rules)
    else:
        met = met.withColumn("interest_account", F.lit(None).cast("string"))
    if policy.requires_fee:
        met = J.join_fee_required(met, ledger.fee_proposals)
    else:
        met = J.join_fee_optional(met, ledger.fee_proposals)
    return met.groupBy(*keys, *ckeys, *tcols, "fee_account", "interest_account").agg(
        F.sum("__rows").cast("bigint").alias("rows"),
        F.sum("__amount").cast(MONEY_SUM).alias("total"),
    )


def spend_rows_of(payments: DataFrame, ledger: Ledger, rules: LedgerRules = DEFAULT_RULES, **keys: Column) -> DataFrame:
    """One row per spend entry of ``payments``: ``document_id`` and the given keys.

    Keys may use the payment's columns (``payment_id``, ``paid_at``,
    ``payer_account``) and the spend's (``spend_text``, ``spend_amount``).
    """
    df = J.join_spends(payments, ledger.entries, rules)
    return df.select("document_id", *[expr.alias(name) for name, expr in keys.items()])
