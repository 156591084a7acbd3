"""The allocation trace: from each bank payment to the ledger accounts it settled.

One row per match of payment x spend x counterpart x interest entry:

1. bank transfers of the period (filter pushed to the scan);
2. their spend entries: negative, or a cancellation of any sign;
3. the counterpart entries of each spend's document under the policy;
4. the transaction the counterpart belongs to (the target);
5. the target's interest entries (left join; FINAL and WITH_REPOSTS only);
6. the fee account of the target's proposal (left, or inner under FEES_ONLY).

Cancellations are negative counterparts, so a settlement, its cancellation and
a new settlement add up to one payment.  Repeated entries multiply rows: the
relation is a bag, as the ledger is.

Stages at scale: (1) is a pruned scan; (2)-(3) join on payment_id then on
document_id, each a shuffle of the filtered entries unless adaptive execution
sees a side small enough to broadcast (runtime Bloom filters trim the large
scans); (4) and (5) share one shuffle on target_id; (6) joins on proposal_id.
Keys are transaction and document ids, so the sponsor account that makes a
tenth of all payments spreads over many keys and does not skew these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, LedgerRules, Period, Policy
from ledgerflow.functions.expressions import normalize_title, resolve_account
from ledgerflow.operators import joins as J
from ledgerflow.sources.tables import Ledger

ALLOCATION_COLUMNS = [
    "payment_id",
    "paid_at",
    "payer_account",
    "description",
    "spend_text",
    "spend_amount",
    "spend_account",
    "document_id",
    "amount",
    "counterpart_text",
    "target_id",
    "proposal_id",
    "fee_account",
    "interest_account",
    "ledger_account",
]


def allocations(
    ledger: Ledger,
    period: Period | None,
    policy: Policy = Policy.FINAL,
    rules: LedgerRules = DEFAULT_RULES,
    payments: DataFrame | None = None,
    interest_source: DataFrame | None = None,
) -> DataFrame:
    """Trace the period's bank payments to ledger accounts (the allocation relation).

    ``payments`` may replace the period's bank transfers with another set of
    payment rows (``payment_id, paid_at, payer_account, description``), for
    example one payer's; ``period`` is then ignored.  ``period=None`` means all
    bank transfers.  ``interest_source`` may supply the entries searched for
    interest entries when they are stored apart from the others.
    """
    policy = Policy(policy)
    pay = payments if payments is not None else J.payment_rows(ledger.transactions, period, rules)
    df = J.join_spends(pay, ledger.entries, rules)
    df = J.join_counterparts(df, ledger.entries, policy, rules)
    df = J.join_target(df, ledger.transactions)
    if policy.joins_interest:
        df = J.join_interest(df, ledger.entries if interest_source is None else interest_source, rules)
    else:
        df = df.withColumn("interest_account", F.lit(None).cast("string"))
    if policy.requires_fee:
        df = J.join_fee_required(df, ledger.fee_proposals)
    else:
        df = J.join_fee_optional(df, ledger.fee_proposals)
    df = df.withColumn("ledger_account", resolve_account("fee_account", "interest_account"))
    return df.select(*ALLOCATION_COLUMNS)


def final_rows(with_reposts: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The FINAL rows within WITH_REPOSTS rows.

    The two counterpart tests differ only in positive repostings, so FINAL is
    WITH_REPOSTS without the rows whose counterpart is a reposting.  Jobs that
    need both policies trace once and split.
    """
    return with_reposts.filter(F.col("counterpart_text") != F.lit(rules.repost_text))


def is_final_row(rules: LedgerRules = DEFAULT_RULES):
    """Marks the FINAL rows among WITH_REPOSTS rows (see ``final_rows``)."""
    return F.col("counterpart_text") != F.lit(rules.repost_text)


def net_cancellations(allocation_rows: DataFrame) -> DataFrame:
    """Settlements and cancellations per (payment, charge), netted.

    Cancellations are negative rows, so ``net`` counts a cancelled and
    resettled charge once.  A single hash aggregate with map-side partial sums.
    """
    amount = F.col("amount")
    zero = F.lit(0).cast("decimal(28,2)")
    return allocation_rows.groupBy("payment_id", "target_id").agg(
        F.coalesce(F.sum(F.when(amount > 0, amount)), zero).alias("settled"),
        F.coalesce(F.sum(F.when(amount < 0, amount)), zero).alias("cancelled"),
        F.coalesce(F.sum(amount), zero).alias("net"),
        F.count(F.lit(1)).alias("rows"),
    )


def attribute_interest(df: DataFrame, entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Give payments of interest their interest account and a common title.

    ``df`` carries ``target_id``, ``spend_text`` and ``fee_account``.
    """
    out = J.join_interest(df, entries, rules)
    return out.withColumns(
        {
            "title": normalize_title("spend_text", rules),
            "ledger_account": resolve_account("fee_account", "interest_account"),
        }
    )


def apply_repost_policy(df: DataFrame, mode: str, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """What to do with reposted payments among allocation rows.

    ``exclude`` drops rows whose counterpart is a reposting, ``include`` keeps
    them, ``flag`` keeps them and shows the reposting flag in place of the
    ledger account when the spend is a reposting.  None follows the money.
    """
    if mode == "include":
        return df
    if mode == "exclude":
        return final_rows(df, rules)
    if mode == "flag":
        return df.withColumn(
            "ledger_account",
            F.when(F.col("spend_text") == F.lit(rules.repost_text), F.lit(rules.repost_flag)).otherwise(
                F.col("ledger_account")
            ),
        )
    raise ValueError(f"unknown repost mode {mode!r}")
