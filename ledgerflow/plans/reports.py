"""The finance office's reports, on the allocation relation.

| report                | policy        | payer joins                 | output                          |
| --------------------- | ------------- | --------------------------- | ------------------------------- |
| payment_detail        | FINAL         | account, person, C number   | paid_at, person, title, amount, ledger_account |
| account_summary       | FINAL         | none                        | total, ledger_account           |
| account_trace         | TRACE         | account                     | both sides of each document     |
| fee_detail_distinct   | FEES_ONLY     | account                     | distinct fee rows               |
| detail_with_reposts   | WITH_REPOSTS  | account, person, C number   | wide detail                     |
| detail_extended       | FINAL         | account, person, C number   | wide detail                     |
| fee_summary           | FEES_ONLY     | account (existence)         | total per fee account           |
| summary_with_reposts  | WITH_REPOSTS  | none                        | total, ledger_account           |

Detail and summary need not agree: the detail drops payers without a known
account or person and repeats a row per main student number; the summary
counts every payment once per allocation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, SPONSOR_ACCOUNT, LedgerRules, Period, Policy
from ledgerflow.functions.expressions import flag_repost, normalize_title, person_label
from ledgerflow.operators import joins as J
from ledgerflow.operators import predicates as P
from ledgerflow.operators import totals as T
from ledgerflow.operators.allocation import allocations
from ledgerflow.operators.folding import fold_allocations, spend_rows_of
from ledgerflow.operators.skew import shuffle_parts, spread_join
from ledgerflow.sources.schemas import MONEY_SUM
from ledgerflow.sources.tables import Ledger


def with_payer(df: DataFrame, ledger: Ledger, payments: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Name the payer: account (inner), person (inner), main student numbers (left).

    The payer tables are joined to each other first (``payer_rows``), so the
    report's rows take part in one shuffle on the payer account.  Payer accounts
    that make more than an average partition's share of ``payments`` (the
    payments the rows come from) are spread over several tasks.
    """
    payers = J.payer_rows(ledger.accounts, ledger.persons, ledger.students, rules)
    df = J.join_payer(df, payers, J.hot_payers(payments))
    return df.withColumn("person", person_label("last_name", "first_name", "index_no"))


def payment_detail(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Each final allocation with date, person, title, amount and ledger account."""
    payments = J.payment_rows(ledger.transactions, period, rules)
    df = with_payer(allocations(ledger, period, Policy.FINAL, rules, payments=payments), ledger, payments, rules)
    df = df.select(
        "paid_at",
        "person",
        normalize_title("spend_text", rules).alias("title"),
        "amount",
        "ledger_account",
        "payment_id",
        "document_id",
        "target_id",
    )
    return T.sort_by_date(df).select("paid_at", "person", "title", "amount", "ledger_account")


def account_summary(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Net amount of the period's bank payments per ledger account.

    Summed per (fee account, interest account) pair, then identical
    (total, ledger_account) rows merged; sorted by account, NULL last.  The
    sums are folded per document and charge (``fold_allocations``), so no
    spend x counterpart rows are built.
    """
    return _pair_report(ledger, period, Policy.FINAL, rules)


def summary_with_reposts(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """As ``account_summary``, counting reposted payments."""
    return _pair_report(ledger, period, Policy.WITH_REPOSTS, rules)


def _pair_report(ledger: Ledger, period: Period, policy: Policy, rules: LedgerRules) -> DataFrame:
    spends = spend_rows_of(J.payment_rows(ledger.transactions, period, rules), ledger, rules)
    return T.sort_by_ledger_account(T.merged_pair_totals(fold_allocations(spends, ledger, policy, rules)))


def account_trace(
    ledger: Ledger, period: Period, account: str = SPONSOR_ACCOUNT, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Audit trail of one payer account: both entries of each document, repostings flagged.

    The account filter reaches the transactions scan, so only that payer's
    bank transfers enter the joins.
    """
    payments = P.for_account(J.payment_rows(ledger.transactions, period, rules), account)
    df = allocations(ledger, None, Policy.TRACE, rules, payments=payments)
    # Every row has the one payer account: spread it over all shuffle partitions.
    df = J.join_account(df, ledger.accounts, [(account, shuffle_parts(ledger.transactions.sparkSession))])
    df = df.select(
        "paid_at",
        "payer_account",
        "account_name",
        "description",
        "spend_text",
        "document_id",
        "spend_amount",
        F.col("document_id").alias("counterpart_document_id"),
        "amount",
        "target_id",
        "proposal_id",
        flag_repost("spend_text", "fee_account", rules).alias("ledger_account"),
    )
    return T.sort_by_payer_account(df)


def fee_detail_distinct(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Fee allocations of known payers, identical rows merged, by date."""
    payments = J.payment_rows(ledger.transactions, period, rules)
    df = allocations(ledger, period, Policy.FEES_ONLY, rules, payments=payments)
    df = J.join_account(df, ledger.accounts, J.hot_payers(payments))
    cols = ["paid_at", "account_name", "spend_text", "amount", "fee_account"]
    return T.sort_by_date(T.group_dedup(df, cols), ties=cols[1:])


def _wide_detail(ledger: Ledger, period: Period, policy: Policy, rules: LedgerRules) -> DataFrame:
    payments = J.payment_rows(ledger.transactions, period, rules)
    df = with_payer(allocations(ledger, period, policy, rules, payments=payments), ledger, payments, rules)
    df = df.select(
        "paid_at",
        "account_name",
        "person",
        "payment_id",
        normalize_title("spend_text", rules).alias("title"),
        "amount",
        "spend_account",
        "target_id",
        "ledger_account",
    )
    return T.sort_by_date(df)


def detail_with_reposts(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Wide detail over WITH_REPOSTS allocations, with payment and target ids."""
    return _wide_detail(ledger, period, Policy.WITH_REPOSTS, rules)


def detail_extended(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The rows of ``payment_detail`` with the wide columns."""
    return _wide_detail(ledger, period, Policy.FINAL, rules)


def fee_summary(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Net amount per fee account, fees only, payers with a known account.

    The account test only asks whether the payer exists.  It is an inner join
    with the distinct account symbols, which keeps the same payments as a semi
    join and lets a hot payer account spread over several tasks.
    """
    acc = ledger.accounts.select(F.col("account_symbol").alias("payer_account")).distinct()
    pay = J.payment_rows(ledger.transactions, period, rules)
    pay = spread_join(pay, acc, "payer_account", "inner", J.hot_payers(pay), spread_by=["payment_id"])
    folded = fold_allocations(spend_rows_of(pay, ledger, rules), ledger, Policy.FEES_ONLY, rules)
    totals = folded.groupBy("fee_account").agg(F.sum("total").cast(MONEY_SUM).alias("total"))
    return T.sort_by_fee_account(totals)
