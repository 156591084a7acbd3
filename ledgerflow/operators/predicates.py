"""Row filters on the ledger tables.

Every filter keeps SQL's three-valued logic: a NULL amount or text makes the
test unknown and the row drops.  No null-safe comparison is used, because the
reports count exactly the rows a plain SQL filter keeps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, LedgerRules, Period, Policy
from ledgerflow.functions.expressions import has_prefix, period_literal


def is_bank_payment(rules: LedgerRules = DEFAULT_RULES, code: str = "txn_code") -> Column:
    return F.col(code) == F.lit(rules.bank_code)


def bank_payments(transactions: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Transactions that are bank transfers."""
    return transactions.filter(is_bank_payment(rules))


def period_test(period: Period, column: str = "paid_at") -> Column:
    """``start <= column <= end`` against typed literals, so Parquet can skip row groups."""
    c = F.col(column)
    return (c >= period_literal(period.start)) & (c <= period_literal(period.end))


def in_period(df: DataFrame, period: Period, column: str = "paid_at") -> DataFrame:
    """Rows whose timestamp lies in the inclusive period; NULL never does."""
    return df.filter(period_test(period, column))


def for_account(df: DataFrame, account: str, column: str = "payer_account") -> DataFrame:
    """Rows of one payer account, compared exactly."""
    return df.filter(F.col(column) == F.lit(account))


def is_spend(rules: LedgerRules = DEFAULT_RULES, credit: str = "credit", text: str = "entry_text") -> Column:
    """An entry that spends money (negative) or cancels a spend (any sign)."""
    return (F.col(credit) < 0) | has_prefix(F.col(text), rules.cancel_prefix)


def spend_entries(entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Entries with a negative amount, or whose text starts with the cancellation prefix."""
    return entries.filter(is_spend(rules))


def is_final_counterpart(
    rules: LedgerRules = DEFAULT_RULES, credit: str = "credit", text: str = "entry_text"
) -> Column:
    c, t = F.col(credit), F.col(text)
    return ((c > 0) & (t != F.lit(rules.cancel_text)) & (t != F.lit(rules.repost_text))) | (
        (c < 0) & (t == F.lit(rules.cancel_text))
    )


def is_repost_counterpart(
    rules: LedgerRules = DEFAULT_RULES, credit: str = "credit", text: str = "entry_text"
) -> Column:
    c, t = F.col(credit), F.col(text)
    return ((c > 0) & (t != F.lit(rules.cancel_text))) | ((c < 0) & (t == F.lit(rules.cancel_text)))


def counterparts_final(entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Positive entries that are neither a cancellation nor a reposting, or negative
    cancellations of a settlement: the entries that supply the settled amount."""
    return entries.filter(is_final_counterpart(rules))


def counterparts_with_reposts(entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """As ``counterparts_final``, but positive repostings pass too."""
    return entries.filter(is_repost_counterpart(rules))


def counterparts_trace(entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Counterparts of the single-account trail.

    Written with a third branch that the first implies, so it is the filter
    of ``counterparts_with_reposts``.
    """
    return counterparts_with_reposts(entries, rules)


def counterpart_filter(entries: DataFrame, policy: Policy, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The counterpart entries a policy accepts (every entry under FEES_ONLY)."""
    if policy is Policy.FINAL:
        return counterparts_final(entries, rules)
    if policy in (Policy.WITH_REPOSTS, Policy.TRACE):
        return counterparts_with_reposts(entries, rules)
    return entries


def is_interest(rules: LedgerRules = DEFAULT_RULES, text: str = "entry_text") -> Column:
    return F.col(text) == F.lit(rules.interest_text)


def interest_entries(entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Entries whose text is exactly the interest text, of any sign."""
    return entries.filter(is_interest(rules))


def students_of_type(students: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Student numbers of the kind shown on reports, compared exactly."""
    return students.filter(F.col("index_type") == F.lit(rules.index_type))


def has_fee_account(c) -> Column:
    """Whether an outer-joined account column found a value."""
    return (F.col(c) if isinstance(c, str) else c).isNotNull()
