"""The joins of the payment trace, each on one key.

Every table is first projected to the columns of its role and renamed, so a
column's role is visible in its name (the spend's text, the counterpart's
amount) and the same table can take part several times.  Conditions that test
only the right side are applied as filters before the join, where Catalyst
pushes them to the scan.  No join is forced to broadcast: tables that grow with
the number of payers or documents are left to the planner and to adaptive
execution, which broadcasts a side only once its measured size is small.  Only
``with_keys`` broadcasts by itself: a single column whose rows it has counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, LedgerRules, Period, Policy
from ledgerflow.operators import predicates as P
from ledgerflow.operators.skew import hot_keys, spread_join


# Role projections -------------------------------------------------------------


def payment_rows(transactions: DataFrame, period: Period | None, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Bank transfers of the period as payments (all of them without a period)."""
    df = P.bank_payments(transactions, rules)
    if period is not None:
        df = P.in_period(df, period)
    return df.select(
        F.col("txn_id").alias("payment_id"),
        "paid_at",
        F.col("account_symbol").alias("payer_account"),
        "description",
    )


def spend_rows(entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    return P.spend_entries(entries, rules).select(
        F.col("txn_id").alias("payment_id"),
        "document_id",
        F.col("entry_text").alias("spend_text"),
        F.col("credit").alias("spend_amount"),
        F.col("account_symbol").alias("spend_account"),
    )


def counterpart_rows(entries: DataFrame, policy: Policy, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    return P.counterpart_filter(entries, policy, rules).select(
        "document_id",
        F.col("txn_id").alias("target_id"),
        F.col("credit").alias("amount"),
        F.col("entry_text").alias("counterpart_text"),
    )


def target_rows(transactions: DataFrame, with_code: bool = False) -> DataFrame:
    cols = [F.col("txn_id").alias("target_id")]
    if with_code:
        cols.append(F.col("txn_code").alias("target_code"))
    cols.append("proposal_id")
    return transactions.select(*cols)


def fee_rows(fee_proposals: DataFrame) -> DataFrame:
    return fee_proposals.select("proposal_id", F.col("account_symbol").alias("fee_account"))


def interest_rows(entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    return P.interest_entries(entries, rules).select(
        F.col("txn_id").alias("target_id"), F.col("account_symbol").alias("interest_account")
    )


def main_student_rows(students: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    return P.students_of_type(students, rules).select("person_id", "index_no")


# Joins ------------------------------------------------------------------------

KEYS_SENT = 4_000_000


def with_keys(df: DataFrame, keys: DataFrame, most: int = KEYS_SENT) -> DataFrame:
    """Left semi: the rows of ``df`` whose key is among ``keys``, a single id column.

    Up to ``most`` keys are sent to every task (some 60 bytes each), so ``df`` is filtered
    where it is read and only the rows that stay can be shuffled.  More keys meet it in a
    shuffled join.  The keys are counted here; keep them if they are costly.
    """
    few = keys.count() <= most
    return df.join(F.broadcast(keys) if few else keys, keys.columns[0], "left_semi").select(df.columns)


def join_account(df: DataFrame, accounts: DataFrame, hot=()) -> DataFrame:
    """Inner, N:1: the payer's ledger account; payments from unknown accounts drop.

    ``hot`` lists payer accounts to spread over several tasks (see ``hot_payers``).
    """
    return spread_join(df, _payer_accounts(accounts), "payer_account", "inner", hot, spread_by=_row_ids(df))


def join_person(df: DataFrame, persons: DataFrame) -> DataFrame:
    """Inner, N:1: the account's owner; accounts without a known person drop."""
    return df.join(persons.select("person_id", "last_name", "first_name"), "person_id", "inner")


def join_student(df: DataFrame, students: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Left: the person's main student numbers; one row per number, or one NULL row."""
    return df.join(main_student_rows(students, rules), "person_id", "left")


def payer_rows(
    accounts: DataFrame, persons: DataFrame, students: DataFrame, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """The payer side of the detail reports, one row per payer account and main
    student number of its owner: account, then person (inner), then numbers (left).

    Joining the payer tables to each other first lets a report's rows meet
    them in one join on the payer account instead of one join per table; the
    result is the same, as the person and number joins use only account and
    person columns.
    """
    return join_student(join_person(_payer_accounts(accounts), persons), students, rules)


def hot_payers(payments: DataFrame) -> list[tuple[object, int]]:
    """Payer accounts that make more than an average partition's share of ``payments``."""
    return hot_keys(payments, "payer_account")


def join_payer(df: DataFrame, payers: DataFrame, hot=()) -> DataFrame:
    """Inner: each row with its payer (``payer_rows``), hot payer accounts spread."""
    return spread_join(df, payers, "payer_account", "inner", hot, spread_by=_row_ids(df))


def _payer_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("account_symbol").alias("payer_account"), "account_name", "person_id")


def _row_ids(df: DataFrame) -> list[str] | None:
    """Id columns that tell a payer's rows apart, to pick each row's part by."""
    ids = [c for c in ("payment_id", "document_id", "target_id", "interest_account") if c in df.columns]
    return ids or None


def join_spends(payments: DataFrame, entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Inner, 1:N: each payment with its spend entries."""
    return payments.join(spend_rows(entries, rules), "payment_id", "inner")


def join_counterparts(
    df: DataFrame, entries: DataFrame, policy: Policy, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Entries of the spend's document that pass the policy's counterpart test.

    The spend itself is an entry of its document and may be its own
    counterpart (a positive cancellation of a transaction is one).
    """
    return df.join(counterpart_rows(entries, policy, rules), "document_id", "inner")


def join_document_entries(df: DataFrame, entries: DataFrame) -> DataFrame:
    """Every entry of the spend's document, itself included, with no filter."""
    other = entries.select(
        "document_id",
        F.col("txn_id").alias("other_txn_id"),
        F.col("credit").alias("other_credit"),
        F.col("entry_text").alias("other_text"),
    )
    return df.join(other, "document_id", "inner")


def join_target(df: DataFrame, transactions: DataFrame, with_code: bool = False) -> DataFrame:
    """Inner, N:1: the transaction that was paid off; no code or date filter."""
    return df.join(target_rows(transactions, with_code), "target_id", "inner")


def join_fee_optional(df: DataFrame, fee_proposals: DataFrame) -> DataFrame:
    """Left: the fee account of the target's proposal; targets without one stay.

    Interest and other charges name no proposal, and NULL keys all hash to one
    partition of a shuffled join.  Those rows join on their target id instead,
    with a flag that no proposal row carries, so they spread over the
    partitions and find no match.
    """
    named = F.col("proposal_id").isNotNull()
    left = df.withColumns(
        {"__fee_key": F.coalesce(F.col("proposal_id"), F.col("target_id")), "__named": named}
    )
    right = fee_rows(fee_proposals).select(
        F.col("proposal_id").alias("__fee_key"), F.lit(True).alias("__named"), "fee_account"
    )
    return left.join(right, ["__fee_key", "__named"], "left").drop("__fee_key", "__named")


def join_fee_required(df: DataFrame, fee_proposals: DataFrame) -> DataFrame:
    """Inner: keeps targets whose proposal exists (its account may be NULL)."""
    return df.join(fee_rows(fee_proposals), "proposal_id", "inner")


def join_interest(df: DataFrame, entries: DataFrame, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Left: the target's interest entries.  Several entries multiply the row."""
    return df.join(interest_rows(entries, rules), "target_id", "left")
