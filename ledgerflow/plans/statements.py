"""Statements of whole accounts: payers' cards, sponsors' students, amended payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, LedgerRules, Policy
from ledgerflow.functions.expressions import has_prefix, resolve_account
from ledgerflow.operators import joins as J
from ledgerflow.operators.folding import fold_allocations, spend_rows_of
from ledgerflow.operators.running import with_running
from ledgerflow.sources.schemas import MONEY_SUM
from ledgerflow.sources.tables import Ledger


def account_cards(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Charges and money of each payer account in date order, with the running balance.

    A charge lowers the balance by its amount on its due date.  Money raises it by what the
    transaction received, less what was reposted from it, on its day of payment.  Rows
    without a date come last.  A negative balance is owed.
    """
    text = F.col("entry_text")
    cancelled = F.coalesce(has_prefix(text, rules.cancel_prefix), F.lit(False))
    counts = ((F.col("credit") > 0) & ~cancelled) | ((F.col("credit") < 0) & (text == rules.repost_text))
    received = ledger.entries.where(counts).groupBy("txn_id").agg(F.sum("credit").alias("received"))
    terms = ledger.charges.select("txn_id", F.lit(True).alias("charged"), F.col("amount").alias("charge"), "due_on")

    code = F.col("txn_code")
    is_money = F.col("charged").isNull() & (has_prefix(code, rules.payment_prefix) | has_prefix(code, rules.transfer_prefix))
    rows = ledger.transactions.where("account_symbol is not null").join(terms, "txn_id", "left")
    rows = rows.where(F.col("charge").isNotNull() | is_money).join(received, "txn_id", "left")
    charged = F.col("charged").isNotNull()
    rows = rows.select(
        "account_symbol",
        "txn_id",
        F.when(charged, F.col("due_on")).otherwise(F.col("paid_at").cast("date")).alias("day"),
        F.when(charged, -F.col("charge")).otherwise(F.coalesce("received", F.lit(0))).cast(MONEY_SUM).alias("change"),
    ).withColumn("undated", F.col("day").isNull())
    card = with_running(rows, ["account_symbol"], ["undated", "day", "txn_id"], sums={"balance": "change"})
    return card.select("account_symbol", "txn_id", "day", "change", F.col("balance").cast(MONEY_SUM).alias("balance"))


def sponsored_students(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """What each sponsor's bank payments settled per student.

    A sponsor is a payer account with a known owner whose payments settled a charge of
    somebody else.  The owner's own charges are left out; what no student is known for
    makes one row without a student.
    """
    payments = J.payment_rows(ledger.transactions, None, rules)
    spends = spend_rows_of(payments, ledger, rules, sponsor_account=F.col("payer_account"))
    folded = fold_allocations(spends, ledger, Policy.FINAL, rules, target_columns={"charge_id": "txn_id"})
    settled = folded.groupBy("sponsor_account", "charge_id").agg(F.sum("total").alias("settled"))
    students = ledger.charges.select(F.col("txn_id").alias("charge_id"), "person_id")
    names = ledger.persons.select("person_id", "last_name", "first_name")
    owners = ledger.accounts.join(names, "person_id", "left_semi").select(
        F.col("account_symbol").alias("sponsor_account"), F.col("person_id").alias("owner")
    )
    per_student = settled.join(students, "charge_id", "left").groupBy("sponsor_account", "person_id").agg(
        F.count("*").alias("charges"), F.sum("settled").cast(MONEY_SUM).alias("settled")
    )
    others = per_student.join(owners, "sponsor_account").where("person_id is null or person_id <> owner")
    sponsors = others.where("person_id is not null").select("sponsor_account").distinct()
    return others.join(sponsors, "sponsor_account", "left_semi").join(names, "person_id", "left").select(
        "sponsor_account", "person_id", "last_name", "first_name", "charges", "settled"
    )


def allocation_changes(before: Ledger, now: Ledger, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Payments that count differently in two states of the ledger, per ledger account.

    Both amounts are sums of final allocations, 0 where a state has none.  Interest booked
    later can move a payment to another account, which gives a row for each of the two.
    """

    def amounts(ledger: Ledger, this: str, other: str) -> DataFrame:
        payments = J.payment_rows(ledger.transactions, None, rules)
        folded = fold_allocations(spend_rows_of(payments, ledger, rules, payment_id=F.col("payment_id")), ledger, Policy.FINAL, rules)
        account = resolve_account("fee_account", "interest_account").alias("ledger_account")
        return folded.select("payment_id", account, F.col("total").alias(this), F.lit(0).cast(MONEY_SUM).alias(other))

    both = amounts(before, "amount_before", "amount_now").unionByName(amounts(now, "amount_now", "amount_before"))
    sums = both.groupBy("payment_id", "ledger_account").agg(
        *[F.sum(c).cast(MONEY_SUM).alias(c) for c in ("amount_before", "amount_now")]
    )
    # The later state's time of payment counts, also where it is NULL.
    times = before.transactions.select("txn_id", "paid_at", F.lit(0).alias("state")).unionByName(
        now.transactions.select("txn_id", "paid_at", F.lit(1).alias("state"))
    )
    times = times.groupBy(F.col("txn_id").alias("payment_id")).agg(F.max_by(F.struct("paid_at"), "state").alias("latest"))
    return sums.where("amount_before <> amount_now").join(times, "payment_id").select(
        "payment_id", F.col("latest.paid_at").alias("paid_at"), "ledger_account", "amount_before", "amount_now"
    )
