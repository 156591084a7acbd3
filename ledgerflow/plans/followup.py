"""Jobs for what is still open: unpaid charges, unused money, unknown payers, late bookings.

They look at the ledger from the other side than the reports do: not where the payments
of a period went, but which charges, payments and periods somebody has to act on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, LedgerRules, Period, Policy
from ledgerflow.functions.expressions import period_literal, person_label, resolve_account
from ledgerflow.operators import joins as J
from ledgerflow.operators import predicates as P
from ledgerflow.operators.chains import reached_transactions, repost_sides
from ledgerflow.operators.folding import fold_allocations, spend_rows_of
from ledgerflow.operators.running import overlaps, with_running
from ledgerflow.operators.skew import hot_keys, spread_join
from ledgerflow.sources.schemas import MONEY_SUM
from ledgerflow.sources.tables import Ledger


def open_charges(ledger: Ledger, as_of: str, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Charges that are not fully settled, with what is owed and for how long.

    A charge is settled by the final counterpart entries it carries, whichever payments
    they come from.  ``as_of`` (a date) only sets the days overdue, as entries carry no
    date; they are 0 before the due date and NULL without one.  Charges without an amount
    or without a transaction are left out.
    """
    settled = P.counterparts_final(ledger.entries, rules).groupBy("txn_id").agg(F.sum("credit").alias("settled"))
    df = ledger.charges.join(ledger.transactions.select("txn_id", "account_symbol"), "txn_id").join(settled, "txn_id", "left")
    df = df.withColumn("settled", F.coalesce("settled", F.lit(0)).cast(MONEY_SUM))
    df = df.withColumn("owed", (F.col("amount") - F.col("settled")).cast(MONEY_SUM)).where("owed > 0")
    days = F.datediff(F.lit(as_of).cast("date"), "due_on").cast("bigint")
    return df.select(
        "txn_id", "account_symbol", "person_id", "due_on", "amount", "settled", "owed",
        F.when(days > 0, days).when(days.isNotNull(), F.lit(0)).cast("bigint").alias("days_overdue"),
    )


def free_money(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Bank payments that were not used up, with what is left of them."""
    payments = J.payment_rows(ledger.transactions, None, rules).select("payment_id", "paid_at", "payer_account")
    left = ledger.entries.groupBy(F.col("txn_id").alias("payment_id")).agg(F.sum("credit").cast(MONEY_SUM).alias("amount"))
    return payments.join(left.where("amount > 0"), "payment_id")


def settlement_proposals(ledger: Ledger, as_of: str, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Which open charges the unused bank payments should settle, oldest first.

    Within each account, payments are used up by date of payment and charges paid by due
    date (unknown dates last, then by id).  Laid end to end, both make lines of money; a
    payment settles a charge where their stretches overlap.  The lines are split over
    tasks, so an account that owns much of the ledger is no bottleneck.
    """
    account = F.col("account").isNotNull()
    payments = free_money(ledger, rules).select(
        F.col("payer_account").alias("account"), F.lit("payment").alias("side"), F.col("payment_id").alias("id"), F.col("paid_at").alias("at"), "amount"
    )
    debts = open_charges(ledger, as_of, rules).select(
        F.col("account_symbol").alias("account"), F.lit("charge").alias("side"), F.col("txn_id").alias("id"),
        F.col("due_on").cast("timestamp_ntz").alias("at"), F.col("owed").alias("amount"),
    )
    both = payments.unionByName(debts).where(account).withColumn("undated", F.col("at").isNull())
    line = with_running(both, ["account", "side"], ["undated", "at", "id"], sums={"end": "amount"})
    line = line.withColumn("start", F.col("end") - F.col("amount"))
    sides = [line.where(F.col("side") == side).select("account", "start", "end", "id") for side in ("payment", "charge")]
    return overlaps(*sides, ["account"]).select(
        F.col("left.id").alias("payment_id"),
        F.col("right.id").alias("charge_id"),
        F.col("account").alias("account_symbol"),
        (F.col("end") - F.col("start")).cast(MONEY_SUM).alias("amount"),
    )


def bank_money_destinations(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Where a period's bank money ended up once repostings are followed.

    Every transaction that the money reached counts once, whatever the number of ways to
    it.  Rows with place ``ledger`` hold what those transactions paid into each ledger
    account, rows with place ``payer`` what they still hold per payer account.
    """
    leaving, entering = repost_sides(ledger.entries, rules)
    entering = entering.join(ledger.transactions.select(F.col("txn_id").alias("dst")), "dst", "left_semi")
    starts = J.payment_rows(ledger.transactions, period, rules).select(F.col("payment_id").alias("txn_id"))
    traced = reached_transactions(starts, leaving, entering)

    spends = spend_rows_of(traced.withColumnRenamed("txn_id", "payment_id"), ledger, rules)
    folded = fold_allocations(spends, ledger, Policy.FINAL, rules)
    paid = folded.groupBy(resolve_account("fee_account", "interest_account").alias("account")).agg(F.sum("total").cast(MONEY_SUM).alias("total"))

    held = ledger.entries.select("txn_id", "credit").join(traced, "txn_id", "left_semi").groupBy("txn_id").agg(F.sum("credit").alias("held"))
    owners = ledger.transactions.select("txn_id", F.col("account_symbol").alias("account"))
    held = held.join(owners, "txn_id").groupBy("account").agg(F.sum("held").cast(MONEY_SUM).alias("total")).where("total <> 0")
    return paid.select(F.lit("ledger").alias("place"), "account", "total").unionByName(held.select(F.lit("payer").alias("place"), "account", "total"))


def unnamed_payers(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Bank payments whose account nobody is known to own, with the students whose number
    stands in the transfer title.

    The detail report leaves these payments out.  A title's words are its unbroken runs of
    letters and digits; one that equals a main student number exactly names a candidate.
    Each payment gives a row per candidate and number, or one without a candidate.
    """
    persons = ledger.persons.select("person_id", "last_name", "first_name")
    owned = ledger.accounts.join(persons.select("person_id"), "person_id", "left_semi").select(
        F.col("account_symbol").alias("payer_account"), F.lit(True).alias("owned")
    )
    payments = J.payment_rows(ledger.transactions, None, rules)
    payments = spread_join(payments, owned, "payer_account", "left", J.hot_payers(payments), ["payment_id"]).where("owned is null")
    payments = payments.select("payment_id", "paid_at", "payer_account", "description")

    numbers = J.main_student_rows(ledger.students, rules).where("index_no is not null").distinct().join(persons, "person_id")
    words = payments.select("payment_id", F.explode(F.array_distinct(F.split("description", r"[^\p{L}\p{Nd}]+"))).alias("index_no"))
    words = words.where("index_no <> ''")
    # Words such as "fee" stand in most titles; their rows are spread over the tasks.
    found = spread_join(words, numbers, "index_no", "inner", hot_keys(words, "index_no"), ["payment_id"])
    found = found.select(
        "payment_id", "person_id", "index_no", person_label("last_name", "first_name", "index_no").alias("person")
    )
    return payments.join(found, "payment_id", "left").select(*payments.columns, "person_id", "index_no", "person")


def late_payments(ledger: Ledger, period: Period, closed_at: str, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Bank payments of a period that were booked after it was closed, with their amounts
    per ledger account.

    A payment without a time of booking is not late.  One that settled nothing gives a row
    without an account and with amount 0.  With these amounts, the sums of the period's
    other payments are those of the whole period.
    """
    booked = ledger.bookings.where(F.col("booked_at") > period_literal(closed_at)).select(F.col("txn_id").alias("payment_id"), "booked_at")
    late = J.payment_rows(ledger.transactions, period, rules).join(booked, "payment_id")
    folded = fold_allocations(spend_rows_of(late, ledger, rules, payment_id=F.col("payment_id")), ledger, Policy.FINAL, rules)
    amounts = folded.groupBy("payment_id", resolve_account("fee_account", "interest_account").alias("ledger_account")).agg(F.sum("total").alias("amount"))
    return late.join(amounts, "payment_id", "left").select(
        "payment_id", "paid_at", "payer_account", "booked_at", "ledger_account", F.coalesce("amount", F.lit(0)).cast(MONEY_SUM).alias("amount")
    )
