"""Control, reconciliation and audit jobs.

They compare the allocation trace with the money that came in, explain the
difference between the policies, and list the places where the ledger breaks
what the reports assume.  Jobs that need both FINAL and WITH_REPOSTS trace the
payments once under WITH_REPOSTS and split the rows (``is_final_row``), so the
journal entries are joined once, not twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, LedgerRules, Period, Policy
from ledgerflow.functions.expressions import has_prefix, normalize_title, resolve_account
from ledgerflow.operators import joins as J
from ledgerflow.operators import predicates as P
from ledgerflow.operators import totals as T
from ledgerflow.operators.allocation import allocations, is_final_row
from ledgerflow.operators.chains import follow_reposts
from ledgerflow.operators.folding import fold_allocations, spend_rows_of
from ledgerflow.operators.skew import hot_keys, spread_join
from ledgerflow.sources.schemas import MONEY_SUM
from ledgerflow.sources.tables import Ledger


def _zero() -> Column:
    return F.lit(0).cast(MONEY_SUM)


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), _zero()).cast(MONEY_SUM)


def is_receipt(rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Money received: a positive entry that is not a cancellation (NULL text counts)."""
    return (F.col("credit") > 0) & ~F.coalesce(has_prefix("entry_text", rules.cancel_prefix), F.lit(False))


# Over the allocation relation ---------------------------------------------------


def _payment_charge_totals(ledger: Ledger, pay: DataFrame, rules: LedgerRules) -> DataFrame:
    """Final allocations of ``pay`` folded per payment, charge and sign of the amount:
    ``payment_id, target_id, positive, fee_account, interest_account, rows, total``."""
    folded = fold_allocations(
        spend_rows_of(pay, ledger, rules, payment_id=F.col("payment_id")),
        ledger,
        Policy.FINAL,
        rules,
        counterpart_keys={"positive": F.col("amount") > 0},
        target_columns={"charge_id": "txn_id"},
    )
    return folded.withColumnRenamed("charge_id", "target_id")


def net_cancellations(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per (payment, charge): settled, cancelled, net and the number of rows.

    The allocation rows are folded per payment, charge and sign of the amount
    (``fold_allocations``), which gives the same sums as netting the rows
    (``operators.allocation.net_cancellations``) without building them.
    """
    folded = _payment_charge_totals(ledger, J.payment_rows(ledger.transactions, period, rules), rules)
    total = F.col("total")
    return folded.groupBy("payment_id", "target_id").agg(
        _sum0(F.when(F.col("positive"), total)).alias("settled"),
        _sum0(F.when(~F.col("positive"), total)).alias("cancelled"),
        _sum0(total).alias("net"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def interest_attribution(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Final allocations that paid interest, with the short title and interest account."""
    df = allocations(ledger, period, Policy.FINAL, rules)
    df = df.filter(has_prefix("spend_text", rules.interest_title) | F.col("interest_account").isNotNull())
    return df.select(
        "payment_id",
        "document_id",
        "target_id",
        "amount",
        normalize_title("spend_text", rules).alias("title"),
        "fee_account",
        "interest_account",
        "ledger_account",
    )


def unresolved_allocations(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Final allocations that reach no ledger account, for manual follow-up."""
    df = allocations(ledger, period, Policy.FINAL, rules).filter(F.col("ledger_account").isNull())
    return df.select("payment_id", "document_id", "target_id", "spend_text", "amount")


def title_summary(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Net amount of final allocations per payment title, interest titles merged."""
    pay = J.payment_rows(ledger.transactions, period, rules)
    spends = spend_rows_of(pay, ledger, rules, title=normalize_title("spend_text", rules))
    folded = fold_allocations(spends, ledger, Policy.FINAL, rules)
    return folded.groupBy("title").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("total").cast(MONEY_SUM).alias("total")
    )


def allocation_fee_account_totals(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Each fee allocation with the total of its fee account."""
    df = allocations(ledger, period, Policy.FEES_ONLY, rules).select(
        "payment_id", "document_id", "fee_account", "amount"
    )
    return T.total_over_fee_account(df)


def allocation_account_pair_totals(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Each final allocation with the total of its (fee, interest) account pair."""
    df = allocations(ledger, period, Policy.FINAL, rules).select(
        "payment_id", "document_id", "fee_account", "interest_account", "amount"
    )
    return T.total_over_account_pair(df)


def repost_policy_compare(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per ledger account: totals without and with reposted payments.

    FINAL rows are a subset of WITH_REPOSTS rows, so every account of either
    policy is a group of the WITH_REPOSTS rows.
    """
    folded = _fold_both_policies(ledger, J.payment_rows(ledger.transactions, period, rules), rules)
    out = folded.groupBy(resolve_account("fee_account", "interest_account").alias("ledger_account")).agg(
        _sum0(F.when(F.col("final"), F.col("total"))).alias("final_total"),
        _sum0(F.col("total")).alias("with_reposts_total"),
    )
    return out.withColumn("reposted", (F.col("with_reposts_total") - F.col("final_total")).cast(MONEY_SUM))


def _fold_both_policies(ledger: Ledger, payments: DataFrame, rules: LedgerRules, **keys) -> DataFrame:
    """Folded WITH_REPOSTS totals with a ``final`` flag: FINAL is the flagged part."""
    spends = spend_rows_of(payments, ledger, rules, **keys)
    return fold_allocations(spends, ledger, Policy.WITH_REPOSTS, rules, {"final": is_final_row(rules)})


def policy_control_totals(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Rows and total of the period's allocations under each policy, in one pass.

    Every entry of a spend's document is a FEES_ONLY counterpart; it is also a
    FINAL or WITH_REPOSTS counterpart when it passes their tests.  Entries meet
    the spends counted per document (no spend x counterpart rows), are summed
    per target and flag, and each target then counts once per interest entry
    (at least once) under FINAL and WITH_REPOSTS, and once under FEES_ONLY when
    its proposal exists.  Every policy gets a row, with 0 when it has none.
    """
    pay = J.payment_rows(ledger.transactions, period, rules)
    per_doc = spend_rows_of(pay, ledger, rules).groupBy("document_id").agg(F.count(F.lit(1)).alias("spends"))
    flags = {
        "final": F.coalesce(P.is_final_counterpart(rules, "amount", "counterpart_text"), F.lit(False)),
        "reposts": F.coalesce(P.is_repost_counterpart(rules, "amount", "counterpart_text"), F.lit(False)),
    }
    cp = J.counterpart_rows(ledger.entries, Policy.FEES_ONLY, rules).withColumns(flags)
    weight = F.col("spends").cast("decimal(20,0)")
    met = cp.join(per_doc, "document_id").groupBy("target_id", "final", "reposts").agg(
        F.sum(F.col("amount") * weight).alias("amount"), F.sum("spends").alias("rows")
    )
    met = J.join_target(met, ledger.transactions)
    interest_counts = (
        P.interest_entries(ledger.entries, rules)
        .groupBy(F.col("txn_id").alias("target_id"))
        .agg(F.count(F.lit(1)).alias("n_interest"))
    )
    met = met.join(interest_counts, "target_id", "left")
    proposals = ledger.fee_proposals.select("proposal_id", F.lit(True).alias("has_proposal"))
    named = F.col("proposal_id").isNotNull()
    met = met.withColumns({"__key": F.coalesce(F.col("proposal_id"), F.col("target_id")), "__named": named}).join(
        proposals.select(F.col("proposal_id").alias("__key"), F.lit(True).alias("__named"), "has_proposal"),
        ["__key", "__named"],
        "left",
    )
    times = F.greatest(F.coalesce(F.col("n_interest"), F.lit(0)), F.lit(1))
    fees = F.col("has_proposal").isNotNull()

    def rows(test, w):
        return F.coalesce(F.sum(F.when(test, F.col("rows") * w)), F.lit(0)).cast("bigint")

    def total(test, w):
        return _sum0(F.when(test, F.col("amount") * w.cast("decimal(20,0)")))

    agg = met.agg(
        rows(F.col("final"), times).alias("final_rows"),
        total(F.col("final"), times).alias("final_total"),
        rows(F.col("reposts"), times).alias("with_reposts_rows"),
        total(F.col("reposts"), times).alias("with_reposts_total"),
        rows(fees, F.lit(1)).alias("fees_only_rows"),
        total(fees, F.lit(1)).alias("fees_only_total"),
    )
    return agg.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(p.value).alias("policy"),
                        F.col(f"{p.value}_rows").alias("rows"),
                        F.col(f"{p.value}_total").alias("total"),
                    )
                    for p in (Policy.FINAL, Policy.WITH_REPOSTS, Policy.FEES_ONLY)
                ]
            )
        ).alias("t")
    ).select("t.policy", "t.rows", "t.total")


# Payments and money received ------------------------------------------------------


def _entry_sums(pay: DataFrame, entries: DataFrame, rules: LedgerRules) -> DataFrame:
    """Per payment: received (receipts) and unsettled (all its entries)."""
    mine = pay.select("payment_id").join(
        entries.select(F.col("txn_id").alias("payment_id"), "credit", "entry_text"), "payment_id"
    )
    return mine.groupBy("payment_id").agg(
        F.sum(F.when(is_receipt(rules), F.col("credit"))).alias("received"),
        F.sum("credit").alias("unsettled"),
    )


def reconciliation(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """``reconcile_payments`` with each payment's payer account."""
    pay = J.payment_rows(ledger.transactions, period, rules)
    sums = _entry_sums(pay, ledger.entries, rules)
    folded = _fold_both_policies(ledger, pay, rules, payment_id=F.col("payment_id"))
    alloc_sums = folded.groupBy("payment_id").agg(
        F.sum(F.when(F.col("final"), F.col("total"))).alias("allocated"),
        F.sum(F.when(~F.col("final"), F.col("total"))).alias("reposted"),
    )
    df = pay.select("payment_id", "payer_account").join(sums, "payment_id", "left").join(
        alloc_sums, "payment_id", "left"
    )
    cols = {c: F.coalesce(F.col(c), _zero()).cast(MONEY_SUM) for c in ("received", "allocated", "reposted", "unsettled")}
    df = df.withColumns(cols)
    df = df.withColumn(
        "difference",
        (F.col("received") - F.col("allocated") - F.col("reposted") - F.col("unsettled")).cast(MONEY_SUM),
    )
    return df.select("payment_id", "payer_account", "received", "allocated", "reposted", "unsettled", "difference")


def reconcile_payments(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per bank payment: received, allocated, reposted, unsettled and the difference.

    ``difference = received - allocated - reposted - unsettled``; it is zero
    when every receipt was either settled, reposted or is still open.
    """
    return reconciliation(ledger, period, rules).drop("payer_account")


def payer_statement(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per payer account: its payments of the period and their reconciliation sums.

    One account makes about a tenth of all payments; the grouping sums
    map-side first, so that account costs one partial row per task.
    """
    rec = reconciliation(ledger, period, rules)
    return rec.groupBy("payer_account").agg(
        F.count(F.lit(1)).alias("payments"),
        *[_sum0(F.col(c)).alias(c) for c in ("received", "allocated", "reposted", "unsettled")],
    )


def open_payments(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Bank payments of the period whose entries do not net to zero."""
    pay = J.payment_rows(ledger.transactions, period, rules)
    sums = pay.select("payment_id").join(
        ledger.entries.select(F.col("txn_id").alias("payment_id"), "credit"), "payment_id"
    ).groupBy("payment_id").agg(F.sum("credit").alias("unsettled"))
    df = pay.join(sums, "payment_id", "left").withColumn(
        "unsettled", F.coalesce(F.col("unsettled"), _zero()).cast(MONEY_SUM)
    )
    return df.filter(F.col("unsettled") != 0).select("payment_id", "paid_at", "payer_account", "unsettled")


def bank_receipts_by_day(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per calendar day: number of bank payments and money they brought in."""
    pay = J.payment_rows(ledger.transactions, period, rules)
    receipts = ledger.entries.filter(is_receipt(rules)).select(F.col("txn_id").alias("payment_id"), "credit")
    per_payment = (
        pay.select("payment_id", F.to_date("paid_at").alias("day"))
        .join(receipts, "payment_id", "left")
        .groupBy("payment_id", "day")
        .agg(F.sum("credit").alias("received"))
    )
    return per_payment.groupBy("day").agg(
        F.count(F.lit(1)).alias("payments"), _sum0(F.col("received")).alias("received")
    )


def monthly_account_summary(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """The account summary of every calendar month, in one job.

    All bank payments with a date are traced once; the month is one more
    grouping key, so no month needs a job of its own.
    """
    pay = J.payment_rows(ledger.transactions, None, rules).filter(F.col("paid_at").isNotNull())
    spends = spend_rows_of(pay, ledger, rules, month=F.trunc("paid_at", "month"))
    totals = fold_allocations(spends, ledger, Policy.FINAL, rules)
    return totals.select(
        "month", "total", resolve_account("fee_account", "interest_account").alias("ledger_account")
    ).distinct()


def academic_year(ts: str) -> Column:
    """The academic year (October to September) of a timestamp, as ``2023/24``."""
    start = F.year(F.add_months(F.col(ts), -9))
    return F.concat(start.cast("string"), F.lit("/"), F.lpad(((start + 1) % 100).cast("string"), 2, "0"))


def student_year_settlements(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per account of the charges paid, academic year of payment and ledger account:
    what the account's own bank payments settled, what other payers (a sponsor,
    a parent) settled, and the number of final allocation rows.

    The account is the charge's own (the student's); the year is that of the
    bank payment.  All bank payments with a date are traced once and folded
    (``fold_allocations``), grouped by payer and charge account, so no
    spend x counterpart rows are built; the split into own and others' money
    is a second small aggregate.
    """
    pay = J.payment_rows(ledger.transactions, None, rules).filter(F.col("paid_at").isNotNull())
    spends = spend_rows_of(
        pay, ledger, rules, payer_account=F.col("payer_account"), academic_year=academic_year("paid_at")
    )
    folded = fold_allocations(
        spends, ledger, Policy.FINAL, rules, target_columns={"student_account": "account_symbol"}
    )
    own = F.coalesce(F.col("payer_account") == F.col("student_account"), F.lit(False))
    df = folded.withColumn("ledger_account", resolve_account("fee_account", "interest_account"))
    return df.groupBy("student_account", "academic_year", "ledger_account").agg(
        _sum0(F.when(own, F.col("total"))).alias("own_paid"),
        _sum0(F.when(~own, F.col("total"))).alias("paid_by_others"),
        F.sum("rows").cast("bigint").alias("allocations"),
    )


# Audit -------------------------------------------------------------------------------


def audit_ledger(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Findings ``(check_name, key, n)`` where the ledger breaks the reports' assumptions.

    document_not_pair   a document holding a spend of a bank payment that is
                        not exactly two entries with amounts netting to zero
    target_accounts     a target of final allocations with both a fee and an
                        interest account, or neither
    several_interest    a transaction with more than one interest entry
    several_c_numbers   a person with more than one main student number
    """
    entries = ledger.entries
    payment_ids = P.bank_payments(ledger.transactions, rules).select(F.col("txn_id").alias("payment_id"))
    spend_docs = J.spend_rows(entries, rules).join(payment_ids, "payment_id", "left_semi").select("document_id")
    doc_stats = entries.groupBy("document_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("credit").alias("n_credit"),
        F.sum("credit").alias("net"),
    )
    not_pair = (
        doc_stats.join(spend_docs, "document_id", "left_semi")
        .filter(~((F.col("n") == 2) & (F.col("n_credit") == 2) & (F.col("net") == 0)))
        .select(F.lit("document_not_pair").alias("check_name"), F.col("document_id").alias("key"), "n")
    )

    # Final allocations folded per charge and account pair: no spend x counterpart rows.
    spends = spend_rows_of(J.payment_rows(ledger.transactions, None, rules), ledger, rules)
    per_target = fold_allocations(spends, ledger, Policy.FINAL, rules, target_columns={"charge_id": "txn_id"})
    both = P.has_fee_account("fee_account") == F.col("interest_account").isNotNull()
    targets = (
        per_target.groupBy(F.col("charge_id").alias("target_id"))
        .agg(F.sum("rows").cast("bigint").alias("n"), F.max(both.cast("int")).alias("bad"))
        .filter(F.col("bad") == 1)
        .select(F.lit("target_accounts").alias("check_name"), F.col("target_id").alias("key"), "n")
    )

    interest = (
        P.interest_entries(entries, rules)
        .groupBy("txn_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("several_interest").alias("check_name"), F.col("txn_id").alias("key"), "n")
    )

    numbers = (
        P.students_of_type(ledger.students, rules)
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .select(F.lit("several_c_numbers").alias("check_name"), F.col("person_id").alias("key"), "n")
    )
    return not_pair.unionByName(targets).unionByName(interest).unionByName(numbers)


def repost_chain_follow(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Follow each reposted payment of the period until it is no longer reposted.

    Starts are the WITH_REPOSTS allocations whose counterpart is a reposting;
    each gives one row per branch with the transaction where the money stopped.
    """
    alloc = allocations(ledger, period, Policy.WITH_REPOSTS, rules)
    starts = alloc.filter(F.col("counterpart_text") == F.lit(rules.repost_text)).select(
        "payment_id", "document_id", "amount", "target_id"
    )
    return follow_reposts(starts, ledger.entries, rules)


def charge_settlements(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Per charge over the whole ledger: the payments that settled it and the net.

    A charge with ``payments > 1`` and a net above what one settlement pays was
    settled twice.  The allocations are folded (``fold_allocations``) per
    payment, sign of the settled amount and charge, so no spend x counterpart
    rows are built; then summed per (charge, payment) and per charge, both
    map-side, so no distinct count crosses a shuffle.
    """
    folded = _payment_charge_totals(ledger, J.payment_rows(ledger.transactions, None, rules), rules)
    total = F.col("total")
    per_payment = folded.groupBy("target_id", "payment_id").agg(
        F.sum(F.when(F.col("positive"), total)).alias("settled"),
        F.sum(F.when(~F.col("positive"), total)).alias("cancelled"),
        F.sum(total).alias("net"),
        F.sum("rows").alias("rows"),
    )
    return per_payment.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("payments"),
        _sum0(F.col("settled")).alias("settled"),
        _sum0(F.col("cancelled")).alias("cancelled"),
        _sum0(F.col("net")).alias("net"),
        F.sum("rows").cast("bigint").alias("rows"),
    )


def fee_account_month_totals(ledger: Ledger, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Rows and net amount of final allocations per fee account and calendar month
    of payment, folded (``fold_allocations``) with the month as a key."""
    pay = J.payment_rows(ledger.transactions, None, rules).filter(F.col("paid_at").isNotNull())
    spends = spend_rows_of(pay, ledger, rules, month=F.trunc("paid_at", "month"))
    folded = fold_allocations(spends, ledger, Policy.FINAL, rules)
    return folded.groupBy("month", "fee_account").agg(
        F.sum("rows").cast("bigint").alias("rows"), F.sum("total").cast(MONEY_SUM).alias("total")
    )


def duplicate_payments(ledger: Ledger, period: Period, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Bank payments of the period that repeat another: same payer account, same
    day, same amount received.

    One row per such payment with ``copies``, the number of payments in its
    group, so the finance office can check for double payments before a refund.
    Payments without a payer account or without money received are left out.
    Copies are counted by a map-side combined aggregate and only the repeating
    groups join back to their payments; a sponsor paying many equal fees on one
    day makes one large group, which the join spreads over several tasks.
    """
    pay = J.payment_rows(ledger.transactions, period, rules).where(F.col("payer_account").isNotNull())
    receipts = ledger.entries.filter(is_receipt(rules)).select(F.col("txn_id").alias("payment_id"), "credit")
    received = (
        pay.select("payment_id", "paid_at", "payer_account")
        .join(receipts, "payment_id")
        .groupBy("payment_id", "paid_at", "payer_account")
        .agg(F.sum("credit").cast(MONEY_SUM).alias("received"))
        .where(F.col("received") != 0)
    )
    keyed = received.withColumn(
        "dup_key", F.struct("payer_account", F.to_date("paid_at").alias("day"), "received")
    )
    groups = keyed.groupBy("dup_key").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    # A group has no more rows than its payer has payments, so groups are
    # counted (a second pass over the receipts) only when some payer is hot in
    # the period's payments.  Payments without receipts make this test looser;
    # what it misses is left to adaptive execution's skew-join splitting.
    hot = hot_keys(keyed, "dup_key") if J.hot_payers(pay) else []
    out = spread_join(keyed, groups, "dup_key", "inner", hot, spread_by=["payment_id"])
    return out.select(
        "payer_account", F.col("dup_key.day").alias("day"), "received", "payment_id", "paid_at", "copies"
    )
