"""Runnable jobs: one function per job, taking a Spark session and the folder
that holds the six ledger tables (``<folder>/<table>.parquet``).

Each job loads only the tables it reads, builds its plan lazily and returns a
DataFrame; nothing is collected.  Periods are inclusive timestamps without time
zone (``"2023-10-01 00:00:00"``).  Example::

    from ledgerflow import jobs
    jobs.account_summary(spark, "/data/fees", start="2024-03-01 00:00:00",
                         end="2024-03-31 00:00:00").show()
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.config import (
    ACADEMIC_YEAR,
    AUGUST,
    AUGUST_TO_SEPTEMBER,
    DEFAULT_RULES,
    FIRST_HALF_OF_OCTOBER,
    SEPTEMBER,
    SPONSOR_ACCOUNT,
    THIRD_OF_OCTOBER,
    LedgerRules,
    Period,
    Policy,
)
from ledgerflow.operators import predicates as P
from ledgerflow.operators.allocation import allocations as _allocations
from ledgerflow.operators.allocation import apply_repost_policy
from ledgerflow.plans import controls as C
from ledgerflow.plans import copies as K
from ledgerflow.plans import followup as U
from ledgerflow.plans import maintenance as M
from ledgerflow.plans import reports as R
from ledgerflow.plans import statements as A
from ledgerflow.plans import steps as S
from ledgerflow.session import job_folder, run_id
from ledgerflow.sources.tables import (
    load_ledger,
    scan_accounts,
    scan_entries,
    scan_fee_proposals,
    scan_persons,
    scan_students,
    scan_transactions,
)

TRACE_TABLES = ("transactions", "entries", "fee_proposals")
PAYER_TABLES = ("accounts", "persons", "students")
ALL_TABLES = TRACE_TABLES + PAYER_TABLES


def _period(default: Period, start, end) -> Period:
    return Period.of(start if start is not None else default.start, end if end is not None else default.end)


# Loading -------------------------------------------------------------------------


def load_transactions(spark: SparkSession, source: str) -> DataFrame:
    """fin_transactions with its declared schema, blanks as NULL."""
    return scan_transactions(spark, source)


def load_entries(spark: SparkSession, source: str) -> DataFrame:
    """journal_entries with its declared schema; repeated rows stay."""
    return scan_entries(spark, source)


def load_accounts(spark: SparkSession, source: str) -> DataFrame:
    """ledger_accounts with its declared schema."""
    return scan_accounts(spark, source)


def load_persons(spark: SparkSession, source: str) -> DataFrame:
    """persons with its declared schema."""
    return scan_persons(spark, source)


def load_student_numbers(spark: SparkSession, source: str) -> DataFrame:
    """student_numbers with its declared schema; repeated rows stay."""
    return scan_students(spark, source)


def load_fee_proposals(spark: SparkSession, source: str) -> DataFrame:
    """fee_proposals with its declared schema; an empty account reads as NULL."""
    return scan_fee_proposals(spark, source)


# Steps of the trace --------------------------------------------------------------


def bank_payments_in_period(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """The bank transfers of a period."""
    led = load_ledger(spark, source, ["transactions"])
    return S.bank_payments_in_period(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def payer_payments(spark, source, account=SPONSOR_ACCOUNT, start=None, end=None, rules=DEFAULT_RULES):
    """The bank transfers of a period from one payer account."""
    led = load_ledger(spark, source, ["transactions"])
    return S.payer_payments(led, _period(AUGUST, start, end), account, rules)


def spend_entries(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Journal entries that spend money or cancel a spend."""
    return P.spend_entries(scan_entries(spark, source), rules)


def final_counterparts(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Journal entries that can supply the settled amount under the final policy."""
    return P.counterparts_final(scan_entries(spark, source), rules)


def repost_counterparts(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Journal entries that can supply the amount when repostings count."""
    return P.counterparts_with_reposts(scan_entries(spark, source), rules)


def interest_entries(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Journal entries carrying a charge's interest ledger account."""
    return P.interest_entries(scan_entries(spark, source), rules)


def main_student_numbers(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Student numbers of the kind shown on reports."""
    return S.main_student_numbers(load_ledger(spark, source, ["students"]), rules)


def payment_payers(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """The payer (account, person, label) of each bank payment of a period."""
    led = load_ledger(spark, source, ("transactions",) + PAYER_TABLES)
    return S.payment_payers(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def payment_spends(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Each bank payment of a period with its spend entries."""
    led = load_ledger(spark, source, ["transactions", "entries"])
    return S.payment_spends(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def spend_counterparts(spark, source, start=None, end=None, policy="final", rules=DEFAULT_RULES):
    """Each spend with the counterpart entries of its document."""
    led = load_ledger(spark, source, ["transactions", "entries"])
    return S.spend_counterparts(led, _period(FIRST_HALF_OF_OCTOBER, start, end), Policy(policy), rules)


def document_entry_pairs(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Each spend with every entry of its document."""
    led = load_ledger(spark, source, ["transactions", "entries"])
    return S.document_entry_pairs(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def settlement_targets(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Final spend-counterpart pairs with the transaction paid off."""
    led = load_ledger(spark, source, ["transactions", "entries"])
    return S.settlement_targets(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def target_fee_accounts(spark, source):
    """The fee account of every transaction that names a proposal."""
    return S.target_fee_accounts(load_ledger(spark, source, ["transactions", "fee_proposals"]))


def target_interest_accounts(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Per transaction with interest entries: their count and accounts."""
    return S.target_interest_accounts(load_ledger(spark, source, ["entries"]), rules)


def person_labels(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """The report label of every person."""
    return S.person_labels(load_ledger(spark, source, ["persons", "students"]), rules)


# The allocation relation and reports -------------------------------------------------


def allocations(spark, source, start=None, end=None, policy="final", reposts=None, rules: LedgerRules = DEFAULT_RULES):
    """Each bank payment of a period traced to the charges and ledger accounts it paid.

    ``reposts`` says what to do with reposted payments where the policy keeps them:
    ``include``, ``exclude``, or ``flag`` to show a mark in place of the ledger account.
    """
    led = load_ledger(spark, source, TRACE_TABLES)
    rows = _allocations(led, _period(FIRST_HALF_OF_OCTOBER, start, end), Policy(policy), rules)
    return rows if reposts is None else apply_repost_policy(rows, reposts, rules)


def payment_detail(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Detail report: date, person, title, amount and account of each allocation."""
    led = load_ledger(spark, source, ALL_TABLES)
    return R.payment_detail(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def account_summary(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Summary report: net amount per ledger account."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return R.account_summary(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def account_trace(spark, source, account=SPONSOR_ACCOUNT, start=None, end=None, rules=DEFAULT_RULES):
    """Audit trail of one payer account, repostings flagged."""
    led = load_ledger(spark, source, TRACE_TABLES + ("accounts",))
    return R.account_trace(led, _period(AUGUST, start, end), account, rules)


def fee_detail_distinct(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Fee allocations with identical rows merged."""
    led = load_ledger(spark, source, TRACE_TABLES + ("accounts",))
    return R.fee_detail_distinct(led, _period(SEPTEMBER, start, end), rules)


def detail_with_reposts(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Wide detail report including repostings and interest."""
    led = load_ledger(spark, source, ALL_TABLES)
    return R.detail_with_reposts(led, _period(AUGUST, start, end), rules)


def detail_extended(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """The detail report's rows with the wide columns."""
    led = load_ledger(spark, source, ALL_TABLES)
    return R.detail_extended(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def fee_summary(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Net amount per fee account, fees only."""
    led = load_ledger(spark, source, TRACE_TABLES + ("accounts",))
    return R.fee_summary(led, _period(AUGUST_TO_SEPTEMBER, start, end), rules)


def summary_with_reposts(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Summary report counting reposted payments (by default one day)."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return R.summary_with_reposts(led, _period(THIRD_OF_OCTOBER, start, end), rules)


# Controls --------------------------------------------------------------------------


def net_cancellations(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Settlements and cancellations per (payment, charge), netted."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return C.net_cancellations(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def interest_attribution(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Allocations that paid interest, with their interest account."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return C.interest_attribution(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def unresolved_allocations(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Allocations that reach no ledger account."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return C.unresolved_allocations(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def title_summary(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Net amount per payment title."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return C.title_summary(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def allocation_fee_account_totals(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Each fee allocation with the total of its fee account."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return C.allocation_fee_account_totals(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def allocation_account_pair_totals(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Each final allocation with the total of its account pair."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return C.allocation_account_pair_totals(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def repost_policy_compare(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Per ledger account: totals without and with reposted payments."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return C.repost_policy_compare(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def policy_control_totals(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Rows and total of the allocations under each policy."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return C.policy_control_totals(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def reconcile_payments(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Per bank payment: received, allocated, reposted, unsettled, difference."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return C.reconcile_payments(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def payer_statement(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Per payer account: the reconciliation of its payments."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return C.payer_statement(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def open_payments(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Bank payments that are not fully settled."""
    led = load_ledger(spark, source, ["transactions", "entries"])
    return C.open_payments(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def bank_receipts_by_day(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Daily totals of money received by bank transfer."""
    led = load_ledger(spark, source, ["transactions", "entries"])
    return C.bank_receipts_by_day(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def duplicate_payments(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Bank payments repeating another of the same payer, day and amount."""
    led = load_ledger(spark, source, ["transactions", "entries"])
    return C.duplicate_payments(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def student_year_settlements(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Per charge account, academic year and ledger account: own and others' settlements."""
    return C.student_year_settlements(load_ledger(spark, source, TRACE_TABLES), rules)


def monthly_account_summary(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """The account summary of every calendar month of the ledger."""
    return C.monthly_account_summary(load_ledger(spark, source, TRACE_TABLES), rules)


def audit_ledger(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Violations of what the reports assume."""
    return C.audit_ledger(load_ledger(spark, source, ALL_TABLES), rules)


# What is still open -------------------------------------------------------------------


def open_charges(spark, source, as_of="2025-09-30", rules: LedgerRules = DEFAULT_RULES):
    """Charges that are not fully settled: what is owed, by whom and for how long."""
    return U.open_charges(load_ledger(spark, source, ["transactions", "entries", "charges"]), as_of, rules)


def settlement_proposals(spark, source, as_of="2025-09-30", rules: LedgerRules = DEFAULT_RULES):
    """Which open charges the unused bank payments should settle, oldest first."""
    return U.settlement_proposals(load_ledger(spark, source, ["transactions", "entries", "charges"]), as_of, rules)


def bank_money_destinations(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Where a period's bank money ended up once repostings are followed."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return U.bank_money_destinations(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def unnamed_payers(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Bank payments nobody is known to have made, with students named in their titles."""
    return U.unnamed_payers(load_ledger(spark, source, ("transactions",) + PAYER_TABLES), rules)


def late_payments(spark, source, start=None, end=None, closed_at="2023-10-01 00:00:00", rules=DEFAULT_RULES):
    """Bank payments of a period booked after its close, with amounts per ledger account."""
    led = load_ledger(spark, source, TRACE_TABLES + ("bookings",))
    return U.late_payments(led, _period(ACADEMIC_YEAR, start, end), closed_at, rules)


# Whole accounts -----------------------------------------------------------------------


def account_cards(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Charges and money of every payer account in date order, with the running balance."""
    return A.account_cards(load_ledger(spark, source, ["transactions", "entries", "charges"]), rules)


def sponsored_students(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """What each sponsor's bank payments settled per student."""
    return A.sponsored_students(load_ledger(spark, source, TRACE_TABLES + ("accounts", "persons", "charges")), rules)


def allocation_changes(spark, source, earlier, rules: LedgerRules = DEFAULT_RULES):
    """Payments that count differently than in the copy of the ledger in folder ``earlier``."""
    return A.allocation_changes(load_ledger(spark, earlier, TRACE_TABLES), load_ledger(spark, source, TRACE_TABLES), rules)


# Jobs that write ---------------------------------------------------------------------


def ledger_archive(spark, source, output_dir=None, before="2024-10-01 00:00:00", rules: LedgerRules = DEFAULT_RULES):
    """Write the ledger as a live and an archived part to a new run folder; returns which
    transactions are archived."""
    target = f"{job_folder(spark, 'ledger_archive', output_dir)}/{run_id()}"
    return K.archive_ledger(load_ledger(spark, source, ["transactions", "entries", "charges"]), target, before, rules)


def shareable_ledger(spark, source, output_dir=None, secret=None):
    """Write a copy of the six tables without personal data to a new run folder; returns its
    transactions.  Without ``secret``, pseudonyms are new on each run."""
    target = f"{job_folder(spark, 'shareable_ledger', output_dir)}/{run_id()}"
    return K.share_ledger(spark, load_ledger(spark, source, ALL_TABLES), target, secret or secrets.token_hex(32))


def ledger_ingest(spark, source, output_dir=None):
    """Curated copies of the six tables in a new run folder; rows per table."""
    return M.ingest_tables(spark, source, f"{job_folder(spark, 'ledger_ingest', output_dir)}/{run_id()}")


def journal_repair(spark, source, output_dir=None, rules: LedgerRules = DEFAULT_RULES):
    """Write the journal's usable entries, texts repaired, and those set aside, to a new
    run folder; returns the entries concerned."""
    target = f"{job_folder(spark, 'journal_repair', output_dir)}/{run_id()}"
    return M.repair_journal(spark, load_ledger(spark, source, ["transactions", "entries"]), target, rules)


def period_close(spark, source, output_dir=None, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Write the period's detail and summary tables and its TSV export; returns the summary."""
    led = load_ledger(spark, source, ALL_TABLES)
    target = job_folder(spark, "period_close", output_dir)
    return M.close_period(spark, led, _period(FIRST_HALF_OF_OCTOBER, start, end), target, rules)


def report_export_tsv(spark, source, output_dir=None, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Export the period's account summary as TSV; returns the rows read back."""
    led = load_ledger(spark, source, TRACE_TABLES)
    summary = R.account_summary(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)
    target = f"{job_folder(spark, 'report_export_tsv', output_dir)}/{run_id()}"
    return M.export_summary_tsv(spark, summary, target)


def repost_chain_follow(spark, source, start=None, end=None, rules: LedgerRules = DEFAULT_RULES):
    """Where the money of each reposted payment of a period ended up."""
    led = load_ledger(spark, source, TRACE_TABLES)
    return C.repost_chain_follow(led, _period(FIRST_HALF_OF_OCTOBER, start, end), rules)


def charge_settlements(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Per charge: the payments that settled it, settled, cancelled and net."""
    return C.charge_settlements(load_ledger(spark, source, TRACE_TABLES), rules)


def fee_account_month_totals(spark, source, rules: LedgerRules = DEFAULT_RULES):
    """Net amount per fee account and calendar month."""
    return C.fee_account_month_totals(load_ledger(spark, source, TRACE_TABLES), rules)
