"""The single steps of the trace, and the totals per row, against plain loops."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.config import AUGUST, FIRST_HALF_OF_OCTOBER, SPONSOR_ACCOUNT
from ledgerflow.operators import totals as T
from tests.conftest import data_root
from tests.ledger_trace import REPOST, Trace, grouped, money
from tests.rows import assert_same_bag


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def trace(folder):
    return Trace(folder)


def payments(trace, period=FIRST_HALF_OF_OCTOBER):
    first, last = (dt.datetime.fromisoformat(t) for t in (period.start, period.end))
    return [t for t in trace.transactions.values() if t["txn_code"] == "UNI-WPL-WB" and t["paid_at"] and first <= t["paid_at"] <= last]


def spends(trace):
    for t in payments(trace):
        for e in trace.entries_of[t["txn_id"]]:
            if (e["credit"] or 0) < 0 or (e["entry_text"] or "").startswith("Anulowanie"):
                yield t, e


def test_loaded_tables(spark, folder, trace):
    every = [e for entries in trace.entries_of.values() for e in entries]
    assert_same_bag(jobs.load_transactions(spark, folder).collect(), [t.values() for t in trace.transactions.values()])
    assert_same_bag(jobs.load_entries(spark, folder).collect(), [e.values() for e in every])
    assert_same_bag(jobs.load_accounts(spark, folder).collect(), [a.values() for a in trace.accounts.values()])
    assert_same_bag(jobs.load_persons(spark, folder).collect(), [p.values() for p in trace.persons.values()])
    assert_same_bag(jobs.load_fee_proposals(spark, folder).collect(), trace.proposals.items())
    numbers = [(p, n) for p, known in trace.numbers.items() for n in known]
    assert_same_bag(jobs.main_student_numbers(spark, folder).collect(), numbers)
    assert_same_bag(jobs.load_student_numbers(spark, folder).where("index_type = 'C'").select("person_id", "index_no").collect(), numbers)
    for job, policy in ((jobs.final_counterparts, "final"), (jobs.repost_counterparts, "with_reposts")):
        assert_same_bag(job(spark, folder).collect(), [e.values() for e in every if trace.supplies(e, policy)])


def test_payments_and_spends(spark, folder, trace):
    own = ("txn_id", "paid_at", "account_symbol", "description")
    assert_same_bag(jobs.bank_payments_in_period(spark, folder).collect(), [[t[c] for c in own] for t in payments(trace)])
    sponsor = [[t[c] for c in own] for t in payments(trace, AUGUST) if t["account_symbol"] == SPONSOR_ACCOUNT]
    assert_same_bag(jobs.payer_payments(spark, folder).collect(), sponsor)
    found = list(spends(trace))
    assert_same_bag(
        jobs.payment_spends(spark, folder).collect(),
        [(t["txn_id"], e["document_id"], e["entry_text"], e["credit"], e["account_symbol"]) for t, e in found],
    )
    pairs = [(t, e, o) for t, e in found for o in trace.documents[e["document_id"]]]
    assert_same_bag(
        jobs.document_entry_pairs(spark, folder).collect(),
        [(t["txn_id"], e["document_id"], e["entry_text"], o["txn_id"], o["credit"], o["entry_text"]) for t, e, o in pairs],
    )
    supplied = [(t, e, o) for t, e, o in pairs if trace.supplies(o, "final")]
    assert_same_bag(
        jobs.spend_counterparts(spark, folder).collect(),
        [(t["txn_id"], e["document_id"], e["entry_text"], o["txn_id"], o["credit"], o["entry_text"]) for t, e, o in supplied],
    )
    targets = [(t, e, o, trace.transactions.get(o["txn_id"])) for t, e, o in supplied]
    assert_same_bag(
        jobs.settlement_targets(spark, folder).collect(),
        [(t["txn_id"], e["document_id"], o["txn_id"], o["credit"], x["txn_code"], x["proposal_id"]) for t, e, o, x in targets if x],
    )


def test_accounts_of_targets(spark, folder, trace):
    named = [t for t in trace.transactions.values() if t["proposal_id"] is not None]
    assert_same_bag(
        jobs.target_fee_accounts(spark, folder).collect(),
        [(t["txn_id"], p := t["proposal_id"], trace.proposals.get(p), p in trace.proposals) for t in named],
    )
    interest = defaultdict(list)
    for entries in trace.entries_of.values():
        for e in entries:
            if e["entry_text"] == "Odsetki":
                interest[e["txn_id"]].append(e["account_symbol"])
    assert_same_bag(
        jobs.target_interest_accounts(spark, folder).collect(),
        [(i, len(a), tuple(sorted({x for x in a if x is not None}))) for i, a in interest.items()],
    )


def test_totals_on_each_row(spark, folder, trace):
    when = FIRST_HALF_OF_OCTOBER
    fees = trace.allocations(when.start, when.end, "fees_only")
    sums = {k: money(a) for k, a in grouped(fees, lambda r: r["fee"]).items()}
    want = [(r["payment"]["txn_id"], r["document_id"], r["fee"], r["amount"], sums[r["fee"]]) for r in fees]
    assert_same_bag(jobs.allocation_fee_account_totals(spark, folder).collect(), want)
    final = trace.allocations(when.start, when.end)
    sums = {k: money(a) for k, a in grouped(final, lambda r: (r["fee"], r["interest"])).items()}
    want = [(r["payment"]["txn_id"], r["document_id"], r["fee"], r["interest"], r["amount"], sums[r["fee"], r["interest"]]) for r in final]
    assert_same_bag(jobs.allocation_account_pair_totals(spark, folder).collect(), want)


def test_rows_of_one_account_reach_several_tasks(spark):
    # made-up rows of which one account holds nine tenths, with broadcasts off as on a cluster
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    rows = [(i, None if i % 40 == 1 else "hot" if i % 10 else f"a{i % 30}", Decimal(i)) for i in range(800)]
    df = spark.createDataFrame(rows, "i int, fee_account string, amount decimal(18,2)")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        total = T.total_over_fee_account(df)
        parts = total.where("fee_account = 'hot'").select(F.spark_partition_id()).distinct().count()
        got = total.collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert parts > 2
    sums = defaultdict(Decimal)
    for _, account, amount in rows:
        sums[account] += amount
    assert_same_bag(got, [(*r, sums[r[1]]) for r in rows])


def test_allocations_flag_reposts(spark, folder):
    got = jobs.allocations(spark, folder, policy="with_reposts", reposts="flag")
    assert got.where(F.col("spend_text") == REPOST).where("ledger_account <> 'PRZEKSIĘGOWANIE!'").count() == 0
    assert got.where("ledger_account = 'PRZEKSIĘGOWANIE!'").count() == got.where(F.col("spend_text") == REPOST).count()
