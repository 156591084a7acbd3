"""Open charges, proposals, destinations, unknown payers, late payments and the repaired
journal, against plain loops over the same tables."""

import datetime as dt
import os
import random
import re
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerflow import jobs
from ledgerflow.config import ACADEMIC_YEAR, FIRST_HALF_OF_OCTOBER
from ledgerflow.operators.chains import reached_transactions
from ledgerflow.plans import followup, maintenance
from ledgerflow.sources import schemas as S
from ledgerflow.sources.tables import Ledger, load_ledger
from tests.conftest import data_root
from tests.ledger_trace import REPOST, Trace
from tests.rows import assert_same_bag

BANK = "UNI-WPL-WB"
AS_OF = dt.date(2025, 9, 30)
MEANT = ["Anulowanie rozliczenia", "Anulowanie transakcji", REPOST, "Odsetki"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def trace(folder):
    return Trace(folder)


def rows(folder, table):
    return [{k: None if v == "" else v for k, v in r.items()} for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist()]


def credit(entries):
    return sum((e["credit"] or Decimal(0) for e in entries), Decimal(0))


def owed(trace, charges):
    out = []
    for c in charges:
        t = trace.transactions.get(c["txn_id"])
        settled = credit(e for e in trace.entries_of[c["txn_id"]] if trace.supplies(e, "final"))
        if t and c["amount"] is not None and c["amount"] > settled:
            days = None if c["due_on"] is None else max(0, (AS_OF - c["due_on"]).days)
            out.append((c["txn_id"], t["account_symbol"], c["person_id"], c["due_on"], c["amount"], settled, c["amount"] - settled, days))
    return out


def propose(payments, debts):
    """Payments and debts of one account as lists of [id, amount], in order of use."""
    payments, debts, out = [list(p) for p in payments], [list(d) for d in debts], []
    while payments and debts:
        part = min(payments[0][1], debts[0][1])
        out.append((payments[0][0], debts[0][0], part))
        for line in (payments, debts):
            line[0][1] -= part
            if not line[0][1]:
                line.pop(0)
    return out


def test_open_charges_and_proposals(spark, folder, trace):
    debts = owed(trace, rows(folder, "charges"))
    assert_same_bag(jobs.open_charges(spark, folder).collect(), debts)
    late = dt.datetime.max
    lines = defaultdict(lambda: ([], []))
    for txn, account, _, due, _, _, amount, _ in debts:
        lines[account][1].append((dt.datetime.combine(due, dt.time()) if due else late, txn, amount))
    for t in trace.transactions.values():
        if t["txn_code"] == BANK and credit(trace.entries_of[t["txn_id"]]) > 0:
            lines[t["account_symbol"]][0].append((t["paid_at"] or late, t["txn_id"], credit(trace.entries_of[t["txn_id"]])))
    want = []
    for account, sides in lines.items():
        if account is not None:
            want += [(p, c, account, m) for p, c, m in propose(*[[(i, a) for _, i, a in sorted(side)] for side in sides])]
    assert want
    assert_same_bag(jobs.settlement_proposals(spark, folder).collect(), want)


def test_proposals_of_an_account_that_owns_most_rows(spark):
    # a made-up ledger: one sponsor with hundreds of open payments and charges of very different size
    rng = random.Random(4)
    sizes = [Decimal(rng.choice([1, 3, 500, 9000])) / 100 for _ in range(900)]
    day = dt.datetime(2024, 1, 1)
    txns = [(i, BANK if i < 300 else "UNI-NAL-OPL", day + dt.timedelta(i % 7), "200-S" if i % 9 else "200-X", None, None) for i in range(900)]
    entries = [(i, i, sizes[i], "Wpłata", "200-S") for i in range(300)]
    charges = [(i, sizes[i], None if i % 5 == 0 else dt.date(2024, 1, 1 + i % 11), None) for i in range(300, 900)]
    led = Ledger(
        transactions=spark.createDataFrame(txns, S.TRANSACTIONS).repartition(5), entries=spark.createDataFrame(entries, S.ENTRIES),
        charges=spark.createDataFrame(charges, S.CHARGES),
    )
    want = []
    for account in ("200-S", "200-X"):
        paid = sorted((t[2], t[0]) for t in txns[:300] if t[3] == account)
        due = sorted((c[2] or dt.date.max, c[0]) for c in charges if txns[c[0]][3] == account)
        want += [(p, c, account, m) for p, c, m in propose([(i, sizes[i]) for _, i in paid], [(i, sizes[i]) for _, i in due])]
    assert_same_bag(followup.settlement_proposals(led, "2025-09-30").collect(), want)


def reach(start, hops):
    found, todo = set(start), list(start)
    while todo:
        for dst in hops[todo.pop()] - found:
            found.add(dst)
            todo.append(dst)
    return found


def test_reached_through_cycles_and_diamonds(spark):
    # 12 diamonds in a row hold 2^12 different ways; the last one leads back to the first
    hops = [(3 * i + a, 3 * i + b) for i in range(12) for a, b in ((0, 1), (0, 2), (1, 3), (2, 3))] + [(36, 0), (500, 501)]
    documents = spark.createDataFrame([(i, *hop) for i, hop in enumerate(hops)], "document_id long, src long, dst long")
    starts = spark.createDataFrame([(18,), (18,), (900,)], "txn_id long")
    got = reached_transactions(starts, documents.select("src", "document_id"), documents.select("document_id", "dst"))
    assert sorted(r.txn_id for r in got.collect()) == [*range(37), 900]


@pytest.mark.parametrize("period", [FIRST_HALF_OF_OCTOBER, ACADEMIC_YEAR], ids=["october", "year"])
def test_bank_money_destinations(spark, folder, trace, period):
    hops = defaultdict(set)
    for entries in trace.documents.values():
        moved = [e for e in entries if e["entry_text"] == REPOST and e["credit"]]
        for e in moved:
            if e["credit"] < 0:
                hops[e["txn_id"]] |= {o["txn_id"] for o in moved if o["credit"] > 0 and o["txn_id"] in trace.transactions}
    first, last = (dt.datetime.fromisoformat(t) for t in (period.start, period.end))
    starts = [i for i, t in trace.transactions.items() if t["txn_code"] == BANK and t["paid_at"] and first <= t["paid_at"] <= last]
    paid, held = defaultdict(Decimal), defaultdict(Decimal)
    for i in reach(starts, hops):
        t = trace.transactions[i]
        held[t["account_symbol"]] += credit(trace.entries_of[i])
        for spend in trace.entries_of[i]:
            if (spend["credit"] or 0) < 0 or (spend["entry_text"] or "").startswith("Anulowanie"):
                for other in trace.documents[spend["document_id"]]:
                    for row in trace.rows(t, spend, other, "final") if trace.supplies(other, "final") else []:
                        paid[row["account"]] += row["amount"]
    want = [("ledger", a, m) for a, m in paid.items()] + [("payer", a, m) for a, m in held.items() if m]
    assert_same_bag(jobs.bank_money_destinations(spark, folder, start=period.start, end=period.end).collect(), want)


def test_unnamed_payers(spark, folder, trace):
    people = defaultdict(set)
    for person, numbers in trace.numbers.items():
        for number in numbers:
            if person in trace.persons and number is not None:
                people[number].add(person)
    want = []
    for t in trace.transactions.values():
        account = trace.accounts.get(t["account_symbol"])
        if t["txn_code"] == BANK and not (account and account["person_id"] in trace.persons):
            words = {w for w in re.findall(r"[^\W_]+", t["description"] or "")}
            own = t["txn_id"], t["paid_at"], t["account_symbol"], t["description"]
            found = [(p, w) for w in words for p in people[w]]
            for p, w in found:
                name = trace.persons[p]
                want.append((*own, p, w, f"{name['last_name'] or ''} {name['first_name'] or ''} ({w})"))
            if not found:
                want.append((*own, None, None, None))
    assert_same_bag(jobs.unnamed_payers(spark, folder).collect(), want)


def test_numbers_in_titles_count_exactly(spark):
    # made-up titles: a leading zero, a number given twice, one shared by two students, part of a longer number
    titles = ["fee 0123", "nr 123,123/123", "no. 77", "1234 a123", None]
    led = Ledger(
        transactions=spark.createDataFrame([(i, BANK, None, "200-?" if i else None, None, t) for i, t in enumerate(titles)], S.TRANSACTIONS),
        accounts=spark.createDataFrame([], S.ACCOUNTS),
        persons=spark.createDataFrame([(1, "A", "B"), (2, "C", None)], S.PERSONS),
        students=spark.createDataFrame([(1, "123", "C"), (1, "123", "C"), (1, "77", "C"), (2, "77", "C"), (2, "0123", "L"), (9, "123", "C")], S.STUDENTS),
    )
    got = {(r.payment_id, r.person_id, r.person) for r in followup.unnamed_payers(led).collect()}
    assert got == {(0, None, None), (1, 1, "A B (123)"), (2, 1, "A B (77)"), (2, 2, "C  (77)"), (3, None, None), (4, None, None)}


def test_late_and_other_payments_add_up(spark, folder, trace):
    booked = {b["txn_id"]: b["booked_at"] for b in rows(folder, "transaction_bookings")}
    close = dt.datetime(2023, 10, 1)
    want, rest = defaultdict(Decimal), defaultdict(Decimal)
    for t in trace.transactions.values():
        if t["txn_code"] == BANK and t["paid_at"] and dt.datetime(2022, 10, 1) <= t["paid_at"] <= dt.datetime(2023, 9, 30):
            if (booked.get(t["txn_id"]) or close) > close:
                want[t["txn_id"], None] += 0
    every = defaultdict(Decimal)
    late = {i for i, _ in want}
    for r in trace.allocations(ACADEMIC_YEAR.start, ACADEMIC_YEAR.end):
        i = r["payment"]["txn_id"]
        every[r["account"]] += r["amount"]
        if i in late:
            want[i, r["account"]] += r["amount"]
        else:
            rest[r["account"]] += r["amount"]
    settled = {i for i, a in want if a is not None} | {i for (i, a), m in want.items() if m}
    expected = [
        (i, trace.transactions[i]["paid_at"], trace.transactions[i]["account_symbol"], booked[i], a, m)
        for (i, a), m in want.items() if a is not None or m or i not in settled
    ]
    got = jobs.late_payments(spark, folder).collect()
    assert_same_bag(got, expected)
    for r in got:
        rest[r.ledger_account] += r.amount
    assert {a: m for a, m in rest.items() if m} == {a: m for a, m in every.items() if m}


def repaired(text):
    plain = " ".join((text or "").split()).lower()
    return next((m for m in MEANT if m.lower() == plain), text)


def test_journal_repair(spark, folder, trace):
    out = tempfile.mkdtemp(prefix="repair-", dir="/tmp")
    got = jobs.journal_repair(spark, folder, output_dir=out).collect()
    want, kept, seen = [], [], set()
    for e in rows(folder, "journal_entries"):
        key = tuple(e.values())
        reason = (
            "no_transaction" if e["txn_id"] not in trace.transactions else "no_amount" if e["credit"] is None
            else "repeated" if key in seen else None
        )
        seen.add(key)
        row = e["txn_id"], e["document_id"], e["credit"], e["entry_text"]
        text = repaired(e["entry_text"])
        if reason:
            want.append((*row, reason, None))
        else:
            kept.append((*row[:3], text, e["account_symbol"]))
            if text != e["entry_text"]:
                want.append((*row, "text", text))
    assert_same_bag(got, want)
    (run,) = os.listdir(out)
    journal = spark.read.parquet(f"{out}/{run}/journal")
    assert_same_bag(journal.select("txn_id", "document_id", "credit", "entry_text", "account_symbol").collect(), kept)
    assert journal.count() + spark.read.parquet(f"{out}/{run}/quarantine").count() == spark.read.parquet(f"{folder}/journal_entries.parquet").count()


def test_many_copies_are_written_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(maintenance, "_COPIES", 7)
    df = spark.createDataFrame([(1, 7), (2, 8), (3, 1), (4, 100)], "document_id long, times long")
    got = Counter(r.document_id for r in maintenance._repeated(df, "times").collect())
    assert got == {1: 7, 2: 8, 3: 1, 4: 100}
