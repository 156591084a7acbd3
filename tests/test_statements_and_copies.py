"""Account cards, sponsors, amended payments, the archive and the shareable copy, against
plain loops over the same tables."""

import datetime as dt
import os
import unicodedata
from collections import Counter, defaultdict
from dataclasses import replace
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerflow import jobs
from ledgerflow.config import Period
from ledgerflow.operators.allocation import allocations
from ledgerflow.operators.components import linked_groups
from ledgerflow.plans import copies, followup, reports, statements
from ledgerflow.sources import schemas as S
from ledgerflow.sources.tables import Ledger, load_ledger
from tests.conftest import data_root
from tests.ledger_trace import REPOST, Trace, money
from tests.rows import assert_same_bag, bag

ALWAYS = ("0001-01-01", "9999-12-31")
LEFT_OUT = 10  # documents with such a number are missing in the earlier state


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def trace(folder):
    trace = Trace(folder)
    for payment in trace.transactions.values():
        payment["when"], payment["paid_at"] = payment["paid_at"], payment["paid_at"] or dt.datetime(2000, 1, 1)
    trace.charges = {c["txn_id"]: c for c in pq.read_table(f"{folder}/charges.parquet").to_pylist()}
    return trace


def test_account_cards(spark, folder, trace):
    lines = defaultdict(list)
    for txn, t in trace.transactions.items():
        charge, change = trace.charges.get(txn), Decimal(0)
        if t["account_symbol"] is None or charge and charge["amount"] is None:
            continue
        if charge:
            day, change = charge["due_on"], -charge["amount"]
        elif t["txn_code"].startswith(("UNI-WPL-", "UNI-PRZ-")):
            day = t["when"] and t["when"].date()
            for e in trace.entries_of[txn]:
                amount, text = e["credit"] or 0, e["entry_text"] or ""
                if amount > 0 and not text.startswith("Anulowanie") or amount < 0 and text == REPOST:
                    change += amount
        else:
            continue
        lines[t["account_symbol"]].append((day or dt.date.max, txn, day, change))
    want = []
    for account, rows in lines.items():
        balance = Decimal(0)
        for _, txn, day, change in sorted(rows, key=lambda r: r[:2]):
            balance += change
            want.append((account, txn, day, change, balance))
    assert_same_bag(jobs.account_cards(spark, folder).collect(), want)


def test_sponsored_students(spark, folder, trace):
    rows = defaultdict(list)
    for r in trace.allocations(*ALWAYS):
        student = trace.charges.get(r["target_id"], {}).get("person_id")
        rows[r["payment"]["account_symbol"], student].append(r)
    want = []
    for (account, student), found in rows.items():
        owner = trace.accounts.get(account, {}).get("person_id")
        if owner in trace.persons and student != owner and any(a == account and s not in (None, owner) for a, s in rows):
            person = trace.persons.get(student, {})
            want.append((account, student, person.get("last_name"), person.get("first_name"),
                         len({r["target_id"] for r in found}), money(r["amount"] for r in found)))
    assert want
    assert_same_bag(jobs.sponsored_students(spark, folder).collect(), want)


def test_allocation_changes(spark, folder, trace):
    def sums(state):
        out = defaultdict(lambda: Decimal("0.00"))
        for r in state.allocations(*ALWAYS):
            out[r["payment"]["txn_id"], r["account"]] += r["amount"]
        return out

    earlier = Trace(folder)
    earlier.transactions = trace.transactions
    for index in (earlier.entries_of, earlier.documents):
        for key, entries in index.items():
            index[key] = [e for e in entries if e["document_id"] % LEFT_OUT]
    before, now = sums(earlier), sums(trace)
    want = [(p, trace.transactions[p]["when"], a, before[p, a], now[p, a]) for p, a in {*before, *now} if before[p, a] != now[p, a]]
    assert want
    led = load_ledger(spark, folder, jobs.TRACE_TABLES)
    old = led.with_entries(led.entries.where(f"document_id % {LEFT_OUT} <> 0"))
    assert_same_bag(statements.allocation_changes(old, led).collect(), want)
    assert jobs.allocation_changes(spark, folder, earlier=folder).isEmpty()


def test_linked_groups(spark):
    # a chain of 200 in mixed order, a star, a loop and a link to itself
    chain = [(i * 37 % 199, (i + 1) * 37 % 199) for i in range(198)]
    links = chain + [(1000, i) for i in range(1001, 1050)] + [(2001, 2002), (2002, 2003), (2003, 2001), (3000, 3000)]
    got = {r.id: r.group_id for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(199), 0), **dict.fromkeys(range(1000, 1050), 1000), **dict.fromkeys(range(2001, 2004), 2001)}


def test_a_round_of_linking_shuffles_twice(spark, monkeypatch):
    frame, shuffles = type(spark.range(1)), []
    checkpoint = frame.checkpoint

    def noted(df):
        shuffles.append(df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning"))
        return checkpoint(df)

    monkeypatch.setattr(frame, "checkpoint", noted)
    links = spark.createDataFrame([(1, 2), (2, 3), (2, 3), (5, 4)], "a long, b long")
    assert sorted(map(tuple, linked_groups(links).collect())) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 4)]
    assert len(shuffles) > 1 and set(shuffles[1:]) == {2}


def test_ledger_archive(spark, folder, trace, tmp_path):
    cut, group = dt.datetime(2024, 10, 1), {t: t for t in trace.transactions}
    documents = [[e["txn_id"] for e in d if e["txn_id"] in group] for d in trace.documents.values()]
    changed = True
    while changed:
        changed = False
        for members in documents:
            least = min((group[t] for t in members), default=None)
            for t in members:
                changed, group[t] = changed or group[t] != least, least
    live = set()
    for txn, t in trace.transactions.items():
        entries, charge = trace.entries_of[txn], trace.charges.get(txn)
        if charge:
            settled = sum(e["credit"] for e in entries if trace.supplies(e, "final"))
            done = charge["amount"] is not None and charge["amount"] <= settled
        else:
            done = not t["txn_code"].startswith("UNI-NAL-") and not sum(e["credit"] or 0 for e in entries)
        if not done or t["when"] and t["when"] >= cut:
            live.add(group[txn])
    got = jobs.ledger_archive(spark, folder, output_dir=str(tmp_path)).collect()
    assert_same_bag(got, [(t, g, g not in live) for t, g in group.items()])

    run = next(tmp_path.iterdir())
    whole = load_ledger(spark, folder, [*jobs.TRACE_TABLES, "charges"])
    parts = [replace(load_ledger(spark, f"{run}/{p}", ["transactions", "entries"]), charges=whole.charges, fee_proposals=whole.fee_proposals)
             for p in ("live", "archived")]
    for table in ("transactions", "entries"):
        assert sum((bag(getattr(p, table).collect()) for p in parts), Counter()) == bag(getattr(whole, table).collect())
    traced = [bag(allocations(p, None).collect()) for p in (*parts, whole)]
    assert traced[0] + traced[1] == traced[2]
    assert_same_bag(followup.open_charges(parts[0], "2025-09-30").collect(), followup.open_charges(whole, "2025-09-30").collect())


def test_shareable_ledger_keeps_totals(spark, folder, tmp_path):
    period = Period("2023-10-01 00:00:00", "2024-09-30 00:00:00")
    jobs.shareable_ledger(spark, folder, output_dir=str(tmp_path), secret="made up for this test")
    whole, copy = load_ledger(spark, folder), load_ledger(spark, str(next(tmp_path.iterdir())))
    for role in S.TABLE_FILES:
        assert getattr(copy, role).count() == getattr(whole, role).count()
    payers = {r[0] for df in (whole.transactions, whole.accounts) for r in df.select("account_symbol").collect()} - {None}
    for role in ("transactions", "entries", "accounts", "fee_proposals"):
        assert not payers & {r[0] for r in getattr(copy, role).select("account_symbol").collect()}
    totals = [sorted((r.total or 0) for r in reports.account_summary(led, period).collect()) for led in (whole, copy)]
    assert totals[0] == totals[1]


def test_titles_are_split_once_for_both_uses(spark, folder, tmp_path, monkeypatch):
    kept, hot_keys = {}, copies.hot_keys

    def noted(df, key):
        kept[key] = df.storageLevel.useMemory
        return hot_keys(df, key)

    monkeypatch.setattr(copies, "hot_keys", noted)
    jobs.shareable_ledger(spark, folder, output_dir=str(tmp_path), secret="made up for this test")
    assert kept["word"]


def test_names_in_titles(spark, tmp_path):
    # made-up persons; the second title spells a name with combining marks and in capitals
    apart = unicodedata.normalize("NFD", "ŻÓŁĆ")
    titles = ["Czesne Anna Żółć, 0123/24 ", f"za {apart}-nowak", "Annański  0123a", None, "Ana"]
    want = ["Czesne *** ***, ***/24 ", "za ***-***", "Annański  0123a", None, "Ana"]
    tables = {
        "transactions": [(i, "UNI-WPL-WB", None, "200-1", None, t) for i, t in enumerate(titles)],
        "entries": [(0, 1, Decimal(1), "Wpłata", "200-1"), (0, 1, Decimal(1), "Wpłata", "700-1")],
        "accounts": [("200-1", "Anna Żółć", 1)], "persons": [(1, "Żółć-Nowak", "Anna")], "students": [(1, "0123", "C")], "fee_proposals": [(1, "700-1")],
    }
    led = Ledger(**{role: spark.createDataFrame(rows, S.SCHEMAS[S.TABLE_FILES[role]]) for role, rows in tables.items()})
    got = copies.share_ledger(spark, led, str(tmp_path / "copy"), "made up for this test").orderBy("txn_id").collect()
    assert [r.description for r in got] == want
    assert len({r.account_symbol for r in got}) == 1
    entries = load_ledger(spark, str(tmp_path / "copy"), ["entries"]).entries
    assert {r.account_symbol for r in entries.collect()} == {got[0].account_symbol, "700-1"}
