"""Reports on the small hand-made ledger against values worked out by hand."""

from decimal import Decimal

import pytest

from ledgerflow.config import Period
from ledgerflow.operators.allocation import allocations
from ledgerflow.plans import controls as C
from ledgerflow.plans import reports as R
from tests.small_ledger import PERIOD, build, summary_map


@pytest.fixture(scope="module")
def ledger(spark):
    return build(spark)


def total(rows, col="amount"):
    return sum((r[col] for r in rows), Decimal("0"))


def test_payment_detail(ledger):
    rows = R.payment_detail(ledger, PERIOD).collect()
    got = sorted((r.paid_at.date().isoformat(), r.person, r.title, f"{r.amount:.2f}", r.ledger_account or "") for r in rows)
    want = sorted(
        [
            ("2018-10-01", "Alfa Żółć (1001)", "Czesne", "500.00", "700-A"),
            ("2018-10-01", "Alfa Żółć (1001)", "Odsetki od należności", "12.50", "750-I"),
            ("2018-10-03", "Beta Test ()", "Czesne", "300.00", "700-A"),
            ("2018-10-03", "Beta Test ()", "Anulowanie rozliczenia", "-300.00", "700-A"),
            ("2018-10-03", "Beta Test ()", "Akademik", "300.00", "700-B"),
            ("2018-10-15", "Alfa Żółć (1001)", "Akademik", "25.00", "700-B"),
            ("2018-10-15", "Alfa Żółć (1001)", "Akademik", "25.00", "700-B"),
            ("2018-10-15", "Alfa Żółć (1001)", "Inne", "50.00", ""),
        ]
    )
    assert got == want
    assert total(rows) == Decimal("912.50")


def test_account_summary(ledger):
    rows = R.account_summary(ledger, PERIOD).collect()
    assert [r.ledger_account for r in rows] == ["700-A", "700-B", "750-I", None]
    assert summary_map(rows) == [("", "50.00"), ("700-A", "540.00"), ("700-B", "350.00"), ("750-I", "12.50")]


def test_account_trace(ledger):
    rows = R.account_trace(ledger, PERIOD, "200-01").collect()
    assert len(rows) == 6
    assert total(rows) == Decimal("712.50")
    by_doc = sorted((r.document_id, r.ledger_account) for r in rows)
    assert by_doc == [(1, "700-A"), (2, None), (6, "PRZEKSIĘGOWANIE!"), (7, "700-B"), (8, "700-B"), (9, None)]
    assert all(r.counterpart_document_id == r.document_id for r in rows)


def test_fee_detail_distinct(ledger):
    rows = R.fee_detail_distinct(ledger, PERIOD).collect()
    assert len(rows) == 6
    assert total(rows) == Decimal("865.00")


def test_detail_with_reposts(ledger):
    rows = R.detail_with_reposts(ledger, PERIOD).collect()
    assert len(rows) == 9
    assert total(rows) == Decimal("1012.50")
    repost = [r for r in rows if r.title == "Przeksięgowanie wpłaty"]
    assert len(repost) == 1 and repost[0].ledger_account is None and repost[0].target_id == 104


def test_detail_extended(ledger):
    rows = R.detail_extended(ledger, PERIOD).collect()
    assert len(rows) == 8
    assert total(rows) == Decimal("912.50")


def test_fee_summary(ledger):
    rows = R.fee_summary(ledger, PERIOD).collect()
    assert [(r.fee_account, f"{r.total:.2f}") for r in rows] == [("700-A", "540.00"), ("700-B", "350.00")]


def test_summary_with_reposts(ledger):
    rows = R.summary_with_reposts(ledger, PERIOD).collect()
    assert summary_map(rows) == [("", "150.00"), ("700-A", "540.00"), ("700-B", "350.00"), ("750-I", "12.50")]
    day = Period("2018-10-03 00:00:00", "2018-10-03 00:00:00")
    assert summary_map(R.summary_with_reposts(ledger, day).collect()) == [("700-A", "0.00"), ("700-B", "300.00")]


def test_reconcile_payments(ledger):
    rows = C.reconcile_payments(ledger, PERIOD).collect()
    got = sorted(
        (r.payment_id, *(f"{r[c]:.2f}" for c in ("received", "allocated", "reposted", "unsettled", "difference")))
        for r in rows
    )
    assert got == [
        (1, "520.00", "512.50", "0.00", "7.50", "0.00"),
        (2, "300.00", "300.00", "0.00", "0.00", "0.00"),
        (3, "200.00", "100.00", "100.00", "0.00", "0.00"),
        (6, "40.00", "40.00", "0.00", "0.00", "0.00"),
        (7, "90.00", "0.00", "0.00", "90.00", "0.00"),
    ]


def test_audit_ledger(ledger):
    rows = C.audit_ledger(ledger).collect()
    assert [(r.check_name, r.key, r.n) for r in rows] == [("target_accounts", 105, 1)]


def test_net_cancellations(ledger):
    rows = {(r.payment_id, r.target_id): r for r in C.net_cancellations(ledger, PERIOD).collect()}
    tuition = rows[(2, 101)]
    assert (tuition.settled, tuition.cancelled, tuition.net, tuition.rows) == (
        Decimal("300.00"),
        Decimal("-300.00"),
        Decimal("0.00"),
        2,
    )
    assert rows[(3, 102)].net == Decimal("50.00") and rows[(3, 102)].rows == 2


def test_policy_control_totals(ledger):
    got = {r.policy: (r.rows, r.total) for r in C.policy_control_totals(ledger, PERIOD).collect()}
    for policy in ("final", "with_reposts", "fees_only"):
        rows = allocations(ledger, PERIOD, policy).collect()
        assert got[policy] == (len(rows), total(rows)), policy


def test_repost_policy_compare(ledger):
    rows = {r.ledger_account: r for r in C.repost_policy_compare(ledger, PERIOD).collect()}
    assert rows[None].final_total == Decimal("50.00")
    assert rows[None].with_reposts_total == Decimal("150.00")
    assert rows[None].reposted == Decimal("100.00")
    assert rows["700-A"].reposted == Decimal("0.00")


def test_payer_statement(ledger):
    rows = {r.payer_account: r for r in C.payer_statement(ledger, PERIOD).collect()}
    assert rows["200-01"].payments == 2
    assert rows["200-01"].received == Decimal("720.00")
    assert rows["200-01"].reposted == Decimal("100.00")


def test_open_payments_and_receipts(ledger):
    open_rows = sorted((r.payment_id, f"{r.unsettled:.2f}") for r in C.open_payments(ledger, PERIOD).collect())
    assert open_rows == [(1, "7.50"), (7, "90.00")]
    days = sorted((r.day.isoformat(), r.payments, f"{r.received:.2f}") for r in C.bank_receipts_by_day(ledger, PERIOD).collect())
    assert days == [
        ("2018-10-01", 1, "520.00"),
        ("2018-10-03", 1, "300.00"),
        ("2018-10-10", 1, "40.00"),
        ("2018-10-12", 1, "90.00"),
        ("2018-10-15", 1, "200.00"),
    ]


def test_title_summary_and_interest(ledger):
    titles = {r.title: (r.rows, f"{r.total:.2f}") for r in C.title_summary(ledger, PERIOD).collect()}
    assert titles["Odsetki od należności"] == (1, "12.50")
    assert titles["Akademik"] == (3, "350.00")
    interest = C.interest_attribution(ledger, PERIOD).collect()
    assert [(r.target_id, r.interest_account, r.title) for r in interest] == [(103, "750-I", "Odsetki od należności")]
    unresolved = C.unresolved_allocations(ledger, PERIOD).collect()
    assert [(r.document_id, r.target_id) for r in unresolved] == [(9, 105)]


def test_monthly_account_summary(ledger):
    rows = C.monthly_account_summary(ledger).collect()
    october = summary_map([r for r in rows if r.month.isoformat() == "2018-10-01"])
    # payment 4 (15 October, 09:30) belongs to the month, so 700-A gains 70.00
    assert october == [("", "50.00"), ("700-A", "610.00"), ("700-B", "350.00"), ("750-I", "12.50")]
