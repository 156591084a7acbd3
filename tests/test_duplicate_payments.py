"""Repeated bank payments on the small ledger, with and without hot groups spread."""

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.plans import controls as C
from tests.small_ledger import BANK, ENTRIES, PERIOD, TRANSACTIONS, build

# Made-up payments added to the small ledger (its own payments repeat nothing).
EXTRA_TRANSACTIONS = [
    (11, BANK, "2018-10-02 00:00:00", "200-01", None, "first"),
    (12, BANK, "2018-10-02 14:00:00", "200-01", None, "same payer, day and amount"),
    (13, BANK, "2018-10-02 08:00:00", "200-01", None, "same amount in two receipts"),
    (14, BANK, "2018-10-03 00:00:00", "200-01", None, "next day"),
    (15, BANK, "2018-10-02 00:00:00", None, None, "no payer account"),
    (16, BANK, "2018-10-02 00:00:00", "200-02", None, "other payer"),
    (20, BANK, "2018-10-06 00:00:00", "200-04", None, "receipt row repeated"),
    (21, BANK, "2018-10-06 10:00:00", "200-04", None, "one receipt"),
    (22, BANK, "2018-10-07 00:00:00", "200-05", None, "zero receipt"),
    (23, BANK, "2018-10-07 00:00:00", "200-05", None, "zero receipt"),
    (24, BANK, "2018-10-02 00:00:00", "200-01", None, "cancelled transaction"),
]
EXTRA_ENTRIES = [
    (11, 911, "100.00", "Wpłata", "200-01"),
    (12, 912, "100.00", "Wpłata", "200-01"),
    (13, 913, "60.00", "Wpłata", "200-01"),
    (13, 914, "40.00", "Wpłata", "200-01"),
    (14, 915, "100.00", "Wpłata", "200-01"),
    (15, 916, "100.00", "Wpłata", None),
    (16, 917, "100.00", "Wpłata", "200-02"),
    (20, 920, "50.00", "Wpłata", "200-04"),
    (20, 920, "50.00", "Wpłata", "200-04"),
    (21, 921, "100.00", "Wpłata", "200-04"),
    (22, 922, "0.00", "Wpłata", "200-05"),
    (23, 923, "0.00", "Wpłata", "200-05"),
    (24, 924, "100.00", "Anulowanie transakcji", "200-01"),
]


def day(text):
    return dt.date.fromisoformat(text)


def at(text):
    return dt.datetime.fromisoformat(text)


EXPECTED = sorted(
    [
        ("200-01", day("2018-10-02"), Decimal("100.00"), 11, at("2018-10-02 00:00:00"), 3),
        ("200-01", day("2018-10-02"), Decimal("100.00"), 12, at("2018-10-02 14:00:00"), 3),
        ("200-01", day("2018-10-02"), Decimal("100.00"), 13, at("2018-10-02 08:00:00"), 3),
        ("200-04", day("2018-10-06"), Decimal("100.00"), 20, at("2018-10-06 00:00:00"), 2),
        ("200-04", day("2018-10-06"), Decimal("100.00"), 21, at("2018-10-06 10:00:00"), 2),
    ]
)


@pytest.mark.parametrize("parts", ["8", "64"])
def test_duplicate_payments(spark, parts):
    ledger = build(spark, transactions=TRANSACTIONS + EXTRA_TRANSACTIONS, entries=ENTRIES + EXTRA_ENTRIES)
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        df = C.duplicate_payments(ledger, PERIOD)
        assert df.columns == ["payer_account", "day", "received", "payment_id", "paid_at", "copies"]
        got = sorted(tuple(r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert got == EXPECTED
