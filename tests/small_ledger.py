"""A small hand-made ledger whose reports were worked out by hand.

Every row is made up for the tests.  Payments 1-7 are bank transfers (5 is
cash); 101-105 are charges.  The period is 2018-10-01 to 2018-10-15.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerflow.config import Period
from ledgerflow.sources import schemas as S
from ledgerflow.sources.tables import Ledger, normalize_blanks

PERIOD = Period("2018-10-01 00:00:00", "2018-10-15 00:00:00")
BANK = "UNI-WPL-WB"


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(text):
    return None if text is None else Decimal(text)


TRANSACTIONS = [
    (1, BANK, "2018-10-01 00:00:00", "200-01", None, "fee and interest"),
    (2, BANK, "2018-10-03 00:00:00", "200-02", None, "cancelled and settled again"),
    (3, BANK, "2018-10-15 00:00:00", "200-01", None, "reposting and repeats"),
    (4, BANK, "2018-10-15 09:30:00", "200-01", None, "after the end bound"),
    (5, "CASH", "2018-10-05 00:00:00", "200-01", None, "not a bank transfer"),
    (6, BANK, "2018-10-10 00:00:00", "200-03", None, "payer without a person"),
    (7, BANK, "2018-10-12 00:00:00", "200-02", None, "never settled"),
    (101, "CHARGE", None, None, 10, "tuition"),
    (102, "CHARGE", None, None, 11, "housing"),
    (103, "CHARGE", None, None, None, "interest"),
    (104, "CHARGE", None, None, None, "reposting target"),
    (105, "CHARGE", None, None, None, "no account"),
]

ENTRIES = [
    (1, 901, "520.00", "Wpłata", "200-01"),
    (2, 902, "300.00", "Wpłata", "200-02"),
    (3, 903, "200.00", "Wpłata", "200-01"),
    (4, 904, "70.00", "Wpłata", "200-01"),
    (5, 905, "80.00", "Wpłata", "200-01"),
    (6, 906, "40.00", "Wpłata", "200-03"),
    (7, 907, "90.00", "Wpłata", "200-02"),
    (103, 800, "-12.50", "Odsetki", "750-I"),
    (1, 1, "-500.00", "Czesne", "200-01"),
    (101, 1, "500.00", "Rozliczenie", "200-01"),
    (1, 2, "-12.50", "Odsetki od należności nr 7", "200-01"),
    (103, 2, "12.50", "Rozliczenie", "200-01"),
    (2, 3, "-300.00", "Czesne", "200-02"),
    (101, 3, "300.00", "Rozliczenie", "200-02"),
    (2, 4, "300.00", "Anulowanie rozliczenia", "200-02"),
    (101, 4, "-300.00", "Anulowanie rozliczenia", "200-02"),
    (2, 5, "-300.00", "Akademik", "200-02"),
    (102, 5, "300.00", "Rozliczenie", "200-02"),
    (3, 6, "-100.00", "Przeksięgowanie wpłaty", "200-01"),
    (104, 6, "100.00", "Przeksięgowanie wpłaty", "200-01"),
    (3, 7, "-25.00", "Akademik", "200-01"),
    (102, 7, "25.00", "Rozliczenie", "200-01"),
    (3, 8, "-25.00", "Akademik", "200-01"),
    (102, 8, "25.00", "Rozliczenie", "200-01"),
    (3, 9, "-50.00", "Inne", "200-01"),
    (105, 9, "50.00", "Rozliczenie", "200-01"),
    (4, 10, "-70.00", "Czesne", "200-01"),
    (101, 10, "70.00", "Rozliczenie", "200-01"),
    (5, 11, "-80.00", "Czesne", "200-01"),
    (101, 11, "80.00", "Rozliczenie", "200-01"),
    (6, 12, "-40.00", "Czesne", "200-03"),
    (101, 12, "40.00", "Rozliczenie", "200-03"),
]

ACCOUNTS = [("200-01", "Konto 1", 1), ("200-02", "Konto 2", 2), ("200-03", "Konto 3", None)]
PERSONS = [(1, "Alfa", "Żółć"), (2, "Beta", "Test")]
STUDENTS = [(1, "1001", "C"), (1, "9001", "L"), (2, "9002", "L")]
FEE_PROPOSALS = [(10, "700-A"), (11, "700-B")]


def build(spark, transactions=None, entries=None, accounts=None, persons=None, students=None, fee_proposals=None) -> Ledger:
    """The ledger as DataFrames, blanks as NULL like the loaders; any table may be replaced."""
    tx = [(a, b, ts(c), d, e, f) for a, b, c, d, e, f in (transactions or TRANSACTIONS)]
    je = [(a, b, money(c), d, e) for a, b, c, d, e in (entries or ENTRIES)]

    def frame(rows, schema):
        return normalize_blanks(spark.createDataFrame(rows, schema))

    return Ledger(
        transactions=frame(tx, S.TRANSACTIONS),
        entries=frame(je, S.ENTRIES),
        accounts=frame(accounts or ACCOUNTS, S.ACCOUNTS),
        persons=frame(persons or PERSONS, S.PERSONS),
        students=frame(students or STUDENTS, S.STUDENTS),
        fee_proposals=frame(fee_proposals or FEE_PROPOSALS, S.FEE_PROPOSALS),
    )


def summary_map(rows):
    """(ledger_account, total) pairs of a summary as sorted text tuples."""
    return sorted((r["ledger_account"] or "", f"{r['total']:.2f}") for r in rows)
