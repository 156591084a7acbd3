"""Random small ledgers.

Every ledger here is made up by the test: a few payments and charges, entries
drawn from the real entry texts and their dirty variants (trailing space, lower
case, empty, NULL), amounts of both signs, zero and NULL, repeated rows, and
documents of one to three entries.
"""

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerflow.config import Period
from ledgerflow.sources import schemas as S

TEXTS = [
    "Wpłata",
    "Czesne",
    "Akademik",
    "Rozliczenie",
    "Rozliczenie ",
    "Anulowanie rozliczenia",
    "anulowanie rozliczenia",
    "Anulowanie transakcji",
    "Przeksięgowanie wpłaty",
    "Odsetki",
    "Odsetki od należności nr 5",
    "",
    None,
]
PERIOD = Period("2024-03-01 00:00:00", "2024-03-10 00:00:00")


def make_ledger(seed: int):
    rnd = random.Random(seed)
    payments = list(range(1, 9))
    charges = list(range(100, 110))
    tx = []
    for p in payments:
        day = dt.datetime(2024, 3, rnd.randint(1, 12), rnd.choice([0, 0, 13]))
        tx.append((p, rnd.choice(["UNI-WPL-WB", "UNI-WPL-WB", "UNI-WPL-KA"]), day, f"200-{p % 3}", None, "x"))
    for c in charges:
        tx.append((c, "UNI-NAL-OPL", None, f"200-{c % 3}", rnd.choice([10, 11, 12, 99, None]), "charge"))
    entries = []
    for doc in range(1, 25):
        for _ in range(rnd.choice([1, 2, 2, 2, 3])):
            txn = rnd.choice(payments + charges + [999])
            credit = rnd.choice([None, Decimal("0.00"), Decimal(rnd.randint(-500, 500)) / 4])
            entries.append((txn, doc, credit, rnd.choice(TEXTS), rnd.choice(["200-1", "750-1", "750-2", ""])))
    entries += rnd.sample(entries, 3)
    fees = [(10, "700-A"), (11, ""), (12, None)]
    accounts = [("200-0", "A", 1), ("200-1", "B", 2), ("200-2", "C", None)]
    persons = [(1, "Alfa", "X"), (2, "Beta", None)]
    students = [(1, "1", "C"), (1, "2", "C"), (2, "3", "c"), (2, "3", "c")]
    return {
        "fin_transactions": (tx, S.TRANSACTIONS),
        "journal_entries": (entries, S.ENTRIES),
        "ledger_accounts": (accounts, S.ACCOUNTS),
        "persons": (persons, S.PERSONS),
        "student_numbers": (students, S.STUDENTS),
        "fee_proposals": (fees, S.FEE_PROPOSALS),
    }


def write_ledger(spark, folder: str, seed: int) -> None:
    for name, (rows, schema) in make_ledger(seed).items():
        table = pa.Table.from_batches(spark.createDataFrame(rows, schema).toArrow().to_batches())
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
