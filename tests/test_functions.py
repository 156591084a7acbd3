"""Column expressions and labels."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerflow.functions import labelled, project_labels
from ledgerflow.functions.expressions import (
    blank_to_null,
    first_chars,
    flag_repost,
    has_prefix,
    normalize_title,
    parse_short_date,
    person_label,
    resolve_account,
)
from ledgerflow.functions.labels import labelled_column
from ledgerflow.plans import reports as R
from tests.small_ledger import PERIOD, build


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_short_dates(spark):
    got = one(spark, parse_short_date("d"), [("18/10/01",), ("49/01/31",), ("50/12/31",), ("98/02/28",), (None,)], "d string")
    assert got == [dt.date(2018, 10, 1), dt.date(2049, 1, 31), dt.date(1950, 12, 31), dt.date(1998, 2, 28), None]


def test_title_and_prefix(spark):
    rows = [("Odsetki od należności nr 17",), ("Odsetki",), ("odsetki od należności nr 1",), (None,)]
    assert one(spark, normalize_title("t"), rows, "t string") == ["Odsetki od należności", "Odsetki", "odsetki od należności nr 1", None]
    assert one(spark, has_prefix("t", "Odsetki"), rows, "t string") == [True, True, False, None]
    assert one(spark, first_chars("t", 7), rows, "t string") == ["Odsetki", "Odsetki", "odsetki", None]


def test_accounts_and_flags(spark):
    rows = [("a", "i", "Czesne"), (None, "i", "Przeksięgowanie wpłaty"), (None, None, None)]
    schema = "f string, i string, s string"
    assert one(spark, resolve_account("f", "i"), rows, schema) == ["a", "i", None]
    assert one(spark, flag_repost("s", "f"), rows, schema) == ["a", "PRZEKSIĘGOWANIE!", None]


def test_person_label_and_blanks(spark):
    rows = [("Alfa", "Żółć", "1001"), ("Beta", None, None), ("", "x", "")]
    schema = "l string, f string, n string"
    assert one(spark, person_label("l", "f", "n"), rows, schema) == ["Alfa Żółć (1001)", "Beta  ()", " x ()"]
    assert one(spark, blank_to_null("n"), rows, schema) == ["1001", None, None]


def test_labels(spark):
    df = labelled(R.account_trace(build(spark), PERIOD, "200-01"), "account_trace")
    assert "DD.MA" in df.columns and "DOKKS_ID" in df.columns
    assert df.select(F.sum(labelled_column(df, "DD.MA"))).first()[0] is not None
    renamed = project_labels(R.payment_detail(build(spark), PERIOD), {"title": "TYTUŁ", "person": "OSOBA"})
    assert renamed.columns == ["paid_at", "OSOBA", "TYTUŁ", "amount", "ledger_account"]
