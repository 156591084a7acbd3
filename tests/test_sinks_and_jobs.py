"""TSV export, curated ingest and period close."""

import glob
import os
import tempfile
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.config import Period
from ledgerflow.plans import maintenance as M
from ledgerflow.sinks.tables import period_key, read_period
from ledgerflow.sinks.tsv import export_tsv, read_tsv
from ledgerflow.sources import schemas as S
from ledgerflow.sources.tables import SchemaMismatch, check_files, read_table
from tests.conftest import data_root
from tests.small_ledger import PERIOD, build


def new_dir():
    return tempfile.mkdtemp(prefix="ledgerflow-test-", dir="/tmp")


def test_tsv_round_trip(spark):
    # made-up summary rows: a Polish label with a tab in it, a negative total, a NULL account
    rows = [(Decimal("540.00"), "700-A"), (Decimal("-0.50"), "Żółć\tkonto"), (Decimal("12.50"), None)]
    df = spark.createDataFrame(rows, M.SUMMARY_SCHEMA)
    path = os.path.join(new_dir(), "out")
    export_tsv(df.coalesce(1), path)
    back = read_tsv(spark, path, M.SUMMARY_SCHEMA).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)
    (part,) = glob.glob(os.path.join(path, "part-*"))
    with open(part, encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "total\tledger_account"
    assert "540.00\t700-A" in lines
    assert "12.50\t" in lines


def test_tsv_round_trip_over_several_files(spark):
    # made-up summary rows spread over three partitions, so three files with a header each
    rows = [(Decimal(f"{i}.25"), f"703-{i:02d}") for i in range(30)] + [(Decimal("-3.00"), None)]
    df = spark.createDataFrame(rows, M.SUMMARY_SCHEMA).repartition(3)
    path = os.path.join(new_dir(), "out")
    export_tsv(df, path)
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 3
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == "total\tledger_account"
    back = read_tsv(spark, path, M.SUMMARY_SCHEMA).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_export_never_replaces(spark):
    df = spark.createDataFrame([(Decimal("1.00"), "x")], M.SUMMARY_SCHEMA)
    path = os.path.join(new_dir(), "out")
    export_tsv(df, path)
    with pytest.raises(Exception):
        export_tsv(df, path)


def test_report_export_matches_summary(spark):
    source = os.path.join(data_root(), "sf0.001")
    back = jobs.report_export_tsv(spark, source, output_dir=new_dir()).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, jobs.account_summary(spark, source).collect()), key=str)


def test_ingest_counts_and_blanks(spark):
    source = os.path.join(data_root(), "odd")
    out = new_dir()
    counts = {r.table_name: r.rows for r in jobs.ledger_ingest(spark, source, output_dir=out).collect()}
    for name in S.SCHEMAS:
        assert counts[name] == spark.read.parquet(f"{source}/{name}.parquet").count()
    (run,) = os.listdir(out)
    fees = spark.read.parquet(f"{out}/{run}/fee_proposals")
    assert fees.filter(F.col("account_symbol") == "").count() == 0
    raw = spark.read.parquet(f"{source}/fee_proposals.parquet")
    assert fees.filter(F.col("account_symbol").isNull()).count() == raw.filter(
        F.col("account_symbol").isNull() | (F.col("account_symbol") == "")
    ).count()


def test_schema_mismatch_fails(spark):
    # a made-up fee_proposals table whose key is stored as text
    path = os.path.join(new_dir(), "bad.parquet")
    spark.createDataFrame([("1", "x")], "proposal_id string, account_symbol string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, S.FEE_PROPOSALS)


def test_one_deviating_file_fails_every_time(spark):
    # a made-up table of two files, one of which lacks a column
    path = os.path.join(new_dir(), "fee proposals.parquet")
    spark.createDataFrame([(1, "x")], S.FEE_PROPOSALS).write.parquet(path)
    check_files(spark, path, S.FEE_PROPOSALS)
    spark.createDataFrame([(2,)], "proposal_id bigint").write.mode("append").parquet(path)
    for _ in range(2):
        with pytest.raises(SchemaMismatch, match="account_symbol"):
            check_files(spark, path, S.FEE_PROPOSALS)


def test_period_close_reruns_and_periods(spark):
    led = build(spark)
    out = new_dir()
    first = sorted(map(tuple, M.close_period(spark, led, PERIOD, out).collect()), key=str)
    other = Period("2018-10-03 00:00:00", "2018-10-03 00:00:00")
    M.close_period(spark, led, other, out)
    again = sorted(map(tuple, M.close_period(spark, led, PERIOD, out).collect()), key=str)
    assert first == again
    assert spark.read.parquet(f"{out}/payment_detail").where(F.col("period") == period_key(PERIOD)).count() == 8
    assert read_period(spark, f"{out}/account_summary", PERIOD, M.SUMMARY_SCHEMA).count() == 4
    assert read_period(spark, f"{out}/account_summary", other, M.SUMMARY_SCHEMA).count() == 2
    assert spark.read.parquet(f"{out}/payment_detail").select("period").distinct().count() == 2
    assert sorted(map(tuple, read_tsv(spark, f"{out}/summary_tsv/{period_key(PERIOD)}", M.SUMMARY_SCHEMA).collect()), key=str) == first
    assert read_tsv(spark, f"{out}/summary_tsv/*", M.SUMMARY_SCHEMA).count() == 6  # 4 rows and 2, each once


def test_period_close_replaces_rows_by_none(spark):
    led, out = build(spark), new_dir()
    assert M.close_period(spark, led, PERIOD, out).count() == 4
    emptied = replace(led, entries=led.entries.limit(0))
    assert M.close_period(spark, emptied, PERIOD, out).collect() == []
    assert spark.read.parquet(f"{out}/payment_detail").count() == 0


def test_period_close_of_an_empty_period_in_a_new_folder(spark):
    empty = Period("1990-01-01 00:00:00", "1990-01-02 00:00:00")
    assert M.close_period(spark, build(spark), empty, new_dir()).collect() == []


def test_period_keys_tell_periods_apart():
    day = period_key(Period("2018-10-01", "2018-10-02"))
    assert day == period_key(Period("2018-10-01 00:00:00", "2018-10-02 00:00:00.000000"))
    assert day != period_key(Period("2018-10-01", "2018-10-02 00:00:00.5"))


def test_tsv_keeps_texts_unchanged(spark):
    # made-up accounts with every kind of character that a text format may treat specially
    texts = [" 700-A ", 'say "so"', 'end\\"', "tab\there", "line\nbreak", "\\", "'", "#1"]
    df = spark.createDataFrame([(Decimal("1.00"), t) for t in texts], M.SUMMARY_SCHEMA)
    path = os.path.join(new_dir(), "out")
    export_tsv(df, path)
    assert sorted(r.ledger_account for r in read_tsv(spark, path, M.SUMMARY_SCHEMA).collect()) == sorted(texts)
