"""The command-line entry point."""

import os
import tempfile

import pytest

from ledgerflow import jobs
from ledgerflow.__main__ import job_names, main
from tests.conftest import data_root
from tests.rows import assert_same_bag


def test_lists_jobs():
    names = job_names()
    assert "account_summary" in names and "period_close" in names


def test_writes_parquet(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "summary")
    source = os.path.join(data_root(), "sf0.001")
    assert main(["account_summary", source, "--out", out, "--format", "parquet"]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0


def test_rejects_unknown_parameter():
    with pytest.raises(SystemExit):
        main(["person_labels", "/nowhere", "--start", "2024-01-01 00:00:00"])


def test_short_dates_and_labels(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-", dir="/tmp"), "summary")
    source = os.path.join(data_root(), "sf0.001")
    params = ["--start", "23/08/01", "--end", "23/09/30", "--labels"]
    assert main(["account_summary", source, *params, "--out", out, "--format", "parquet"]) == 0
    got = spark.read.parquet(out)
    want = jobs.account_summary(spark, source, start="2023-08-01 00:00:00", end="2023-09-30 00:00:00")
    assert got.columns == ["SUMA", "KONTO"]
    assert_same_bag(got.collect(), want.collect())
