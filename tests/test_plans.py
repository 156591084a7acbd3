"""Plans of the reports: built-in operators only, filters at the scan, ordering."""

import os

import pytest

from ledgerflow import jobs
from tests.conftest import data_root

REPORTS = [
    "payment_detail",
    "account_summary",
    "account_trace",
    "fee_detail_distinct",
    "detail_with_reposts",
    "detail_extended",
    "fee_summary",
    "summary_with_reposts",
    "reconcile_payments",
    "policy_control_totals",
    "allocation_account_pair_totals",
    "monthly_account_summary",
    "audit_ledger",
]

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Window"]


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("job", REPORTS)
def test_no_udf_cartesian_or_window(spark, job):
    df = getattr(jobs, job)(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    for word in FORBIDDEN:
        assert word not in text, f"{job}: {word}"


def test_period_reaches_the_scan(spark):
    df = jobs.account_summary(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "GreaterThanOrEqual(paid_at,2023-10-01T00:00)" in text
    assert "LessThanOrEqual(paid_at,2023-10-15T00:00)" in text


def test_scans_read_only_used_columns(spark):
    df = jobs.fee_summary(spark, os.path.join(data_root(), "sf0.001"))
    text = plan_text(df)
    assert "description" not in text
    assert "account_name" not in text


def test_bloom_filter_prunes_entries_for_one_payer(spark):
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1KB",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1GB",
    }
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        text = plan_text(jobs.account_trace(spark, os.path.join(data_root(), "sf0.001")))
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "might_contain" in text


def is_sorted(values):
    key = [(v is None, v) for v in values]
    return key == sorted(key)


@pytest.mark.parametrize(
    "job,col",
    [
        ("payment_detail", "paid_at"),
        ("detail_extended", "paid_at"),
        ("fee_detail_distinct", "paid_at"),
        ("account_summary", "ledger_account"),
        ("summary_with_reposts", "ledger_account"),
        ("fee_summary", "fee_account"),
        ("account_trace", "payer_account"),
    ],
)
def test_report_order(spark, job, col):
    rows = getattr(jobs, job)(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert is_sorted([r[col] for r in rows])


def test_results_do_not_depend_on_partitioning(spark):
    source = os.path.join(data_root(), "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.reconcile_payments(spark, source).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, jobs.reconcile_payments(spark, source).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
