"""Hot-key detection and the spread join: same rows as the plain join, hot keys
over several tasks."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.config import AUGUST, AUGUST_TO_SEPTEMBER, FIRST_HALF_OF_OCTOBER, SEPTEMBER, SPONSOR_ACCOUNT
from ledgerflow.operators import joins as J
from ledgerflow.operators.skew import hot_keys, spread_join
from ledgerflow.sources.tables import load_ledger

from .conftest import data_root
from .rows import assert_same_bag


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def skewed(spark):
    # Made-up rows: one key holds most of them, a few are NULL or repeated.
    left = (
        [(i, "hot") for i in range(120)]
        + [(1000 + i, f"k{i % 10}") for i in range(50)]
        + [(2000 + i, None) for i in range(15)]
        + [(7, "hot"), (7, "hot"), (3000, "orphan")]
    )
    right = [("hot", "first"), ("hot", "second"), ("k1", "one"), ("k2", "two"), (None, "null key")]
    l_df = spark.createDataFrame(left, "row_id long, payer_account string")
    r_df = spark.createDataFrame(right, "payer_account string, label string")
    return l_df, r_df


def test_hot_keys_bounded_share(skewed):
    left, _ = skewed
    hot = dict(hot_keys(left, "payer_account", parts=8))
    # 172 non-NULL rows over 8 parts: 21.5 per part; only "hot" (122 rows) exceeds it.
    assert hot == {"hot": 6}


def test_hot_keys_never_more_than_parts(spark):
    df = spark.range(64).select(F.col("id").cast("string").alias("k"))
    assert hot_keys(df, "k", parts=8) == []
    assert len(hot_keys(df.union(df), "k", parts=200)) <= 200


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_plain_join(skewed, how):
    left, right = skewed
    hot = hot_keys(left, "payer_account", parts=8)
    got = spread_join(left, right, "payer_account", how, hot, spread_by=["row_id"])
    want = left.join(right, "payer_account", how)
    cols = ["row_id", "payer_account", "label"]
    assert bag(got.select(cols)) == bag(want.select(cols))


def test_spread_join_without_hot_keys_is_plain(skewed):
    left, right = skewed
    got = spread_join(left, right, "payer_account", "inner", [])
    assert "__spread" not in got.columns
    assert got.count() == left.join(right, "payer_account").count()


def test_spread_join_rejects_outer(skewed):
    left, right = skewed
    with pytest.raises(ValueError):
        spread_join(left, right, "payer_account", "full", [("hot", 4)])


def test_hot_key_rows_reach_several_tasks(spark, skewed):
    left, right = skewed
    keys = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    saved = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        joined = spread_join(left, right, "payer_account", "inner", [("hot", 6)], spread_by=["row_id"])
        parts = joined.where(F.col("payer_account") == "hot").select(F.spark_partition_id().alias("p")).distinct()
        assert parts.count() >= 3
        plain = left.join(right, "payer_account").where(F.col("payer_account") == "hot")
        assert plain.select(F.spark_partition_id()).distinct().count() == 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_payer_join_with_forced_hot_payer(spark):
    ledger = load_ledger(spark, os.path.join(data_root(), "sf0.001"))
    payments = J.payment_rows(ledger.transactions, None)
    top = payments.groupBy("payer_account").count().orderBy(F.desc("count"), "payer_account").first()
    payers = J.payer_rows(ledger.accounts, ledger.persons, ledger.students)
    spread = J.join_payer(payments, payers, [(top["payer_account"], 5)])
    plain = J.join_payer(payments, payers, [])
    cols = ["payment_id", "payer_account", "account_name", "person_id", "last_name", "first_name", "index_no"]
    assert bag(spread.select(cols)) == bag(plain.select(cols))
    # The payer side equals joining account, person and numbers one after another.
    chained = J.join_student(J.join_person(J.join_account(payments, ledger.accounts), ledger.persons), ledger.students)
    assert bag(plain.select(cols)) == bag(chained.select(cols))


@pytest.mark.parametrize(
    "job,period,params",
    [
        ("payment_detail", FIRST_HALF_OF_OCTOBER, {}),
        ("payment_payers", FIRST_HALF_OF_OCTOBER, {}),
        ("detail_with_reposts", AUGUST, {}),
        ("fee_detail_distinct", SEPTEMBER, {}),
        ("fee_summary", AUGUST_TO_SEPTEMBER, {}),
        ("account_trace", AUGUST, {"account": SPONSOR_ACCOUNT}),
    ],
)
def test_reports_with_hot_payers_keep_their_rows(spark, job, period, params):
    # With many shuffle partitions the sponsor's share of payments is above
    # one partition's, so these reports take the spread join.
    source = os.path.join(data_root(), "sf0.001")
    ledger = load_ledger(spark, source)
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")  # no payer has more than all payments
    want = getattr(jobs, job)(spark, source).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        payments = J.payment_rows(ledger.transactions, period)
        if "account" in params:
            payments = payments.where(F.col("payer_account") == params["account"])
        assert J.hot_payers(payments)
        got = getattr(jobs, job)(spark, source).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    assert_same_bag(got, want, job)


def test_shuffle_parts_follows_the_session(spark):
    from ledgerflow.operators.skew import shuffle_parts

    saved = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "24")
        assert shuffle_parts(spark) == 24
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "40")
        assert shuffle_parts(spark) == 40
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        spark.conf.set("spark.sql.shuffle.partitions", saved)


def test_report_rows_take_one_shuffle_on_the_payer(spark):
    source = os.path.join(data_root(), "sf0.001")
    saved = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        plan = jobs.payment_detail(spark, source)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", saved)
    lines = plan.splitlines()
    # The report rows and the payer rows are shuffled once each, by account and spread number.
    assert sum("hashpartitioning(payer_account" in line and "__spread" in line for line in lines) == 2
    assert not any("hashpartitioning(person_id" in line and "__spread" in line for line in lines)
    assert any("Generate explode(sequence(0" in line for line in lines)
