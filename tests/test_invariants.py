"""Relations between reports that must hold on any ledger."""

import os
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerflow import jobs, load_ledger
from ledgerflow.config import FIRST_HALF_OF_OCTOBER, Policy
from ledgerflow.operators import totals as T
from ledgerflow.operators.allocation import allocations, final_rows
from tests.conftest import data_root


def source():
    return os.path.join(data_root(), "odd")


def test_detail_is_a_projection_of_the_wide_detail(spark):
    detail = Counter(map(tuple, jobs.payment_detail(spark, source()).collect()))
    wide = jobs.detail_extended(spark, source()).select("paid_at", "person", "title", "amount", "ledger_account")
    assert detail == Counter(map(tuple, wide.collect()))


def test_final_is_with_reposts_without_reposted_rows(spark):
    led = load_ledger(spark, source())
    a = Counter(map(tuple, allocations(led, FIRST_HALF_OF_OCTOBER, Policy.FINAL).collect()))
    b = Counter(map(tuple, final_rows(allocations(led, FIRST_HALF_OF_OCTOBER, Policy.WITH_REPOSTS)).collect()))
    assert a == b


def test_aggregate_equals_window_then_distinct(spark):
    led = load_ledger(spark, source())
    alloc = allocations(led, FIRST_HALF_OF_OCTOBER, Policy.FINAL)
    w = Window.partitionBy("fee_account", "interest_account")
    windowed = alloc.select(
        F.sum("amount").over(w).alias("total"), F.coalesce("fee_account", "interest_account").alias("ledger_account")
    ).distinct()
    assert Counter(map(tuple, T.pair_summary(alloc).collect())) == Counter(map(tuple, windowed.collect()))


def test_pair_totals_equal_window_totals(spark):
    led = load_ledger(spark, source())
    alloc = allocations(led, FIRST_HALF_OF_OCTOBER, Policy.FINAL).select(
        "payment_id", "document_id", "fee_account", "interest_account", "amount"
    )
    w = Window.partitionBy("fee_account", "interest_account")
    windowed = alloc.withColumn("pair_total", F.sum("amount").over(w))
    assert Counter(map(tuple, T.total_over_account_pair(alloc).collect())) == Counter(map(tuple, windowed.collect()))


def test_summary_total_equals_allocations_total(spark):
    led = load_ledger(spark, source())
    alloc = allocations(led, FIRST_HALF_OF_OCTOBER, Policy.FINAL)
    by_pair = T.grouped_total(alloc, ["fee_account", "interest_account"]).agg(F.sum("total")).first()[0]
    assert by_pair == alloc.agg(F.sum("amount")).first()[0]


def test_net_cancellations_sum_to_allocations(spark):
    net = jobs.net_cancellations(spark, source()).agg(F.sum("net"), F.sum("rows")).first()
    alloc = jobs.allocations(spark, source()).agg(F.sum("amount"), F.count(F.lit(1))).first()
    assert (net[0], net[1]) == (alloc[0], alloc[1])


def test_monthly_summary_covers_every_dated_payment(spark):
    months = jobs.monthly_account_summary(spark, source())
    october = months.filter(F.col("month") == F.lit("2023-10-01").cast("date")).select("total", "ledger_account")
    whole = jobs.account_summary(spark, source(), start="2023-10-01 00:00:00", end="2023-10-31 23:59:59.999999")
    assert Counter(map(tuple, october.collect())) == Counter(map(tuple, whole.collect()))


def test_payer_statement_adds_up_reconciliation(spark):
    rec = jobs.reconcile_payments(spark, source()).agg(F.count(F.lit(1)), F.sum("received"), F.sum("unsettled")).first()
    stm = jobs.payer_statement(spark, source()).agg(F.sum("payments"), F.sum("received"), F.sum("unsettled")).first()
    assert tuple(rec) == tuple(stm)
