"""Operators used inside the reports, on the small hand-made ledger."""

from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerflow.config import Policy
from ledgerflow.operators import joins as J
from ledgerflow.operators import predicates as P
from ledgerflow.operators.allocation import allocations, apply_repost_policy, attribute_interest
from ledgerflow.operators.folding import fold_allocations, spend_rows_of
from tests.small_ledger import PERIOD, build


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_repost_modes(spark):
    led = build(spark)
    with_reposts = allocations(led, PERIOD, Policy.WITH_REPOSTS)
    assert bag(apply_repost_policy(with_reposts, "exclude")) == bag(allocations(led, PERIOD, Policy.FINAL))
    assert bag(apply_repost_policy(with_reposts, "include")) == bag(with_reposts)
    flagged = apply_repost_policy(with_reposts, "flag").filter(F.col("document_id") == 6).first()
    assert flagged.ledger_account == "PRZEKSIĘGOWANIE!"


def test_attribute_interest(spark):
    led = build(spark)
    pairs = J.join_target(
        J.join_counterparts(J.join_spends(J.payment_rows(led.transactions, PERIOD), led.entries), led.entries, Policy.FINAL),
        led.transactions,
    )
    pairs = J.join_fee_optional(pairs, led.fee_proposals)
    rows = {r.document_id: r for r in attribute_interest(pairs, led.entries).collect()}
    assert rows[2].title == "Odsetki od należności"
    assert rows[2].interest_account == "750-I" and rows[2].ledger_account == "750-I"
    assert rows[1].ledger_account == "700-A" and rows[1].interest_account is None


def test_fold_equals_rows(spark):
    led = build(spark)
    pay = J.payment_rows(led.transactions, PERIOD)
    for policy in (Policy.FINAL, Policy.WITH_REPOSTS, Policy.FEES_ONLY):
        folded = fold_allocations(spend_rows_of(pay, led), led, policy)
        rows = allocations(led, PERIOD, policy).groupBy("fee_account", "interest_account").agg(
            F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total")
        )
        assert bag(folded.select("fee_account", "interest_account", "rows", "total")) == bag(rows), policy


def test_fold_with_charge_and_sign_keys_equals_rows(spark):
    led = build(spark)
    pay = J.payment_rows(led.transactions, PERIOD)
    folded = fold_allocations(
        spend_rows_of(pay, led, payment_id=F.col("payment_id")),
        led,
        Policy.FINAL,
        counterpart_keys={"positive": F.col("amount") > 0},
        target_columns={"charge_id": "txn_id", "charge_account": "account_symbol"},
    )
    keys = ["payment_id", "positive", "charge_id", "charge_account", "fee_account", "interest_account"]
    charges = led.transactions.select(
        F.col("txn_id").alias("target_id"), F.col("account_symbol").alias("charge_account")
    )
    rows = (
        allocations(led, PERIOD, Policy.FINAL)
        .join(charges, "target_id")
        .withColumns({"positive": F.col("amount") > 0, "charge_id": F.col("target_id")})
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total"))
    )
    assert bag(folded.select(*keys, "rows", "total")) == bag(rows.select(*keys, "rows", "total"))


def test_role_filters(spark):
    led = build(spark)
    spends = P.spend_entries(led.entries).collect()
    assert all(r.credit < 0 or r.entry_text.startswith("Anulowanie") for r in spends)
    final = {(r.txn_id, r.document_id) for r in P.counterparts_final(led.entries).collect()}
    reposts = {(r.txn_id, r.document_id) for r in P.counterparts_trace(led.entries).collect()}
    assert reposts - final == {(104, 6)}
    assert [r.txn_id for r in P.interest_entries(led.entries).collect()] == [103]
    assert P.students_of_type(led.students).count() == 1
    assert sum(r.credit for r in P.in_period(J.payment_rows(led.transactions, None), PERIOD).join(
        led.entries.select(F.col("txn_id").alias("payment_id"), "credit", "entry_text"), "payment_id"
    ).filter(F.col("entry_text") == "Wpłata").collect()) == Decimal("1150.00")
