"""The stored allocation table, merged batch by batch."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerflow.config import Period
from ledgerflow.operators import joins, predicates
from ledgerflow.operators import totals as T
from ledgerflow.operators.allocation import allocations
from ledgerflow.streaming import allocation_store
from ledgerflow.streaming.account_summary import run_account_summary_stream
from ledgerflow.streaming.allocation_store import AllocationStore
from tests.small_ledger import PERIOD, build


def bag(df):
    return Counter(map(tuple, df.collect()))


def new_root():
    return tempfile.mkdtemp(prefix="store-", dir="/tmp")


def store_for(spark, led, root, buckets=4):
    return AllocationStore(spark, root, led.transactions, led.fee_proposals, PERIOD, buckets=buckets)


@pytest.fixture(scope="module")
def led(spark):
    return build(spark)


@pytest.fixture(scope="module")
def want(led):
    return bag(allocations(led, PERIOD))


def test_batches_in_any_order_give_allocations(spark, led, want):
    # interest entries and counterparts arrive before and after their spends
    batches = led.entries.randomSplit([1.0, 1.0, 1.0], seed=5)
    store = store_for(spark, led, new_root())
    assert store.table().collect() == []
    for i, b in enumerate(reversed(batches)):
        store.apply(b, i)
    assert bag(store.table()) == want
    store.apply(batches[0], 2)
    assert bag(store.table()) == want


def test_a_batch_writes_only_the_documents_it_touches(spark, led, want):
    late = (led.entries.entry_text == "Odsetki") | (led.entries.document_id == 7)
    store = store_for(spark, led, new_root())
    store.apply(led.entries.where(~late), 0)
    store.apply(led.entries.where(late), 1)
    written = spark.read.parquet(f"{store.root}/allocations").where("batch = 1").select("document_id").distinct()
    # document 7 itself, and document 2, whose charge got its interest entry
    assert {r.document_id for r in written.collect()} == {2, 7}
    assert bag(store.table()) == want


def test_only_documents_that_spend_payments_of_the_period_are_traced(spark, led, monkeypatch):
    traced = []

    def noted(ledger, *args, **kwargs):
        traced.append({r.document_id for r in ledger.entries.collect()})
        return allocations(ledger, *args, **kwargs)

    monkeypatch.setattr(allocation_store, "allocations", noted)
    store_for(spark, led, new_root()).apply(led.entries, 0)
    spends = predicates.spend_entries(led.entries)
    spent_in = {r.document_id for r in spends.join(joins.payment_rows(led.transactions, PERIOD), spends.txn_id == F.col("payment_id")).collect()}
    assert traced == [spent_in] and led.entries.select("document_id").distinct().count() > len(spent_in) > 0


def test_rows_with_keys_are_the_same_with_many_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "id long, name string")
    keys = spark.createDataFrame([(1,), (1,), (None,), (3,)], "id long")
    for most in (0, 10):
        assert sorted(map(tuple, joins.with_keys(rows, keys, most).collect())) == [(1, "a"), (1, "a")]


class Stop(Exception):
    pass


@pytest.mark.parametrize("stopped_write", range(3))
def test_replay_after_a_stop_gives_the_full_table(spark, led, want, monkeypatch, stopped_write):
    from pyspark.sql import DataFrameWriter

    interest = led.entries.entry_text == "Odsetki"
    store, write, seen = store_for(spark, led, new_root()), DataFrameWriter.parquet, []

    def stop_at(writer, path, *args, **kwargs):
        seen.append(path)
        if len(seen) == stopped_write + 1:
            raise Stop
        write(writer, path, *args, **kwargs)

    store.apply(led.entries.where(~interest), 0)
    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stop_at)
        with pytest.raises(Stop):
            store.apply(led.entries.where(interest), 1)
    restarted = store_for(spark, led, store.root)
    restarted.apply(led.entries.where(interest), 1)
    assert bag(restarted.table()) == want


def test_compaction_keeps_the_table(spark, led, want):
    first, second, third = led.entries.randomSplit([1.0, 1.0, 1.0], seed=9)
    store = store_for(spark, led, new_root())
    store.compact()
    store.apply(first, 0)
    store.apply(second, 1)
    before = bag(store.table())
    store.compact()
    store.compact()
    assert bag(store.table()) == before and os.listdir(f"{store.root}/compacted") == ["through=1"]
    store.apply(third, 2)
    assert bag(store.table()) == want
    store.compact()
    assert bag(store.table()) == want


def test_other_settings_are_refused(spark, led):
    store = store_for(spark, led, new_root())
    with pytest.raises(ValueError, match="buckets"):
        store_for(spark, led, store.root, buckets=5)
    with pytest.raises(ValueError):
        AllocationStore(spark, store.root, led.transactions, led.fee_proposals, Period("2018-10-02", "2018-10-03"), buckets=4)


def test_stream_resumes_without_double_counting(spark, led, want):
    root = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    incoming = f"{root}/incoming"
    first, second = led.entries.randomSplit([1.0, 1.0], seed=3)
    first.repartition(3).write.mode("append").parquet(incoming)

    def run():
        return run_account_summary_stream(
            spark, incoming, led.transactions, led.fee_proposals, PERIOD, f"{root}/state", max_files_per_trigger=1, buckets=4
        )

    run()
    second.repartition(2).write.mode("append").parquet(incoming)
    run()
    assert bag(run()) == bag(T.pair_summary(allocations(led, PERIOD)))
