"""The account summary of a period, kept current while journal entries stream in.

Journal entries are read as a file stream (any order, any batching); each
micro-batch is merged into an ``AllocationStore`` by ``foreachBatch``.  There
is no watermark: an entry that arrives months late still updates its
document, and the summary is recomputed from the stored allocations,
so the result after the stream equals the batch ``account_summary``.

Restarts: the stream's checkpoint records which files each micro-batch read;
after a stop the last unfinished micro-batch is replayed with the same id and
the same files, and ``AllocationStore.apply`` is idempotent per id, so no entry
is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.config import DEFAULT_RULES, LedgerRules, Period
from ledgerflow.operators import totals as T
from ledgerflow.sources import schemas as S
from ledgerflow.sources.tables import normalize_blanks
from ledgerflow.streaming.allocation_store import AllocationStore


def _entry_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(S.ENTRIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return normalize_blanks(reader.parquet(source))


def start_account_summary_stream(
    spark: SparkSession,
    source: str,
    store: AllocationStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = "1 minute",
) -> StreamingQuery:
    """Start merging the journal entries arriving under ``source`` into ``store``.

    With ``processing_time=None`` the query reads what is there and stops
    (available-now trigger).  The current summary is ``summary(store)``.
    """
    writer = (
        _entry_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(store.apply)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if processing_time is None else writer.trigger(processingTime=processing_time)
    return writer.start()


def summary(store: AllocationStore) -> DataFrame:
    """The account summary over the stored allocations."""
    return T.sort_by_ledger_account(T.pair_summary(store.table()))


def run_account_summary_stream(
    spark: SparkSession,
    source: str,
    transactions: DataFrame,
    fee_proposals: DataFrame,
    period: Period,
    state: str,
    rules: LedgerRules = DEFAULT_RULES,
    max_files_per_trigger: int | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Read all journal entries available under ``source`` as a stream, then
    return the period's account summary.

    ``state`` holds the stored entries and allocations and the stream's
    checkpoint; running again with the same ``state`` resumes where the last
    run stopped and reads only new files.
    """
    store = AllocationStore(spark, f"{state}/store", transactions, fee_proposals, period, rules, buckets)
    query = start_account_summary_stream(
        spark, source, store, f"{state}/stream-checkpoint", max_files_per_trigger, processing_time=None
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return summary(store)
