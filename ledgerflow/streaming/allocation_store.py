"""A stored FINAL allocation table kept current as journal entries arrive.

Journal entries arrive in batches, each with an id that grows.  The store keeps

    settings/                        period and number of buckets it was made with
    entries/bucket=<b>/batch=<id>/   every entry, by the bucket of its document
    interest/batch=<id>/             the interest entries again, for the interest join
    allocations/batch=<id>/          the rows of the documents that the batch touched
    compacted/through=<id>/          the whole table as it was after a batch

``apply(batch, id)``

1. stores the batch, replacing what the same batch id stored before;
2. picks the stored entries of documents in which a payment of the period is spent, since
   only these have rows;
3. finds the touched documents among them: those of the batch, and those with an entry of
   a transaction that got an interest entry in the batch (it may change their account);
4. computes the allocations of these documents from all their stored entries and writes
   them to the batch's own folder.

The tables are filtered where they are read, so a batch shuffles rows in proportion to the
period's payments, not to the entries stored so far.

A document's rows in the table are those of the latest batch that touched it.  Adding
entries never removes a (spend, counterpart) pair, so a document that had rows has rows
in every later batch that touches it.  A small batch therefore writes only its own
documents and those its interest entries affect; no stored row is rewritten.

Restarts: all steps depend on stored entries alone and replace the folders of their
own batch, so a batch applied again, or again after a stop at any point, leaves the same
table.  After the last batch the table equals ``allocations`` over all entries.

``compact()`` writes the whole table once, so that later reads skip the older batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, LedgerRules, Period, Policy
from ledgerflow.operators import joins as J
from ledgerflow.operators import predicates as P
from ledgerflow.operators.allocation import ALLOCATION_COLUMNS, allocations
from ledgerflow.sources import schemas as S
from ledgerflow.sources.tables import Ledger

ENTRY_COLUMNS = [f.name for f in S.ENTRIES.fields]
SETTINGS = "buckets int, start string, end string"


def document_bucket(buckets: int, column: str = "document_id") -> Column:
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets))


class AllocationStore:
    """FINAL allocations of ``period`` stored under ``root``, merged per document.

    A store is opened again with the same period and number of buckets; other ones are
    refused, since the stored entries could not be found or would mix two periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        transactions: DataFrame,
        fee_proposals: DataFrame,
        period: Period,
        rules: LedgerRules = DEFAULT_RULES,
        buckets: int = 64,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.transactions = transactions
        self.fee_proposals = fee_proposals
        self.period = period
        self.rules = rules
        self.buckets = buckets
        self._check_settings()

    def _exists(self, name: str) -> bool:
        """Whether a write to the folder ``name`` of the store was ever finished."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).exists(path)

    def _check_settings(self) -> None:
        now = (self.buckets, self.period.start, self.period.end)
        if not self._exists("settings/_SUCCESS"):
            self.spark.createDataFrame([now], SETTINGS).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/settings")
        made = tuple(self.spark.read.schema(SETTINGS).parquet(f"{self.root}/settings").first())
        if made != now:
            raise ValueError(f"{self.root} was made with (buckets, start, end) = {made}, not {now}")

    def _entries(self, name: str, extra: str) -> DataFrame:
        """Stored entries with their partition columns; none before the first batch."""
        schema = S.ENTRIES.simpleString()[7:-1] + extra
        if not self._exists(name):
            return self.spark.createDataFrame([], schema.replace(":", " "))
        return self.spark.read.schema(schema.replace(":", " ")).parquet(f"{self.root}/{name}")

    def stored_entries(self) -> DataFrame:
        """All entries applied so far (a bag, as the journal is)."""
        return self._entries("entries", ",bucket:int,batch:bigint").select(*ENTRY_COLUMNS)

    def _ledger(self, entries: DataFrame) -> Ledger:
        return Ledger(transactions=self.transactions, entries=entries, fee_proposals=self.fee_proposals)

    def _compacted_through(self) -> int | None:
        """The last batch in the newest finished whole table."""
        if not self._exists("compactions"):
            return None
        return self.spark.read.schema("through bigint").parquet(f"{self.root}/compactions").agg(F.max("through")).first()[0]

    def table(self) -> DataFrame:
        """The stored allocation rows, with the columns of ``allocations``."""
        shape = allocations(self._ledger(self.spark.createDataFrame([], S.ENTRIES)), self.period, Policy.FINAL, self.rules).schema
        rows = self.spark.createDataFrame([], shape).withColumn("batch", F.lit(0).cast("bigint"))
        through = self._compacted_through()
        if self._exists("allocations"):
            stored = self.spark.read.schema(rows.schema).parquet(f"{self.root}/allocations")
            rows = stored if through is None else stored.where(F.col("batch") > through)
        if through is not None:
            whole = self.spark.read.schema(shape).parquet(f"{self.root}/compacted/through={through}")
            rows = rows.unionByName(whole.withColumn("batch", F.lit(through).cast("bigint")))
        latest = rows.groupBy("document_id").agg(F.max("batch").alias("batch"))
        return rows.join(latest, ["document_id", "batch"], "left_semi").select(*ALLOCATION_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of journal entries; applying it again changes nothing."""
        batch_id, kept = int(batch_id), []

        def keep(df: DataFrame) -> DataFrame:
            kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
            return kept[-1]

        try:
            batch = keep(batch.select(*ENTRY_COLUMNS))
            (
                batch.withColumns({"bucket": document_bucket(self.buckets), "batch": F.lit(batch_id)})
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("bucket", "batch")
                .parquet(f"{self.root}/entries")
            )
            P.interest_entries(batch, self.rules).write.mode("overwrite").parquet(f"{self.root}/interest/batch={batch_id}")

            stored = self.stored_entries()
            payments = keep(J.payment_rows(self.transactions, self.period, self.rules).select(F.col("payment_id").alias("txn_id")))
            spends = J.with_keys(P.spend_entries(stored, self.rules), payments)
            spent_in = keep(spends.select("document_id").distinct())
            entries = keep(J.with_keys(stored, spent_in))

            # Looked up among the stored entries, not in the allocation table, which a stop may have left behind.
            interest = P.interest_entries(batch, self.rules).select("txn_id")
            affected = entries.join(interest, "txn_id", "left_semi").select("document_id")
            touched = J.with_keys(batch.select("document_id"), spent_in).unionByName(affected).distinct()
            entries = keep(entries.join(touched, "document_id", "left_semi").select(*ENTRY_COLUMNS))

            ids = keep(entries.select("txn_id").distinct())
            transactions = keep(J.with_keys(self.transactions, ids))
            proposals = keep(transactions.select("proposal_id").where("proposal_id is not null").distinct())
            ledger = Ledger(transactions=transactions, entries=entries, fee_proposals=J.with_keys(self.fee_proposals, proposals))
            interest = J.with_keys(self._entries("interest", ",batch:bigint").select(*ENTRY_COLUMNS), ids)
            rows = allocations(ledger, self.period, Policy.FINAL, self.rules, interest_source=interest)
            rows.write.mode("overwrite").parquet(f"{self.root}/allocations/batch={batch_id}")
        finally:
            for df in kept:
                df.unpersist()

    def compact(self) -> None:
        """Write the whole table anew; reads then skip the batches it holds.

        It counts only once it is complete, and older files stay where they are.  Do not
        run it while a batch is being applied, nor replay an older batch than the last.
        """
        if not self._exists("allocations"):
            return
        last = self.spark.read.parquet(f"{self.root}/allocations").agg(F.max("batch")).first()[0]
        if last is None or last == self._compacted_through():
            return
        self.table().write.mode("overwrite").parquet(f"{self.root}/compacted/through={last}")
        self.spark.createDataFrame([(last,)], "through bigint").coalesce(1).write.mode("append").parquet(f"{self.root}/compactions")
