"""Jobs that write: curated tables, period close and the TSV export."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.config import DEFAULT_RULES, LedgerRules, Period, Policy
from ledgerflow.functions.expressions import normalize_title
from ledgerflow.operators import joins as J
from ledgerflow.operators import totals as TT
from ledgerflow.operators.allocation import allocations
from ledgerflow.plans.reports import with_payer
from ledgerflow.sinks.tables import period_key, read_period, write_period
from ledgerflow.sinks.tsv import export_tsv, read_tsv
from ledgerflow.sources.schemas import MONEY_SUM, SCHEMAS
from ledgerflow.sources.tables import Ledger, check_files, read_table

SUMMARY_SCHEMA = T.StructType(
    [T.StructField("total", MONEY_SUM), T.StructField("ledger_account", T.StringType())]
)


def ingest_tables(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Read the six raw tables with their declared schemas and write curated copies.

    The schema of every file is checked first, on each run; a missing column or
    another type stops the job before anything is written.  Empty strings become NULL,
    nothing else changes.  ``target`` is a new folder; the result counts the
    rows of each written table from the written files.
    """
    paths = {name: f"{source.rstrip('/')}/{name}.parquet" for name in SCHEMAS}
    for name, path in paths.items():
        check_files(spark, path, SCHEMAS[name])
    tables = {name: read_table(spark, path, SCHEMAS[name], check=False) for name, path in paths.items()}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{target}/{name}")
    counts = [
        spark.read.schema(SCHEMAS[name]).parquet(f"{target}/{name}")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "rows")
        for name in tables
    ]
    return reduce(DataFrame.unionByName, counts)


# Copies of one row that a single task writes.
_COPIES = 10_000


def _repeated(df: DataFrame, times: str) -> DataFrame:
    """Each row ``times`` times.  A row with very many copies is spread over several tasks."""
    few = df.where(F.col(times) <= _COPIES)
    many = df.where(F.col(times) > _COPIES).withColumn(
        "__part", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / _COPIES).cast("int")))
    )
    many = many.repartition("__part", "document_id").withColumn(times, F.least(F.lit(_COPIES), F.col(times) - F.col("__part") * _COPIES))
    rows = few.unionByName(many.drop("__part"))
    return rows.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col(times).cast("int")))).drop("__copy", times)


def repair_journal(spark: SparkSession, ledger: Ledger, target: str, rules: LedgerRules = DEFAULT_RULES) -> DataFrame:
    """Split the journal into entries the reports can use and entries they cannot.

    An entry is set aside in ``<target>/quarantine`` for the first reason that holds:
    ``no_transaction`` (its transaction does not exist), ``no_amount``, or ``repeated``
    (all but one of several equal rows).  The others make ``<target>/journal``.  There, a
    text that differs from one of the texts with a meaning only in case or white space is
    replaced by that text.  ``target`` is a new folder; both tables together have as many
    rows as the journal.

    Returns a row for each entry set aside or repaired, read from what was written.
    Equal rows are counted before anything else, so a row repeated millions of times
    moves as one.
    """
    meant = [rules.cancel_text, rules.cancel_transaction_text, rules.repost_text, rules.interest_text]
    plain = F.lower(F.trim(F.regexp_replace("entry_text", r"(?U)\s+", " ")))
    repaired = F.coalesce(*[F.when(plain == text.lower(), F.lit(text)) for text in meant], F.col("entry_text"))
    columns = [f.name for f in SCHEMAS["journal_entries"].fields]
    known = ledger.transactions.select("txn_id", F.lit(True).alias("known"))
    counted = ledger.entries.groupBy(*columns).agg(F.count(F.lit(1)).alias("times")).join(known, "txn_id", "left")
    unusable = F.when(F.col("known").isNull(), "no_transaction").when(F.col("credit").isNull(), "no_amount")
    counted = counted.select(*columns, "times", unusable.alias("problem"), repaired.alias("repaired_text"))
    counted = counted.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        usable = counted.where("problem is null")
        changed = ~F.col("entry_text").eqNullSafe(F.col("repaired_text"))
        journal = usable.withColumn("original_text", F.when(changed, F.col("entry_text"))).withColumn("entry_text", F.col("repaired_text"))
        journal.select(*columns, "original_text").write.mode("errorifexists").parquet(f"{target}/journal")
        copies = usable.withColumns({"times": F.col("times") - 1, "problem": F.lit("repeated")}).where("times > 0")
        aside = counted.where("problem is not null").unionByName(copies).drop("repaired_text")
        _repeated(aside, "times").write.mode("errorifexists").parquet(f"{target}/quarantine")
    finally:
        counted.unpersist()
    common = ["txn_id", "document_id", "credit"]
    kept = spark.read.parquet(f"{target}/journal").where("original_text is not null")
    return spark.read.parquet(f"{target}/quarantine").select(
        *common, "entry_text", "problem", F.lit(None).cast("string").alias("repaired_text")
    ).unionByName(
        kept.select(*common, F.col("original_text").alias("entry_text"), F.lit("text").alias("problem"), F.col("entry_text").alias("repaired_text"))
    )


def detail_rows(alloc: DataFrame, ledger: Ledger, payments: DataFrame, rules: LedgerRules) -> DataFrame:
    """The payment_detail projection of FINAL allocation rows of ``payments``."""
    df = with_payer(alloc, ledger, payments, rules)
    return df.select(
        "paid_at", "person", normalize_title("spend_text", rules).alias("title"), "amount", "ledger_account"
    )


def close_period(
    spark: SparkSession, ledger: Ledger, period: Period, target: str, rules: LedgerRules = DEFAULT_RULES
) -> DataFrame:
    """Write the period's detail and summary tables and export the summary.

    The FINAL allocations are traced once and kept (memory, spilling to disk)
    for the two writes.  Each stored table replaces only this period's
    rows, and so does the export in ``summary_tsv/<period>``.  Returns the period's summary rows read from the stored table.
    """
    payments = J.payment_rows(ledger.transactions, period, rules)
    alloc = allocations(ledger, period, Policy.FINAL, rules, payments=payments).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_period(detail_rows(alloc, ledger, payments, rules), f"{target}/payment_detail", period)
        write_period(TT.pair_summary(alloc), f"{target}/account_summary", period)
    finally:
        alloc.unpersist()
    stored = read_period(spark, f"{target}/account_summary", period, SUMMARY_SCHEMA)
    summary = TT.sort_by_ledger_account(stored.select("total", "ledger_account"))
    export_tsv(summary, f"{target}/summary_tsv/{period_key(period)}", replace=True)
    return summary


def export_summary_tsv(spark: SparkSession, summary: DataFrame, target: str) -> DataFrame:
    """Export an account summary as TSV into the new folder ``target``; read it back.

    The rows are written in ledger account order, one file per partition of
    the sorted summary, each with its header line.  Adaptive execution merges
    the small partitions a sort leaves behind, so a summary of a few hundred
    accounts makes one file, while a larger one is written by several tasks
    instead of passing through one.
    """
    export_tsv(TT.sort_by_ledger_account(summary), target)
    return read_tsv(spark, target, SUMMARY_SCHEMA)
