"""Loaders of the ledger tables (one per table) and the ``Ledger`` bundle.

Every loader reads Parquet with the declared schema, so no schema inference
runs and only the projected columns are read.  The file's own schema is
checked first (a footer read): a missing column or a column of another type
fails the load instead of producing wrong values later.  Empty strings become
NULL; no other value changes, and repeated rows stay.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.expressions import blank_to_null
from ledgerflow.sources import schemas as S


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def check_schema(actual, declared, where: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def check_files(spark: SparkSession, path: str, declared) -> None:
    """Check every file of a stored table; a table's own schema is that of one file only.

    A file's footer is read by a small Spark job, several at a time.
    """
    with ThreadPoolExecutor(16) as pool:
        files = [unquote(file) for file in spark.read.schema(declared).parquet(path).inputFiles()]
        for file, found in zip(files, pool.map(lambda f: spark.read.parquet(f).schema, files)):
            check_schema(found, declared, file)


def normalize_blanks(df: DataFrame) -> DataFrame:
    """Turn empty strings into NULL in every string column."""
    return df.select(
        *[
            blank_to_null(df[f.name]).alias(f.name) if f.dataType.typeName() == "string" else df[f.name]
            for f in df.schema.fields
        ]
    )


# (application, path, declared schema) already checked in this process.  Reading
# a stored schema runs a small Spark job, so a session checks each table once.
_CHECKED: set[tuple[str, str, str]] = set()


def read_table(spark: SparkSession, path: str, schema, check: bool = True) -> DataFrame:
    """Read one stored table with its declared schema, blanks as NULL."""
    if check:
        key = (spark.sparkContext.applicationId, path, schema.json())
        if key not in _CHECKED:
            check_schema(spark.read.parquet(path).schema, schema, path)
            _CHECKED.add(key)
    return normalize_blanks(spark.read.schema(schema).parquet(path))


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def scan_transactions(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    """Transactions: payments and charges, read in the roles payment and target."""
    return read_table(spark, _path(folder, "fin_transactions"), S.TRANSACTIONS, check)


def scan_entries(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    """Journal entries: a bag, read in the roles spend, counterpart and interest."""
    return read_table(spark, _path(folder, "journal_entries"), S.ENTRIES, check)


def scan_accounts(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    """Ledger accounts of payers."""
    return read_table(spark, _path(folder, "ledger_accounts"), S.ACCOUNTS, check)


def scan_persons(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    """Persons owning payer accounts."""
    return read_table(spark, _path(folder, "persons"), S.PERSONS, check)


def scan_students(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    """Student numbers of persons (a bag)."""
    return read_table(spark, _path(folder, "student_numbers"), S.STUDENTS, check)


def scan_fee_proposals(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    """Fee proposals with the ledger account of the product paid for."""
    return read_table(spark, _path(folder, "fee_proposals"), S.FEE_PROPOSALS, check)


def scan_charges(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    """Terms of each charge: amount, due date and the student charged."""
    return read_table(spark, _path(folder, "charges"), S.CHARGES, check)


def scan_bookings(spark: SparkSession, folder: str, check: bool = True) -> DataFrame:
    """When each transaction was entered in the system."""
    return read_table(spark, _path(folder, "transaction_bookings"), S.BOOKINGS, check)


@dataclass(frozen=True)
class Ledger:
    """The ledger tables as DataFrames with their declared columns.

    Any table may be None when a job does not need it.
    """

    transactions: DataFrame | None = None
    entries: DataFrame | None = None
    accounts: DataFrame | None = None
    persons: DataFrame | None = None
    students: DataFrame | None = None
    fee_proposals: DataFrame | None = None
    charges: DataFrame | None = None
    bookings: DataFrame | None = None

    def with_entries(self, entries: DataFrame) -> "Ledger":
        return replace(self, entries=entries)


_SCANS = {
    "transactions": scan_transactions,
    "entries": scan_entries,
    "accounts": scan_accounts,
    "persons": scan_persons,
    "students": scan_students,
    "fee_proposals": scan_fee_proposals,
    "charges": scan_charges,
    "bookings": scan_bookings,
}


def load_ledger(spark: SparkSession, folder: str, tables=None, check: bool = True) -> Ledger:
    """Load the ledger tables stored as ``<folder>/<table>.parquet``.

    ``tables`` names the roles to load (the six of the reports by default); the others stay
    None, so a job reads only what it uses.
    """
    roles = list(S.TABLE_FILES) if tables is None else list(tables)
    return Ledger(**{role: _SCANS[role](spark, folder, check) for role in roles})
