"""Declared schemas of the ledger tables as exported from the fees system.

Money is signed ``decimal(18,2)`` so that a settlement and its cancellation net
to exactly zero.  Timestamps carry no time zone.
"""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("txn_code", T.StringType()),
        T.StructField("paid_at", T.TimestampNTZType()),
        T.StructField("account_symbol", T.StringType()),
        T.StructField("proposal_id", T.LongType()),
        T.StructField("description", T.StringType()),
    ]
)

ENTRIES = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("document_id", T.LongType()),
        T.StructField("credit", T.DecimalType(18, 2)),
        T.StructField("entry_text", T.StringType()),
        T.StructField("account_symbol", T.StringType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_symbol", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("person_id", T.LongType()),
    ]
)

PERSONS = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
    ]
)

STUDENTS = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("index_no", T.StringType()),
        T.StructField("index_type", T.StringType()),
    ]
)

FEE_PROPOSALS = T.StructType(
    [
        T.StructField("proposal_id", T.LongType()),
        T.StructField("account_symbol", T.StringType()),
    ]
)

CHARGES = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("due_on", T.DateType()),
        T.StructField("person_id", T.LongType()),
    ]
)

BOOKINGS = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("booked_at", T.TimestampNTZType()),
    ]
)

# Ledger role -> stored table name, for the six tables that the reports read.
TABLE_FILES = {
    "transactions": "fin_transactions",
    "entries": "journal_entries",
    "accounts": "ledger_accounts",
    "persons": "persons",
    "students": "student_numbers",
    "fee_proposals": "fee_proposals",
}

# Stored table name -> declared schema.
SCHEMAS = {
    "fin_transactions": TRANSACTIONS,
    "journal_entries": ENTRIES,
    "ledger_accounts": ACCOUNTS,
    "persons": PERSONS,
    "student_numbers": STUDENTS,
    "fee_proposals": FEE_PROPOSALS,
}

# Money sums keep two decimals and widen by ten digits, as Spark's sum does.
MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
