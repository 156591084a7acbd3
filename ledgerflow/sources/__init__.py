"""Declared schemas and loaders of the six ledger tables."""

from ledgerflow.sources.schemas import SCHEMAS, TABLE_FILES
from ledgerflow.sources.tables import (
    Ledger,
    SchemaMismatch,
    load_ledger,
    scan_accounts,
    scan_entries,
    scan_fee_proposals,
    scan_persons,
    scan_students,
    scan_transactions,
)

__all__ = [
    "SCHEMAS",
    "TABLE_FILES",
    "Ledger",
    "SchemaMismatch",
    "load_ledger",
    "scan_accounts",
    "scan_entries",
    "scan_fee_proposals",
    "scan_persons",
    "scan_students",
    "scan_transactions",
]
