"""Writing reports: tab-separated text and stored tables per period."""

from ledgerflow.sinks.tsv import export_tsv, read_tsv
from ledgerflow.sinks.tables import period_key, read_period, write_period

__all__ = ["export_tsv", "period_key", "read_period", "read_tsv", "write_period"]
