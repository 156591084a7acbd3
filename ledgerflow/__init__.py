"""Payment allocation for a university fee ledger, on Spark DataFrames.

The library answers one accounting question in many shapes: which ledger
accounts did the bank payments of a period end up in?  Each bank transfer is
traced through the journal entries that spend it, the settlement documents
those entries belong to, the charges that were paid off and the fee proposals
or interest entries that name the ledger account.  Detail, summary, audit,
reconciliation and maintenance jobs are all built on that one trace.

Modules
-------
config      rules (exact texts and codes), policies and periods
sources     declared schemas and loaders of the six ledger tables
functions   column expressions shared by the reports
operators   predicates, joins, the allocation trace and totals
plans       the reports and control jobs
sinks       tab-separated export and stored report tables
streaming   incremental maintenance of allocations and the streaming summary
jobs        one runnable function per job: (spark, source folder, ...)
"""

from ledgerflow.config import DEFAULT_RULES, LedgerRules, Period, Policy
from ledgerflow.sources.tables import Ledger, load_ledger

__all__ = ["DEFAULT_RULES", "Ledger", "LedgerRules", "Period", "Policy", "load_ledger"]
