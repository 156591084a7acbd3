"""Display labels of the reports, as the finance office knows them.

Reports are built with snake_case columns; ``project_labels`` renames them
last, for display or export.  Labels may hold spaces, dots and Polish
letters; they are used as plain names, never parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column -> label the finance office uses: person (OSOBA), title (TYTUŁ),
# amount (KWOTA), account (KONTO), total (SUMA), payment id (ID TRANS),
# counterpart document (DOKKS_ID), its amount (DD.MA) and transaction (DD.UF_TRA_ID).
REPORT_LABELS = {
    "payment_detail": {"person": "OSOBA", "title": "TYTUŁ", "amount": "KWOTA", "ledger_account": "KONTO"},
    "account_summary": {"total": "SUMA", "ledger_account": "KONTO"},
    "summary_with_reposts": {"total": "SUMA", "ledger_account": "KONTO"},
    "account_trace": {
        "counterpart_document_id": "DOKKS_ID",
        "amount": "DD.MA",
        "target_id": "DD.UF_TRA_ID",
        "ledger_account": "KONTO",
    },
    "fee_detail_distinct": {"amount": "KWOTA", "fee_account": "KONTO"},
    "detail_with_reposts": {
        "person": "OSOBA",
        "payment_id": "ID TRANS",
        "title": "TYTUŁ",
        "amount": "KWOTA",
        "ledger_account": "KONTO",
    },
    "detail_extended": {
        "person": "OSOBA",
        "payment_id": "ID TRANS",
        "title": "TYTUŁ",
        "amount": "KWOTA",
        "ledger_account": "KONTO",
    },
    "fee_summary": {"total": "SUMA"},
}


def project_labels(df: DataFrame, labels: dict[str, str]) -> DataFrame:
    """Keep the columns in order and rename those named in ``labels``."""
    return df.select(*[df[f"`{c}`"].alias(labels.get(c, c)) for c in df.columns])


def labelled(df: DataFrame, report: str) -> DataFrame:
    """A report's columns under the finance office's labels."""
    return project_labels(df, REPORT_LABELS.get(report, {}))


def labelled_column(df: DataFrame, label: str):
    """A column by a label that may contain dots or spaces."""
    return F.col(f"`{label}`")
