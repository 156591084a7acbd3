"""Column expressions shared by the reports; all built-in, no UDF."""

from ledgerflow.functions.expressions import (
    blank_to_null,
    first_chars,
    flag_repost,
    has_prefix,
    normalize_title,
    parse_short_date,
    period_literal,
    person_label,
    resolve_account,
)
from ledgerflow.functions.labels import REPORT_LABELS, labelled, project_labels

__all__ = [
    "REPORT_LABELS",
    "labelled",
    "project_labels",
    "blank_to_null",
    "first_chars",
    "flag_repost",
    "has_prefix",
    "normalize_title",
    "parse_short_date",
    "period_literal",
    "person_label",
    "resolve_account",
]
