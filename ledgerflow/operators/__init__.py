"""Predicates, joins, the allocation trace, totals and the repost chain walk."""

from ledgerflow.operators.allocation import (
    ALLOCATION_COLUMNS,
    allocations,
    apply_repost_policy,
    attribute_interest,
    final_rows,
    net_cancellations,
)

__all__ = [
    "ALLOCATION_COLUMNS",
    "allocations",
    "apply_repost_policy",
    "attribute_interest",
    "final_rows",
    "net_cancellations",
]
