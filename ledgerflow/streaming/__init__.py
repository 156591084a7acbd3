"""Incremental maintenance of allocations and the streaming account summary."""

from ledgerflow.streaming.allocation_store import AllocationStore
from ledgerflow.streaming.account_summary import run_account_summary_stream, start_account_summary_stream

__all__ = ["AllocationStore", "run_account_summary_stream", "start_account_summary_stream"]
