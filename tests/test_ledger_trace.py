"""The jobs against a plain trace of the same tables."""

import os
from decimal import Decimal

import pytest

from ledgerflow import jobs
from ledgerflow.config import AUGUST_TO_SEPTEMBER, FIRST_HALF_OF_OCTOBER, Period
from tests.conftest import data_root
from tests.ledger_trace import Trace, detail, grouped, money, summary, title
from tests.random_ledger import PERIOD, write_ledger
from tests.rows import assert_same_bag


def check(spark, folder: str, period: Period) -> None:
    trace, when = Trace(folder), {"start": period.start, "end": period.end}
    rows = {policy: trace.allocations(period.start, period.end, policy) for policy in ("final", "with_reposts", "fees_only")}
    final = rows["final"]

    def same(job, want, **params):
        assert_same_bag(getattr(jobs, job)(spark, folder, **when, **params).collect(), want, f"{job} {params}")

    for policy, found in rows.items():
        got = jobs.allocations(spark, folder, **when, policy=policy).select(
            "payment_id", "document_id", "spend_text", "spend_amount", "amount", "target_id", "fee_account", "interest_account", "ledger_account"
        )
        want = [
            (r["payment"]["txn_id"], r["document_id"], r["spend"]["entry_text"], r["spend"]["credit"], r["amount"], r["target_id"],
             r["fee"], r["interest"], r["account"]) for r in found
        ]
        assert_same_bag(got.collect(), want, policy)
    same("account_summary", summary(final))
    same("summary_with_reposts", summary(rows["with_reposts"]))
    same("payment_detail", detail(trace, final).elements())
    same("policy_control_totals", [(p, len(r), money(x["amount"] for x in r) or Decimal(0)) for p, r in rows.items()])
    same("title_summary", [(t, len(a), money(a)) for t, a in grouped(final, title).items()])
    same("unresolved_allocations", [
        (r["payment"]["txn_id"], r["document_id"], r["target_id"], r["spend"]["entry_text"], r["amount"]) for r in final if r["account"] is None
    ])
    same("net_cancellations", [
        (*key, *(sum(part, Decimal(0)) for part in ([x for x in a if x > 0], [x for x in a if x < 0], a)), len(a))
        for key, a in grouped(final, lambda r: (r["payment"]["txn_id"], r["target_id"])).items()
    ])
    known = [r for r in rows["fees_only"] if r["payment"]["account_symbol"] in trace.accounts]
    same("fee_summary", [(fee, money(a)) for fee, a in grouped(known, lambda r: r["fee"]).items()])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("period", [FIRST_HALF_OF_OCTOBER, AUGUST_TO_SEPTEMBER], ids=["october", "summer"])
def test_jobs_match_trace(spark, folder, period):
    check(spark, os.path.join(data_root(), folder), period)


@pytest.mark.parametrize("seed", range(4))
def test_random_ledgers_match_trace(spark, tmp_path, seed):
    write_ledger(spark, str(tmp_path), seed)
    check(spark, str(tmp_path), PERIOD)
