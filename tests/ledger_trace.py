"""What the ledger's reports return, worked out with dictionaries and loops."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq

INTEREST = "Odsetki od należności"
REPOST, CANCEL = "Przeksięgowanie wpłaty", "Anulowanie rozliczenia"


class Trace:
    """The tables of a folder, indexed the way an accountant looks things up."""

    def __init__(self, folder: str):
        def rows(table):
            read = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
            return [{k: None if v == "" else v for k, v in row.items()} for row in read]

        self.transactions = {t["txn_id"]: t for t in rows("fin_transactions")}
        self.entries_of, self.documents = defaultdict(list), defaultdict(list)
        for entry in rows("journal_entries"):
            self.entries_of[entry["txn_id"]].append(entry)
            self.documents[entry["document_id"]].append(entry)
        self.proposals = {p["proposal_id"]: p["account_symbol"] for p in rows("fee_proposals")}
        self.accounts = {a["account_symbol"]: a for a in rows("ledger_accounts")}
        self.persons = {p["person_id"]: p for p in rows("persons")}
        self.numbers = defaultdict(list)
        for s in rows("student_numbers"):
            if s["index_type"] == "C":
                self.numbers[s["person_id"]].append(s["index_no"])

    def allocations(self, start: str, end: str, policy: str = "final") -> list[dict]:
        first, last, out = dt.datetime.fromisoformat(start), dt.datetime.fromisoformat(end), []
        for payment in self.transactions.values():
            if payment["txn_code"] != "UNI-WPL-WB" or not payment["paid_at"] or not first <= payment["paid_at"] <= last:
                continue
            for spend in self.entries_of[payment["txn_id"]]:
                if (spend["credit"] or 0) < 0 or (spend["entry_text"] or "").startswith("Anulowanie"):
                    for other in self.documents[spend["document_id"]]:
                        if self.supplies(other, policy):
                            out += self.rows(payment, spend, other, policy)
        return out

    def supplies(self, entry: dict, policy: str) -> bool:
        amount, text = entry["credit"] or 0, entry["entry_text"]
        if policy == "fees_only":
            return True
        if text == REPOST and policy != "with_reposts":
            return False
        return text is not None and (amount > 0 and text != CANCEL or amount < 0 and text == CANCEL)

    def rows(self, payment: dict, spend: dict, other: dict, policy: str) -> list[dict]:
        target = self.transactions.get(other["txn_id"])
        if not target or policy == "fees_only" and target["proposal_id"] not in self.proposals:
            return []
        fee = self.proposals.get(target["proposal_id"])
        interest = [e["account_symbol"] for e in self.entries_of[target["txn_id"]] if e["entry_text"] == "Odsetki"]
        if policy == "fees_only" or not interest:
            interest = [None]
        return [
            {"payment": payment, "spend": spend, "document_id": spend["document_id"], "amount": other["credit"],
             "target_id": target["txn_id"], "fee": fee, "interest": i, "account": fee or i}
            for i in interest
        ]


def title(row: dict) -> str | None:
    text = row["spend"]["entry_text"]
    return INTEREST if text and text.startswith(INTEREST) else text


def money(amounts) -> Decimal | None:
    """Their sum without the NULLs; NULL if nothing is left."""
    known = [a for a in amounts if a is not None]
    return sum(known, Decimal(0)) if known else None


def grouped(rows: list[dict], key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row["amount"])
    return groups


def summary(rows: list[dict]) -> set:
    return {(money(a), fee or interest) for (fee, interest), a in grouped(rows, lambda r: (r["fee"], r["interest"])).items()}


def detail(trace: Trace, rows: list[dict]) -> Counter:
    found = Counter()
    for row in rows:
        account = trace.accounts.get(row["payment"]["account_symbol"])
        person = trace.persons.get(account["person_id"]) if account else None
        for number in trace.numbers[person["person_id"]] or [None] if person else []:
            label = f"{person['last_name'] or ''} {person['first_name'] or ''} ({number or ''})"
            found[row["payment"]["paid_at"], label, title(row), row["amount"], row["account"]] += 1
    return found
