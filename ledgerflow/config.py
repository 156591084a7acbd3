"""Rules, policies and periods.

The rules are the exact, case-sensitive codes and texts with which the fees
system marks bank transfers and the kinds of journal entries.  They are
compared literally: a trailing space or a lower-case letter makes another text.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass
from enum import Enum


@dataclass(frozen=True)
class LedgerRules:
    """Codes and texts that give ledger rows their meaning."""

    # transaction code of a bank transfer
    bank_code: str = "UNI-WPL-WB"
    # codes of money received, of money moved between accounts, and of charges start so
    payment_prefix: str = "UNI-WPL-"
    transfer_prefix: str = "UNI-PRZ-"
    charge_prefix: str = "UNI-NAL-"
    # any cancellation entry starts with this
    cancel_prefix: str = "Anulowanie"
    # a cancelled settlement
    cancel_text: str = "Anulowanie rozliczenia"
    # a cancelled transaction
    cancel_transaction_text: str = "Anulowanie transakcji"
    # a reposted payment
    repost_text: str = "Przeksięgowanie wpłaty"
    # shown in place of a ledger account for a reposting
    repost_flag: str = "PRZEKSIĘGOWANIE!"
    # the entry of a charge that carries its interest ledger account
    interest_text: str = "Odsetki"
    # title prefix of a payment of interest ("interest on a receivable")
    interest_title: str = "Odsetki od należności"
    # kind of student number shown on reports
    index_type: str = "C"


DEFAULT_RULES = LedgerRules()


class Policy(str, Enum):
    """Which counterpart entries count, and which joins the trace makes.

    FINAL         settlements and cancelled settlements; repostings left out
    WITH_REPOSTS  as FINAL, and reposted payments count
    FEES_ONLY     every entry of the document, fee targets only, no interest
    TRACE         counterparts of WITH_REPOSTS, without the interest join
    """

    FINAL = "final"
    WITH_REPOSTS = "with_reposts"
    FEES_ONLY = "fees_only"
    TRACE = "trace"

    @property
    def joins_interest(self) -> bool:
        return self in (Policy.FINAL, Policy.WITH_REPOSTS)

    @property
    def requires_fee(self) -> bool:
        return self is Policy.FEES_ONLY


def _timestamp_text(value: str | _dt.datetime | _dt.date) -> str:
    if isinstance(value, _dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, _dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


@dataclass(frozen=True)
class Period:
    """An inclusive range of payment timestamps; the ends may be equal.

    Bounds compare with the full timestamp, so a period ending on
    ``2023-10-15 00:00`` does not include a payment stamped later that day.
    """

    start: str
    end: str

    @classmethod
    def of(cls, start, end) -> "Period":
        return cls(_timestamp_text(start), _timestamp_text(end))


# Default periods of the jobs.
FIRST_HALF_OF_OCTOBER = Period("2023-10-01 00:00:00", "2023-10-15 00:00:00")
AUGUST = Period("2023-08-01 00:00:00", "2023-08-31 00:00:00")
SEPTEMBER = Period("2023-09-01 00:00:00", "2023-09-30 00:00:00")
AUGUST_TO_SEPTEMBER = Period("2023-08-01 00:00:00", "2023-09-30 00:00:00")
THIRD_OF_OCTOBER = Period("2023-10-03 00:00:00", "2023-10-03 00:00:00")

ACADEMIC_YEAR = Period("2022-10-01 00:00:00", "2023-09-30 00:00:00")

# The sponsor account that makes about a tenth of all payments; the default
# subject of the single-account audit trail.
SPONSOR_ACCOUNT = "200-0000000042"
