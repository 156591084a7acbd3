"""Scalar column expressions.

All are compositions of ``pyspark.sql.functions``, so they stay inside
whole-stage code generation.  Texts compare exactly, and NULL keeps SQL's
three-valued logic: a NULL text neither equals nor differs from a literal.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import DEFAULT_RULES, LedgerRules


SHORT_DATE = re.compile(r"(\d\d)/(\d\d)/(\d\d)")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """An empty string becomes NULL; every other value stays as it is."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def period_literal(value: str) -> Column:
    """A timestamp without time zone, as a literal Parquet filters can use.

    Short dates (``23/10/01``), as the finance office writes them, are understood too.
    """
    text = F.lit(value)
    return (parse_short_date(text) if SHORT_DATE.fullmatch(value.strip()) else text).cast("timestamp_ntz")


def has_prefix(c, prefix: str) -> Column:
    """``c LIKE 'prefix%'``: case-sensitive, NULL for a NULL text."""
    return _col(c).startswith(prefix)


def first_chars(c, n: int) -> Column:
    """The first ``n`` characters (not bytes) of a text."""
    return F.substring(_col(c), 1, n)


def normalize_title(text, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """Payment title: interest titles cut to their common prefix, others kept.

    ``Odsetki od należności nr 123`` becomes ``Odsetki od należności`` so that
    all payments of interest share one title.
    """
    text = _col(text)
    prefix = rules.interest_title
    return F.when(has_prefix(text, prefix), first_chars(text, len(prefix))).otherwise(text)


def resolve_account(fee, interest) -> Column:
    """The ledger account: the fee account, else the interest account, else NULL."""
    return F.coalesce(_col(fee), _col(interest))


def flag_repost(spend_text, fee, rules: LedgerRules = DEFAULT_RULES) -> Column:
    """The reposting flag for a reposted payment, else the fee account."""
    return F.when(_col(spend_text) == F.lit(rules.repost_text), F.lit(rules.repost_flag)).otherwise(
        _col(fee)
    )


def person_label(last, first, index_no) -> Column:
    """``Surname Given (number)``; NULL parts read as empty, so ``Surname Given ()``."""
    return F.concat_ws(
        "", _col(last), F.lit(" "), _col(first), F.lit(" ("), _col(index_no), F.lit(")")
    )


def parse_short_date(c) -> Column:
    """A ``YY/MM/DD`` text as a date: years 00-49 are 20xx, 50-99 are 19xx."""
    c = _col(c)
    year = F.substring(c, 1, 2).cast("int")
    century = F.when(year < 50, F.lit("20")).otherwise(F.lit("19"))
    return F.to_date(F.concat(century, c), "yyyy/MM/dd")
