"""Comparing result rows as bags."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return f"{v:.2f}"
    if isinstance(v, float):
        return f"{v:.2f}"
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return bool(v)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def assert_same_bag(got, want, label=""):
    a, b = bag(got), bag(want)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(
            f"{label}: {sum(a.values())} rows vs {sum(b.values())} expected; "
            f"unexpected {extra}; missing {missing}"
        )
