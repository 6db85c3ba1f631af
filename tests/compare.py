"""Comparing a Spark result with reference rows as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", round(v, 6))
    if isinstance(v, int):
        return ("n", round(float(v), 6))
    if isinstance(v, (datetime, date)):
        return ("t", v.isoformat())
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], columns: list[str]) -> None:
    a = Counter(tuple(_norm(v) for v in r) for r in actual)
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"columns {columns}: {sum(missing.values())} expected rows missing, {sum(extra.values())} unexpected; "
        f"e.g. missing {list(missing)[:2]} unexpected {list(extra)[:2]}"
    )
