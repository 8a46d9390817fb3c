"""Order-insensitive row comparison with float tolerance, NaN equal to NaN."""

from __future__ import annotations

import datetime
import math


def _norm(v, places):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, str(x)) if x is not None else (1, "") for x in row)


def assert_same_rows(actual, expected, places: int = 6) -> None:
    a = sorted([tuple(_norm(x, places) for x in r) for r in actual], key=_key)
    b = sorted([tuple(_norm(x, places) for x in r) for r in expected], key=_key)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, f"first differences: {diffs[:3]}"
