"""Spans of texts: joining them, and columns over arrays of (kind, start, end) for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same characters as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def span_text(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans of some kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")
