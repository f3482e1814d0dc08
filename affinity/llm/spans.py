"""Spans found in texts: their type, and the compact forms reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: What the span finders return per text. Offsets count code points, the end is exclusive;
#: ``base`` tells spans of the fixed patterns from those the model or the entropy test added.
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean,value:string>>"


def ordered(spans: list[tuple], kinds: tuple[str, ...]) -> list[dict]:
    """Spans (kind, start, end, base, value) by start, then by the order of ``kinds``."""
    spans.sort(key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return [dict(zip(("kind", "start", "end", "base", "value"), s)) for s in spans]


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ","
    )


def base_only(spans: Column) -> Column:
    return F.filter(spans, lambda s: s.base)


def count_of(spans: Column, kind: str) -> Column:
    """How many base spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s.base & (s.kind == kind))).cast("long")


def uncovered(spans: list[tuple], taken: list[tuple]) -> list[tuple]:
    """Those ``spans`` that overlap none of ``taken`` (both by position 1 and 2: start, end)."""
    if not spans or not taken:
        return spans
    marks = sorted((t[1], t[2]) for t in taken)
    kept, k, reach = [], 0, 0
    for s in sorted(spans, key=lambda s: s[1]):
        while k < len(marks) and marks[k][0] < s[2]:
            reach = max(reach, marks[k][1])
            k += 1
        if reach <= s[1]:
            kept.append(s)
    return kept
