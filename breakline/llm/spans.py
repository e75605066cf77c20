"""Spans found in a text, and how they are reported and removed."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]  # kind, start, end (code points, end exclusive)

SPAN_TYPE = "array<struct<kind: string, start: int, end: int, rule: boolean>>"
_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("rule", pa.bool_())]))


def ordered(spans: Sequence[Span], kinds: Sequence[str]) -> list[Span]:
    """By start, then in the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


class Cover:
    """Which parts of a text spans take up; asked by binary search."""

    def __init__(self, spans: Sequence[Span]) -> None:
        places = sorted((a, b) for _, a, b in spans)
        self.starts = [a for a, _ in places]
        self.ends = list(accumulate((b for _, b in places), max))

    def overlaps(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return before > 0 and self.ends[before - 1] > start


def to_arrow(found: list[list[tuple[str, int, int, bool]]]) -> pa.Array:
    """Lists of ``(kind, start, end, found by a rule)`` as a ``SPAN_TYPE`` array."""
    rows = [[{"kind": k, "start": a, "end": b, "rule": r} for k, a, b, r in spans] for spans in found]
    return pa.array(rows, _ARROW)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def by_rule(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["rule"])


def count_of(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def digest(spans: Column) -> Column:
    """SHA-256 of the listed spans, in lowercase hex."""
    return F.sha2(listed(spans).cast("binary"), 256)



def masked(text: Column, spans: Column, mask: str = "[REDACTED]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans merge."""

    @F.arrow_udf("string")
    def mask_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, found):
            text, spans = text.as_py(), spans.as_py()
            if text and spans:
                parts, at = [], 0
                for start, end in sorted((s["start"], s["end"]) for s in spans):
                    if start >= at:
                        parts += [text[at:start], mask]
                    at = max(at, end)
                text = "".join([*parts, text[at:]])
            out.append(text)
        return pa.array(out, pa.string())

    return mask_spans(text, spans)
