"""Findings in texts: spans of code points with a kind, as arrays of (kind, start, end) in a column.

``start`` is the first code point and ``end`` the one after the last.  Spans are ordered by start, then kind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

Span = tuple[str, int, int]
SPANS = "array<struct<kind:string,start:int,end:int>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def in_order(spans: Iterable[Span], kinds: tuple[str, ...]) -> list[dict]:
    """The spans of one text by start, then kind as listed in ``kinds``."""
    ordered = sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))
    return [dict(zip(("kind", "start", "end"), span)) for span in ordered]


def find_spans(find: Callable[[str], list[Span]], kinds: tuple[str, ...], text: Column) -> Column:
    """The spans that ``find`` names in each whole text.  A null text has none."""

    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([in_order(find(t.as_py() or ""), kinds) for t in texts], ARROW_SPANS)

    return F.arrow_udf(spans, SPANS)(text)


def mask_spans(find: Callable[[str], list[Span]], kinds: tuple[str, ...], text: Column) -> Column:
    """The text with each span that ``find`` names replaced by its kind in brackets.  A null text stays null.

    Finding and replacing happen in one pass, so each text goes to a Python process once.
    """

    def mask(texts: pa.Array) -> pa.Array:
        whole = (t.as_py() for t in texts)
        return pa.array([mask_text(t, in_order(find(t or ""), kinds)) for t in whole], pa.string())

    return F.arrow_udf(mask, "string")(text)


def listed(spans: Column, kinds: Iterable[str] | None = None) -> Column:
    """``kind:start:end`` of each span, comma-joined; of the given kinds only, if any are given."""
    if kinds is not None:
        chosen = list(kinds)
        spans = F.filter(spans, lambda s: s["kind"].isin(chosen))
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def count_of(spans: Column, kind: str) -> Column:
    """How many spans are of this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def mask_text(text: str | None, spans: Iterable[dict]) -> str | None:
    """One text with its spans, ordered by start, replaced.  Overlapping spans are replaced together."""
    if text is None:
        return None
    kept, at = [], 0
    for span in spans:
        if span["start"] >= at:
            kept += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["end"])
    return "".join([*kept, text[at:]])
