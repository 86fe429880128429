"""Summaries of spans found in texts: arrays of (kind, start, end), in code points, end exclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind: string, start: int, end: int>>"


def in_order(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then by the place of their kind in `kinds`, then by end."""
    place = F.array(*map(F.lit, kinds))
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"), F.array_position(place, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")
        ),
    )
    return F.array_sort(keyed)


def listed(spans: Column, kinds: list[str]) -> Column:
    """All spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(in_order(spans, kinds), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def of_kinds(spans: Column, kinds: list[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(kinds))


def count(spans: Column, kind: str) -> Column:
    return F.size(of_kinds(spans, [kind])).cast("long")
