"""Tagging, selecting, co-mapping and unioning streams of rows.

* :func:`split_tags`   gives every row a list of tags (``high``/``low`` by temperature by default)
* :func:`select_tags`  keeps rows that carry any of the given tags, each row once
* :func:`co_map`       maps two differently shaped inputs to one shape and merges them
* :func:`union_all`    bag union of inputs with identical schemas; nothing is widened

These are stateless projections and filters, so they work the same on batch and
streaming DataFrames and never shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.order import is_high

HIGH = "high"
LOW = "low"
# Status texts of the merged stream, ending in the full-width exclamation mark U+FF01.
HIGH_STATUS = "高温！"
LOW_STATUS = "低温！"
HIGH_THRESHOLD = 30.0


def temperature_tags(value: str = "temperature", threshold: float = HIGH_THRESHOLD) -> Column:
    """``[high]`` when ``value > threshold`` (NaN and null are not), else ``[low]``."""
    return F.array(F.when(is_high(value, threshold), F.lit(HIGH)).otherwise(F.lit(LOW)))


def status_text(value: str = "temperature", threshold: float = HIGH_THRESHOLD) -> Column:
    """The merged stream's status: high or low text by the same rule as the tags."""
    return F.when(is_high(value, threshold), F.lit(HIGH_STATUS)).otherwise(F.lit(LOW_STATUS))


def split_tags(df: DataFrame, tags: Column | None = None, name: str = "tags") -> DataFrame:
    """``df`` plus an ``array<string>`` column of tags (default: :func:`temperature_tags`)."""
    return df.withColumn(name, temperature_tags() if tags is None else tags)


def select_tags(df: DataFrame, *selected: str, name: str = "tags", drop: bool = True) -> DataFrame:
    """Rows whose tags share at least one element with ``selected``; each row at most once."""
    wanted = F.array(*[F.lit(t) for t in selected])
    out = df.where(F.arrays_overlap(F.col(name), wanted))
    return out.drop(name) if drop else out


def co_map(
    first: DataFrame,
    second: DataFrame,
    map_first: Callable[[DataFrame], DataFrame],
    map_second: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Map each input with its own function to one common schema and merge them.

    The two mapped outputs must have identical column names and types.
    """
    return union_all(map_first(first), map_second(second))


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name. Raises if schemas differ in names or types."""
    if not frames:
        raise ValueError("union_all needs at least one DataFrame")
    head = frames[0]
    expected = [(f.name, f.dataType) for f in head.schema.fields]
    for other in frames[1:]:
        got = [(f.name, f.dataType) for f in other.schema.fields]
        if sorted(got, key=lambda x: x[0]) != sorted(expected, key=lambda x: x[0]):
            raise ValueError(f"union_all: schema {got} does not match {expected}")
    out = head
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def with_copies(df: DataFrame, copies: Column) -> DataFrame:
    """Each row repeated ``copies`` times in one pass (the union of a stream with itself)."""
    return df.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies.cast("int")))).drop("__copy")


def label_rows(df: DataFrame, labels_and_conditions: Sequence[tuple[str, Column]], label: str = "label") -> DataFrame:
    """One row per ``(label, condition)`` pair whose condition holds, in one pass."""
    entries = F.array(
        *[F.when(cond, F.lit(lab)) for lab, cond in labels_and_conditions]
    )
    return df.withColumn(label, F.explode(F.filter(entries, lambda x: x.isNotNull())))
