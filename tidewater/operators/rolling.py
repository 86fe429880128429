"""Keyed rolling aggregates: one output row for every input row.

Each operator answers, for every row ``r``, a question about the rows of the same key up to
``r`` in arrival order (``order`` columns, usually ``seq``):

* :func:`rolling_max_by`  the whole row with the highest value so far; the earliest wins ties
* :func:`rolling_max`     the row's own fields with the highest value so far
* :func:`running_count`   how many rows so far satisfy a condition (or all rows)
* :func:`running_level`   a level rebuilt from a start and steps, emitted before each step

Values order like Java's ``Double.compareTo``: NaN above every number, ``0.0`` above
``-0.0``. Timestamps never decide anything. All operators run through
:func:`tidewater.operators.scan.running`, which spreads hot keys over many tasks.

Each operator is a :class:`Rolling` spec (keys, order, aggregates, final projection), so a
stream can apply the same spec batch by batch, carrying :func:`scan.totals` between them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.order import java_double_key
from tidewater.operators.scan import DEFAULT_HOT_KEY_ROWS, RunningAgg, merge_totals, running, totals


@dataclass(frozen=True)
class Rolling:
    """A rolling aggregate: running ``aggs`` per ``keys`` in ``order``, then ``finish``."""

    keys: list[str]
    order: list[str]
    aggs: list[RunningAgg]
    finish: Callable[[DataFrame], DataFrame]
    cut_within: str | None = None

    def apply(
        self,
        df: DataFrame,
        hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
        key_sizes: DataFrame | None = None,
        initial: DataFrame | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Rows of ``df`` with the running values, continuing from ``initial`` if given."""
        out = running(
            df, self.keys, self.order, self.aggs, hot_key_rows,
            key_sizes=key_sizes, initial=initial, cut_within=self.cut_within, tasks=tasks,
        )
        return self.finish(out)

    def state(self, df: DataFrame) -> DataFrame:
        """Per key, the aggregates over all of ``df``."""
        return totals(df, self.keys, self.aggs)

    def merge(self, states: DataFrame) -> DataFrame:
        """One row per key from the states of several batches."""
        return merge_totals(states, self.keys, self.aggs)


def _as_list(v: str | list[str]) -> list[str]:
    return [v] if isinstance(v, str) else list(v)


KeySpec = str | int | Column | list


def resolve_keys(df: DataFrame, key: KeySpec, name: str = "key") -> tuple[DataFrame, list[str]]:
    """Key columns from a name, a zero-based position, a computed ``Column`` or a list of them.

    A computed key is added to ``df`` as ``name`` (``name_1``, ``name_2`` ... for more).
    """
    parts = key if isinstance(key, list) else [key]
    names: list[str] = []
    for i, part in enumerate(parts):
        if isinstance(part, Column):
            col_name = name if i == 0 else f"{name}_{i}"
            df = df.withColumn(col_name, part)
            names.append(col_name)
        elif isinstance(part, int):
            names.append(df.columns[part])
        else:
            names.append(part)
    return df, names


def _later_first(order: list[str]) -> Column:
    # Larger for earlier rows, so max() keeps the earliest among equal values.
    return F.struct(*[(-F.col(c)).alias(c) for c in order])


def outer_order(order: list[str]) -> str | None:
    """The column whose values keep hot-key buckets of their own: a topic's partition."""
    return "partition" if order == ["partition", "offset"] else None


def max_by_spec(
    key: str | list[str] = "id",
    order: str | list[str] = "seq",
    value: str = "temperature",
    carry: tuple[str, ...] = ("timestamp", "temperature"),
) -> Rolling:
    keys, orders = _as_list(key), _as_list(order)
    best = F.struct(
        java_double_key(value).alias("k"),
        _later_first(orders).alias("o"),
        F.struct(*[F.col(c) for c in carry]).alias("row"),
    )
    return Rolling(
        keys,
        orders,
        [RunningAgg("__best", "max", best)],
        lambda out: out.select(*orders, *keys, *[F.col(f"__best.row.{c}").alias(c) for c in carry]),
        outer_order(orders),
    )


def max_spec(columns: list[str], key: str | list[str] = "id", order: str | list[str] = "seq", value: str = "temperature") -> Rolling:
    keys, orders = _as_list(key), _as_list(order)
    return Rolling(
        keys,
        orders,
        [RunningAgg("__top", "max", java_double_key(value))],
        lambda out: out.select(*[F.col("__top.v").alias(c) if c == value else F.col(c) for c in columns]),
        outer_order(orders),
    )


def count_spec(columns: list[str], key: str | list[str], order: str | list[str] = "seq", condition: Column | None = None, name: str = "cnt") -> Rolling:
    keys, orders = _as_list(key), _as_list(order)
    one = F.lit(1).cast("bigint") if condition is None else condition.cast("bigint")
    return Rolling(
        keys,
        orders,
        [RunningAgg(name, "sum", one)],
        lambda out: out.select(*[c for c in columns if c != name], F.coalesce(F.col(name), F.lit(0).cast("bigint")).alias(name)),
    )


def level_spec(columns: list[str], key: str = "id", order: str = "seq", start: str = "start", step: str = "step", name: str = "temperature") -> Rolling:
    aggs = [
        RunningAgg("__first", "min", F.struct(F.col(order).alias("o"), F.col(start).alias("s"))),
        RunningAgg("__steps", "sum", F.col(step), exclusive=True),
    ]
    level = F.col("__first.s") + F.coalesce(F.col("__steps"), F.lit(0.0))
    return Rolling([key], [order], aggs, lambda out: out.select(*columns, level.alias(name)))


def rolling_max_by(
    df: DataFrame,
    key: KeySpec = "id",
    order: str | list[str] = "seq",
    value: str = "temperature",
    carry: tuple[str, ...] = ("timestamp", "temperature"),
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """After each row, the ``carry`` fields of the key's row with the highest ``value`` so far.

    Output: the order columns, the key columns, then ``carry`` taken from the best row. The
    reported row changes only when strictly beaten. ``key`` is a name, a position, a
    computed ``Column`` or a list of them.
    """
    df, keys = resolve_keys(df, key)
    return max_by_spec(keys, order, value, carry).apply(df, hot_key_rows, key_sizes)


def rolling_max(
    df: DataFrame,
    key: KeySpec = "id",
    order: str | list[str] = "seq",
    value: str = "temperature",
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """Every column of each row, with ``value`` replaced by the key's maximum so far.

    This is the running reduce ``(a, b) -> (b.id, b.timestamp, max(a.t, b.t))``: the row keeps
    its own other fields, even an older timestamp.
    """
    df, keys = resolve_keys(df, key)
    return max_spec(df.columns, keys, order, value).apply(df, hot_key_rows, key_sizes)


def running_count(
    df: DataFrame,
    key: KeySpec,
    order: str | list[str] = "seq",
    condition: Column | None = None,
    name: str = "cnt",
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    key_sizes: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """``df`` plus ``name``: rows of the key so far (matching ``condition`` if given)."""
    df, keys = resolve_keys(df, key)
    return count_spec([*df.columns, name], keys, order, condition, name).apply(df, hot_key_rows, key_sizes, tasks=tasks)


def running_level(
    df: DataFrame,
    key: str = "id",
    order: str = "seq",
    start: str = "start",
    step: str = "step",
    name: str = "temperature",
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """``df`` plus ``name`` = the key's first ``start`` plus the sum of its earlier ``step`` s.

    A key's first row emits its start; each step takes effect from the next row on.
    """
    return level_spec(df.columns, key, order, start, step, name).apply(df, hot_key_rows)
