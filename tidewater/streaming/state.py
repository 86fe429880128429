"""Keyed running state for streams: one output row per input row, across micro-batches.

Spark's streaming aggregation emits once per key and micro-batch, but the rolling jobs emit
after every row. These functions run under ``groupBy(key).applyInPandasWithState`` in append
mode without timeouts: each call gets one key's new rows of a micro-batch, sorts them by
the order columns, continues from the stored state and returns one row per input row. The
state is one small record per key and never expires; the RocksDB state store provider suits
many keys. No watermark is used, so late timestamps are processed like any other row.

Rows must reach the query in order across micro-batches (files or offsets in arrival
order); within a micro-batch they may come in any order and in several Arrow chunks.

NaN crosses to pandas as NaN (readings never hold null), but pandas-to-Arrow
turns NaN into null, so outputs carry NaN flags that are turned back into NaN on the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

# Results of a fold that are held before they are handed on.
FOLD_ROWS = 100_000


def _arrays(chunks: Iterator[pd.DataFrame], cols: list[str], order: list[str]) -> dict[str, np.ndarray]:
    """The key's rows of this micro-batch as NumPy arrays, sorted by ``order``."""
    parts = list(chunks)
    pdf = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    arrays = {c: pdf[c].to_numpy() for c in cols}
    if order:
        idx = np.lexsort([arrays[o] for o in reversed(order)])
        arrays = {c: a[idx] for c, a in arrays.items()}
    return arrays


def running_count_state(df: DataFrame, key: str, order: list[str], name: str = "cnt") -> DataFrame:
    """Streaming running count: every column plus ``name`` = rows of the key so far."""
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = df.columns
    out_schema = ", ".join(f"`{c}` {fields[c]}" for c in cols) + f", `{name}` bigint"

    def step(key_values, chunks, state):
        rows = _arrays(chunks, cols, order)
        n = len(rows[cols[0]])
        before = state.get[0] if state.exists else 0
        rows[name] = before + np.arange(1, n + 1, dtype=np.int64)
        state.update((int(before + n),))
        yield pd.DataFrame(rows, columns=[*cols, name])

    return df.groupBy(key).applyInPandasWithState(
        step, out_schema, "count bigint", "append", GroupStateTimeout.NoTimeout
    )


def _double_columns(df: DataFrame, cols: list[str]) -> list[str]:
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [c for c in cols if types[c] == "double"]


def _flag(c: str) -> str:
    return f"__nan_{c}"


def _add_nan_flags(out: pd.DataFrame, doubles: list[str]) -> pd.DataFrame:
    # pandas -> Arrow turns NaN into null; the flags let the JVM side put NaN back.
    for c in doubles:
        out[_flag(c)] = np.isnan(out[c].to_numpy(dtype=np.float64))
    return out


def _restore_nan(df: DataFrame, cols: list[str], doubles: list[str]) -> DataFrame:
    nan = F.lit(float("nan"))
    return df.select(
        *[F.when(F.col(_flag(c)), nan).otherwise(F.col(c)).alias(c) if c in doubles else F.col(c) for c in cols]
    )


def fold_state(
    df: DataFrame,
    key: str,
    order: list[str],
    fn,
    schema: str,
) -> DataFrame:
    """Streaming left fold with a caller-supplied ``fn(acc, row) -> acc`` per key.

    The first row of a key passes through; every row emits the accumulator (a dict with the
    fields of ``schema``). The accumulator is kept as JSON text in the state store, so any
    JSON-representable values survive restarts; doubles keep NaN and infinities.
    """
    struct = T.DataType.fromDDL(schema)
    names = struct.fieldNames()
    doubles = [f.name for f in struct.fields if isinstance(f.dataType, T.DoubleType)]
    out_schema = schema + "".join(f", `{_flag(c)}` boolean" for c in doubles)
    cols = df.columns

    def step(key_values, chunks, state):
        rows = _arrays(chunks, cols, order)
        acc = json.loads(state.get[0]) if state.exists else None
        for start in range(0, len(rows[cols[0]]), FOLD_ROWS):
            out = []
            for values in zip(*(rows[c][start : start + FOLD_ROWS].tolist() for c in cols), strict=True):
                row = dict(zip(cols, values, strict=True))
                acc = {k: row.get(k) for k in names} if acc is None else fn(acc, row)
                out.append([acc.get(k) for k in names])
            yield _add_nan_flags(pd.DataFrame(out, columns=names), doubles)
        state.update((json.dumps(acc),))

    result = df.groupBy(key).applyInPandasWithState(
        step, out_schema, "acc string", "append", GroupStateTimeout.NoTimeout
    )
    return _restore_nan(result, names, doubles)
