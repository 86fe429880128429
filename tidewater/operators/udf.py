"""Operators that take caller-supplied functions.

Every operator accepts a ``Column`` expression first, which stays on the JVM. A Python
callable is the fallback and runs on executors in Arrow record batches (``mapInArrow``),
never on the driver:

* :func:`map_rows`       one row in, one row out
* :func:`flat_map_rows`  one row in, any number out
* :func:`filter_rows`    keep rows where a predicate holds
* :func:`tag_rows`       attach a list of tags chosen per row
* :func:`fold_by_key`    left fold per key in arrival order, emitting the running result
* :func:`aggregate_by_key`  one result per key from a function that merges neighbouring stretches

A fold with an arbitrary function is sequential within a key: the key's rows are streamed
through one task in order, a batch at a time, with only the accumulator kept. If the caller can
also merge the results of two stretches, a hot key's rows are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewater.operators.numbering import FILE, PLACE, store_with_places

RowFn = Callable[[dict], Any]


def _as_struct(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T.DataType.fromDDL(schema)


def _batch(rows: list, schema: T.StructType) -> pa.RecordBatch:
    names = schema.fieldNames()
    records = [r if isinstance(r, dict) else dict(zip(names, r)) for r in rows]
    return pa.RecordBatch.from_pylist(records, schema=to_arrow_schema(schema))


# Rows cross to Python as Arrow record batches and back, which keeps NaN and null apart.


def map_rows(df: DataFrame, fn: RowFn | dict[str, Column], schema: T.StructType | str | None = None) -> DataFrame:
    """Apply a one-to-one function to every row.

    ``fn`` is either a mapping of output name to ``Column`` (a plain projection) or a Python
    callable taking the row as a ``dict`` and returning a tuple or dict matching ``schema``.
    """
    if isinstance(fn, dict):
        return df.select(*[c.alias(name) for name, c in fn.items()])
    struct = _as_struct(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([fn(row) for row in batch.to_pylist()], struct)

    return df.mapInArrow(apply, struct)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable] | Column, schema: T.StructType | str | None = None, name: str = "item") -> DataFrame:
    """Apply a one-to-many function to every row.

    ``fn`` is either an array ``Column`` (exploded into ``name``, other columns kept) or a
    Python callable returning an iterable of tuples or dicts matching ``schema``.
    """
    if isinstance(fn, Column):
        return df.select(*df.columns, F.explode(fn).alias(name))
    struct = _as_struct(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list = []
            for row in batch.to_pylist():
                out.extend(fn(row))
            yield _batch(out, struct)

    return df.mapInArrow(apply, struct)


def filter_rows(df: DataFrame, predicate: Column | Callable[[dict], bool]) -> DataFrame:
    """Keep rows where ``predicate`` is true (a boolean ``Column`` or a Python callable)."""
    if isinstance(predicate, Column):
        return df.where(predicate)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = pa.array([bool(predicate(row)) for row in batch.to_pylist()], type=pa.bool_())
            yield batch.filter(keep)

    return df.mapInArrow(apply, df.schema)


def tag_rows(df: DataFrame, tagger: Column | Callable[[dict], Iterable[str]], name: str = "tags") -> DataFrame:
    """``df`` plus ``name``: the ``array<string>`` of tags for each row."""
    if isinstance(tagger, Column):
        return df.withColumn(name, tagger)
    schema = T.StructType([*df.schema.fields, T.StructField(name, T.ArrayType(T.StringType()))])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tags = pa.array([list(tagger(row)) for row in batch.to_pylist()], type=pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, tags], names=[*batch.schema.names, name])

    return df.mapInArrow(apply, schema)


def _fold(rows: Iterator[pa.RecordBatch], key: str, fn: Callable[[dict, dict], dict], struct: T.StructType, every: bool) -> Iterator[pa.RecordBatch]:
    """Fold sorted rows key by key; emit the accumulator after every row, or after a key's last one."""
    names = struct.fieldNames()
    current: Any = object()
    acc: dict | None = None
    for batch in rows:
        out = []
        for row in batch.to_pylist():
            if acc is None or row[key] != current:
                if acc is not None and not every:
                    out.append(acc)
                current = row[key]
                acc = {n: row.get(n) for n in names}
            else:
                acc = {n: value for n, value in fn(acc, row).items() if n in names}
            if every:
                out.append(acc)
        yield _batch(out, struct)
    if acc is not None and not every:
        yield _batch([acc], struct)


def fold_by_key(
    df: DataFrame,
    key: str,
    order: list[str] | str,
    fn: Callable[[dict, dict], dict],
    schema: T.StructType | str,
    num_partitions: int | None = None,
    merge: Callable[[dict, dict], dict] | None = None,
) -> DataFrame:
    """Left fold per ``key`` in ``order``: the first row passes through, then
    ``acc = fn(acc, row)``; every row emits the accumulator as a dict matching ``schema``.

    Rows are hash-partitioned by key and sorted within partitions, then streamed through
    ``mapInArrow`` keeping only the current key's accumulator.

    With ``merge`` a key's rows are folded in stretches of the order, each by a task of its own, so
    a hot key is no bottleneck. ``merge(earlier, later)`` gives the accumulator over two neighbouring
    stretches from those of each. ``schema`` must then hold the key. Needs ``spark.checkpoint.dir``.
    """
    orders = [order] if isinstance(order, str) else list(order)
    struct = _as_struct(schema)
    if merge is None:
        parts = df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
        return parts.sortWithinPartitions(key, *orders).mapInArrow(lambda rows: _fold(rows, key, fn, struct, True), struct)

    ranges = df.repartitionByRange(*([num_partitions] if num_partitions else []), key, *orders)
    folded = ranges.sortWithinPartitions(key, *orders).mapInArrow(lambda rows: _fold(rows, key, fn, struct, True), struct)
    # Every task writes one file, so a file holds one stretch of a key at most.
    placed = store_with_places(folded, "folded-stretches")
    names = struct.fieldNames()
    ends = placed.groupBy(key, FILE).agg(F.max_by(F.struct(*names), PLACE).alias("end"))
    several = Window.partitionBy(key)
    ends = ends.withColumn("stretches", F.count("*").over(several)).where("stretches > 1").select("end.*", FILE)
    carry_schema = T.StructType([*struct.fields, ends.schema[FILE]])

    def carried(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What a key's earlier stretches give, for each of its stretches but the first."""
        current, acc = None, None
        for batch in rows:
            out = []
            for row in batch.to_pylist():
                file = row.pop(FILE)
                if acc is not None and row[key] == current:
                    out.append(acc | {FILE: file})
                    acc = merge(acc, row)
                else:
                    current, acc = row[key], row
            yield _batch(out, carry_schema)

    carry = ends.repartition(key).sortWithinPartitions(key, FILE).mapInArrow(carried, carry_schema)
    carry = carry.select(F.col(key).alias("__key"), F.col(FILE).alias("__stretch"), F.struct(*names).alias("__carry"))
    joined = placed.join(carry, F.col(key).eqNullSafe(F.col("__key")) & (F.col(FILE) == F.col("__stretch")), "left")

    def merged(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for row in batch.to_pylist():
                earlier = row.pop("__carry")
                out.append(row if earlier is None else merge(earlier, row))
            yield _batch(out, struct)

    return joined.select(*names, "__carry").mapInArrow(merged, struct)


def aggregate_by_key(
    df: DataFrame, key: str, order: list[str] | str, single: Callable[[dict], dict], merge: Callable[[dict, dict], dict], schema: T.StructType | str
) -> DataFrame:
    """One result per ``key``: ``single(row)`` for one row, ``merge(earlier, later)`` for neighbouring stretches.

    Both return a dict matching ``schema``, which holds the key. The result may depend on the order of
    the rows, but not on where stretches are cut: ``merge`` must be associative. A key's rows are cut
    into ranges of the order; each range gives one row to the last step, so a hot key is no bottleneck.
    """
    orders = [order] if isinstance(order, str) else list(order)
    struct = _as_struct(schema)
    placed = T.StructType([*struct.fields, T.StructField("__from", df.select(F.struct(*orders)).schema[0].dataType)])
    names = struct.fieldNames()

    def single_rows(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            yield _batch([single(row) | {"__from": {o: row[o] for o in orders}} for row in batch.to_pylist()], placed)

    def keep_start(earlier: dict, later: dict) -> dict:
        return merge(earlier, later) | {"__from": earlier["__from"]}

    ranges = df.repartitionByRange(key, *orders).sortWithinPartitions(key, *orders)
    stretches = ranges.mapInArrow(lambda rows: _fold(single_rows(rows), key, keep_start, placed, False), placed)
    gathered = stretches.repartition(key).sortWithinPartitions(key, "__from")
    return gathered.mapInArrow(lambda rows: _fold(rows, key, keep_start, placed, False), placed).select(*names)
