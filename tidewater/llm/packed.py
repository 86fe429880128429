"""Send many small numeric entries through a shuffle as few rows of packed arrays.

A corpus has a shingle or window hash for nearly every word. As rows of their own they cost more
for row headers and object handling than for their content, so a task packs all its entries bound
for one partition into one row with a binary column per array. Spark shuffles, spills and retries
these rows like any others; the receiving task reads the arrays back without copying.

A partition's entries have to fit in memory, so the number of partitions follows from the size of
the texts. Beyond `MOST_TASKS` partitions a task gets several, sorted by Spark, and reads them one
after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text whose entries share a partition: some 10 million words, or 250 MB of entries.
PART_BYTES = 64 << 20
# Tasks of a packed shuffle, at most; what Spark keeps for a shuffle grows with their square.
MOST_TASKS = 20_000
# Entries that a task gathers for each partition before it sends them, and for all together at most.
ROW_ENTRIES, HELD_ENTRIES = 16, 1 << 22


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions(docs: DataFrame, text: str = "text") -> int:
    """How many partitions the words of these texts need: at least the session's shuffle width."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(shuffle_width(docs.sparkSession), -(-size // PART_BYTES))


def exchange(rows: DataFrame, parts: int) -> DataFrame:
    """Bring the packed rows of every partition together; see `each_partition`."""
    if parts <= MOST_TASKS:
        return rows.repartitionById(parts, "part")
    return rows.repartitionById(MOST_TASKS, F.col("part") % MOST_TASKS).sortWithinPartitions("part")


def each_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[pa.RecordBatch]]:
    """The rows that reached this task, one partition after the other."""

    def pieces() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            part = batch.column("part").to_numpy()
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            for start, end in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                yield int(part[start]), batch.slice(start, end - start)

    for _, rows in groupby(pieces(), key=lambda piece: piece[0]):
        yield (piece for _, piece in rows)


def schema(*columns: str) -> str:
    return ", ".join(["part int", *(f"{name} binary" for name in columns)])


def by_range(hashes: np.ndarray, parts: int, top: int = 2**64) -> np.ndarray:
    """The partition of each 64-bit hash below `top`, in the order of the hashes."""
    return np.minimum((hashes >> np.uint64(32)) * np.uint64(parts) // np.uint64(top >> 32), np.uint64(parts - 1))


def pack(part: np.ndarray, parts: int, **columns: np.ndarray) -> pa.RecordBatch:
    """One row per partition that has entries; entries keep their order.

    Signed integers are written byte by byte (all lowest bytes, then the next), because the high
    bytes of ids and places repeat and compress to almost nothing. Hashes (unsigned) are not.
    """
    order = np.argsort(part.astype(np.uint16 if parts < 2**16 else np.uint32), kind="stable")
    edges = np.append(0, np.cumsum(np.bincount(part.astype(np.int64), minlength=parts)))
    used = np.flatnonzero(np.diff(edges))
    arrays = [pa.array(used, pa.int32())]
    for values in columns.values():
        values = values[order]
        cells = [values[edges[i] : edges[i + 1]] for i in used]
        if values.dtype.kind == "i":
            cells = [cell.view(np.uint8).reshape(-1, values.itemsize).T for cell in cells]
        arrays.append(pa.array([cell.tobytes() for cell in cells], pa.binary()))
    return pa.RecordBatch.from_arrays(arrays, ["part", *columns])


class Gatherer:
    """Gathers entries until rows of them are worth their headers, however many partitions there are."""

    def __init__(self, parts: int, assign: Callable[[dict[str, np.ndarray]], np.ndarray]) -> None:
        self.parts, self.assign = parts, assign
        self.enough = min(ROW_ENTRIES * parts, HELD_ENTRIES)
        self.held: list[dict[str, np.ndarray]] = []
        self.size = 0

    def add(self, **columns: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append(columns)
        self.size += len(next(iter(columns.values())))
        if self.size >= self.enough:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            columns = {name: np.concatenate([held[name] for held in self.held]) for name in self.held[0]}
            yield pack(self.assign(columns), self.parts, **columns)
        self.held, self.size = [], 0


def unpack(batches: Iterable[pa.RecordBatch], **types: type) -> dict[str, np.ndarray]:
    """All entries that reached this task, an array per column."""
    found: dict[str, list[np.ndarray]] = {name: [np.zeros(0, kind)] for name, kind in types.items()}
    for batch in batches:
        for name, kind in types.items():
            for cell in batch.column(name):
                values = np.frombuffer(cell.as_buffer(), np.uint8)
                if np.dtype(kind).kind == "i":
                    values = np.ascontiguousarray(values.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1)
                found[name].append(values.view(kind))
    return {name: np.concatenate(arrays) for name, arrays in found.items()}


def in_chunks(values: dict[str, np.ndarray], rows: int = 1 << 20) -> Iterator[dict[str, np.ndarray]]:
    """Cut long arrays, so that no packed row grows beyond a few megabytes."""
    for start in range(0, len(next(iter(values.values()))), rows):
        yield {name: array[start : start + rows] for name, array in values.items()}
