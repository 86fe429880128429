"""Remove passages that repeat across documents: repeated windows of words merge into intervals.

Every run of `length` consecutive words gets a Rabin-Karp hash. The hashes are gathered in Spark,
which finds for each the smallest doc_id it starts in. In every other document the window is a
repeat, and a document's repeated windows merge into maximal intervals of words to remove.

Windows that repeat within the documents a task holds are settled there: only the first document's
copy travels on. A passage shared by a large part of the corpus therefore costs one entry for every
few megabytes of text, not one for every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import packed
from tidewater.llm.wordhash import slices, words_of
from tidewater.sources.tables import read_table


def _repeats(hashes: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether each window also starts in a document with a smaller id."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    first = np.ones(len(ordered), bool)
    first[1:] = ordered[1:] != ordered[:-1]
    repeated = np.zeros(len(hashes), bool)
    if not first.all():
        smallest = np.minimum.reduceat(docs[order], np.flatnonzero(first))
        repeated[order] = docs[order] > smallest[np.cumsum(first) - 1]
    return repeated


def _settled(docs: np.ndarray, places: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Known repeats, on their way to the partition of their document; they carry no hashes."""
    for chunk in packed.in_chunks({"docs": docs, "places": places}):
        batch = packed.pack(chunk["docs"] % parts, parts, **chunk)
        yield batch.add_column(1, "hashes", pa.array([b""] * batch.num_rows, pa.binary()))


def _deal_windows(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    fresh = packed.Gatherer(parts, lambda x: packed.by_range(x["hashes"], parts))
    for batch in batches:
        for part in slices(batch, "text"):
            words = words_of(part.column("text"))
            starts, hashes = words.windows(length)
            owner = np.searchsorted(words.bounds, starts, "right") - 1
            docs, places = part.column("doc_id").to_numpy()[owner], (starts - words.bounds[owner]).astype(np.int32)
            known = _repeats(hashes, docs)
            yield from _settled(docs[known], places[known], parts)
            yield from fresh.add(hashes=hashes[~known], docs=docs[~known], places=places[~known])
    yield from fresh.rest()


def _find_repeats(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Compare the windows of each hash range; pass on what is settled already."""
    for rows in packed.each_partition(batches):
        open_windows = []
        for batch in rows:
            settled = pa.compute.equal(pa.compute.binary_length(batch.column("hashes")), 0)
            yield batch.filter(settled)
            open_windows.append(batch.filter(pa.compute.invert(settled)))
        x = packed.unpack(open_windows, hashes=np.uint64, docs=np.int64, places=np.int32)
        repeated = _repeats(x["hashes"], x["docs"])
        yield from _settled(x["docs"][repeated], x["places"][repeated], parts)


def _merge(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Merge each document's repeated windows into maximal intervals of words."""
    for rows in packed.each_partition(batches):
        x = packed.unpack(rows, docs=np.int64, places=np.int32)
        order = np.lexsort((x["places"], x["docs"]))
        docs, places = x["docs"][order], x["places"][order]
        begins = np.ones(len(docs), bool)
        begins[1:] = (docs[1:] != docs[:-1]) | (places[1:] > places[:-1] + length)
        first = np.flatnonzero(begins)
        last = np.append(first[1:], len(docs))[: len(first)] - 1
        docs, starts, ends = docs[first], places[first], places[last] + length
        ids, at = np.unique(docs, return_index=True)
        offsets = pa.array(np.append(at, len(docs)), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int32())) for values in (starts, ends)]
        yield pa.RecordBatch.from_arrays([pa.array(ids), *lists], ["doc_id", "starts", "ends"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            counts, removed, kept = [], [], []
            columns = (part.column(name).to_pylist() for name in ("starts", "ends"))
            for text, starts, ends in zip(part.column("text"), *columns, strict=True):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                counts.append(len(words))
                for start, end in zip(reversed(starts or []), reversed(ends or []), strict=True):
                    del words[start:end]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            arrays = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())]
            texts = pa.array(kept, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*arrays, texts], ["doc_id", "n_words", "n_removed", "kept_text"])


def repeated_intervals(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, starts, ends): the words, counted from 0, that windows repeated from smaller doc_ids cover.

    Ends are exclusive, and intervals of a document neither overlap nor touch. Documents without
    repeats have no row.
    """
    parts = packed.partitions(docs)
    columns = packed.schema("hashes", "docs", "places")
    windows = (
        docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
        .mapInArrow(partial(_deal_windows, length=length, parts=parts), columns)
    )
    repeats = packed.exchange(windows, parts).mapInArrow(partial(_find_repeats, parts=parts), columns)
    intervals = "doc_id long, starts array<int>, ends array<int>"
    return packed.exchange(repeats, parts).mapInArrow(partial(_merge, length=length), intervals)


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every word covered by a window of `length` words that starts in an earlier document too.

    `docs` has doc_id (integer) and text; other columns are ignored. Words are runs of characters
    other than ASCII white space, compared as they are. Windows are judged on the input, not on
    what is left. Returns one row per row of `docs`: doc_id, n_words, n_removed, kept_text (the
    kept words joined by one space).

    Null, empty and short texts keep all they have. A window repeated within one document only
    stays. Rows that share a doc_id count as one document: an interval found in one is removed from
    all. Rows without doc_id are kept whole. An empty table gives an empty result.
    """
    # The intervals are small, so they are hashed and the texts are not sorted.
    found = repeated_intervals(docs, length).hint("shuffle_hash")
    joined = docs.select(F.col("doc_id").cast("long"), "text").join(found, "doc_id", "left")
    return joined.mapInArrow(_remove, "doc_id long, n_words long, n_removed long, kept_text string")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 50 words or more from earlier ones are removed."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
