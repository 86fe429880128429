"""Pack tokenised documents into training sequences of a fixed length with little padding.

Documents are cut into full sequences and one rest each. The rests are packed first-fit decreasing:
longest first, each into the first sequence that has room, which a tournament tree of the free
capacities finds in logarithmic time. Packing runs independently in groups of documents drawn at
random, so that no task sees more than one group and every group has the corpus's mix of lengths.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken.registry
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.wordhash import slices
from tidewater.sources.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}

# Documents in a packing group, about.
GROUP_DOCS = 8192

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def byte_pairs(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in a folder of tokenizer files; a Python worker loads it once."""
    loaded = tiktoken.registry.ENCODINGS
    name = f"byte_bpe_50k in {folder}"
    if name not in loaded:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        loaded[name] = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)
    return loaded[name]


def token_ids(text: str, folder: str) -> list[int]:
    """The token ids of a text.

    The fast library gives up on runs of very many blanks. Such texts go to the slower one, which
    reads the same vocabulary and gives the same ids.
    """
    try:
        return byte_pairs(folder).encode(text, allowed_special="all")
    except ValueError:
        return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids


def ordinary_ids(text: str, folder: str) -> list[int]:
    """The token ids of a text in which the strings of special tokens are plain text."""
    try:
        return byte_pairs(folder).encode_ordinary(text)
    except ValueError:
        tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids


def _cut(batches: Iterator[pa.RecordBatch], folder: str, length: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """Tokenise documents and cut each into pieces of `length` ids and a rest."""
    for batch in batches:
        for part in slices(batch, "text"):
            docs, starts, lengths, sums, totals, ids = [], [], [], [], [], []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                own = np.array([*token_ids(text or "", folder), end_id], "<u4")
                for start in range(0, len(own), length):
                    piece = own[start : start + length]
                    docs.append(doc_id)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
                    totals.append(len(own))
                ids.append(own)
            columns = [pa.array(values, pa.int64()) for values in (docs, starts, lengths, sums, totals)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
                columns.append(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)


class Capacities:
    """A tournament tree over bins: every inner node holds the larger free capacity of its two."""

    def __init__(self, bins: int, capacity: int) -> None:
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put an item into the first bin that has room for it; return the bin."""
        free, at = self.free, 1
        while at < self.leaves:
            at *= 2
            if free[at] < size:
                at += 1
        place = at - self.leaves
        free[at] -= size
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
        return place


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item; ties keep their order."""
    bins = np.zeros(len(sizes), np.int64)
    tree = Capacities(len(sizes), capacity)
    for i in np.argsort(-sizes, kind="stable").tolist():
        bins[i] = tree.place(int(sizes[i]))
    return bins


def _pack_group(key: tuple, pieces: pa.Table, length: int) -> pa.Table:
    pieces = pieces.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    bins = first_fit_decreasing(pieces["length"].to_numpy(), length)
    order = np.argsort(bins, kind="stable")
    pieces, bins = pieces.take(pa.array(order)), bins[order]
    ends = np.cumsum(pieces["length"].to_numpy())
    begins = ends - pieces["length"].to_numpy()
    offsets = begins - begins[np.searchsorted(bins, bins)]
    sequence = (np.int64(key[0].as_py()) << np.int64(32)) + bins
    pieces = pieces.drop_columns(["packing_group"])
    return pieces.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets))


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, length: int = 1024, end_id: int = 0, seed: int = 7, with_ids: bool = True
) -> DataFrame:
    """Pack documents into sequences of at most `length` token ids.

    `tokenizer_dir` holds the vocabulary files and is the same on every executor. `docs` has doc_id
    (integer) and text; other columns are ignored. Every document gets `end_id`
    after its last token. Returns one row per piece: doc_id, start (ids of its document before it),
    length, ids_crc32 (of its ids as little-endian unsigned 32-bit numbers), doc_tokens, ids (if
    `with_ids`), sequence_id, offset (where it begins in its sequence; pieces leave no gaps).

    Null and empty texts have the end id only. Documents longer than a sequence are cut. Repeated
    rows are packed as often as they occur. An empty table gives an empty result.
    """
    columns = PIECES + ", ids array<int>" * with_ids
    groups = max(1, docs.count() // GROUP_DOCS)
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_cut, folder=tokenizer_dir, length=length, end_id=end_id, with_ids=with_ids), columns
    )
    return (
        pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(groups)))
        .groupBy("packing_group")
        .applyInArrow(lambda key, pieces: _pack_group(key, pieces, length), columns + ", sequence_id long, offset long")
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"], with_ids=False)
