"""Align the tokens that two tokenizers give the same text, and find which tokens correspond.

Both tokenizers cut the same bytes, so their tokens are two ascending lists of end positions. The
shorter list drives a galloping search into the longer one: steps of doubling length find a range,
and a binary search ends within it. The rank that every end gets there tells two things. Ends that
both lists have cut the text into groups of tokens with equal bytes, and the difference of two
neighbouring ranks is the range of tokens that overlap the one between them.

How many documents link a pair of ids shows which token of the second vocabulary stands for one of
the first, for instance to carry embeddings over from one model to another. A corpus has few
distinct pairs but links them in nearly every document. So documents are handled in blocks of a few
megabytes: a block sends each of its pairs once, and gets the count of each back once.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.sequence_packing import byte_pairs, ordinary_ids
from tidewater.llm.stored import stored
from tidewater.llm.wordhash import slices
from tidewater.sources.tables import read_table

ALIGNED = (
    "doc_id long, block long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "pairs array<long>, times array<int>"
)

# A pair of ids is one number: the first id times this, plus the second.
PAIR = 1 << 32


class Vocabulary:
    """The bytes of every token, and the token's id as text with each mark that can follow it in a group."""

    def __init__(self, tokens: list[bytes], marks: str) -> None:
        self.tokens = pa.array(tokens, pa.binary())
        self.lengths = np.array([len(token) for token in tokens], np.int64)
        self.written = pa.array([f"{i}{mark}" for mark in marks for i in range(len(tokens))])


@lru_cache(maxsize=2)
def vocabularies(folder: str) -> tuple[Vocabulary, Vocabulary, sentencepiece.SentencePieceProcessor]:
    """Both vocabularies in a folder of tokenizer files; a Python worker loads them once."""
    first = byte_pairs(folder)
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    second = [
        bytes([int(name[3:-1], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)
    ]
    return Vocabulary([first.decode_single_token_bytes(i) for i in range(first.n_vocab)], ",|"), Vocabulary(second, ",;"), pieces


def gallop(short: list[int], long: list[int]) -> list[int]:
    """For every value of an ascending list, how many values of another ascending list are smaller.

    The last value of `long` is at least as large as every one of `short`.
    """
    ranks, at, last = [], 0, len(long) - 1
    for value in short:
        if long[at] < value:
            step = 1
            while at + step < last and long[at + step] < value:
                at += step
                step *= 2
            at = at + 1 if step == 1 else bisect_left(long, value, at + 1, min(at + step, last))
        ranks.append(at)
    return ranks


def overlaps(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For tokens given by their ends: first and last overlapping token of `long`, and whether both end there."""
    ranks = np.array(gallop(short.tolist(), long.tolist()), np.int64)
    common = long[ranks] == short if len(short) else np.zeros(0, bool)
    return np.append(0, (ranks + common)[:-1])[: len(ranks)], ranks, common


def _joined(ids: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary) -> pa.Array:
    """The bytes that the tokens of every text have together."""
    tokens = vocabulary.tokens.take(pa.array(ids))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), tokens), b"")


def _written(a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, bounds: np.ndarray, folder: str) -> pa.Array:
    """The groups of every text: `a1,a2|b1;a3|b2,b3`."""
    first, second, _ = vocabularies(folder)
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    texts = pa.concat_arrays([first.written.take(pa.array(a + last_a * len(first.tokens))), second.written.take(pa.array(b + last_b * len(second.tokens)))])
    order = np.argsort(np.append(2 * group_a, 2 * group_b + 1), kind="stable")
    lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), texts.take(pa.array(order)))
    return pc.utf8_rtrim(pc.binary_join(lists, ""), ";")


def _align(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    first, second, pieces = vocabularies(folder)
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for part in slices(batch, "text"):
            texts = [text or "" for text in part.column("text").to_pylist()]
            encoded = [[ordinary_ids(" " + text, folder) for text in texts], pieces.encode(texts, num_threads=1)]
            n_a, n_b = (np.array([len(own) for own in ids]) for ids in encoded)
            a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in encoded)
            wanted = pa.array([b" " + text.encode() for text in texts], pa.binary())
            usable = np.array([text != "" for text in texts])
            for ids, counts, vocabulary in ((a, n_a, first), (b, n_b, second)):
                usable &= pc.equal(_joined(ids, np.append(0, np.cumsum(counts)), vocabulary), wanted).to_numpy(zero_copy_only=False)
            a, b = a[np.repeat(usable, n_a)], b[np.repeat(usable, n_b)]
            n_a, n_b = n_a * usable, n_b * usable
            # The usable texts of a slice lie behind one another, so one search aligns them all.
            ends_a, ends_b = np.cumsum(first.lengths[a]), np.cumsum(second.lengths[b])
            swapped = len(b) < len(a)
            short, long = (ends_b, ends_a) if swapped else (ends_a, ends_b)
            low, high, common = overlaps(short, long)
            shared = np.zeros(len(long), bool)
            shared[high[common]] = True
            last_a, last_b = (shared, common) if swapped else (common, shared)
            counts = high - low + 1
            driver = np.repeat(np.arange(len(short)), counts)
            other = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(len(driver))
            left, right = (other, driver) if swapped else (driver, other)
            owner_a = np.repeat(np.arange(len(texts)), n_a)
            # The ids of both vocabularies and the place in a slice fit into one number each.
            keys, times = np.unique(owner_a[left] << 40 | a[left] << 20 | b[right], return_counts=True)
            pairs = (keys >> 20 & 0xFFFFF) * PAIR + (keys & 0xFFFFF)
            lists = pa.array(np.searchsorted(keys >> 40, np.arange(len(texts) + 1)), pa.int32())
            bounds = np.append(0, np.cumsum(n_a + n_b))
            arrays = [
                part.column("doc_id"), pa.array(np.full(len(texts), block)), pa.array(n_a), pa.array(n_b),
                pa.array(np.bincount(owner_a, last_a, len(texts)).astype(np.int64)),
                pa.array(np.bincount(owner_a[left], minlength=len(texts))),
                _written(a, b, last_a, last_b, bounds, folder),
                pa.ListArray.from_arrays(lists, pa.array(pairs)), pa.ListArray.from_arrays(lists, pa.array(times, pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in ALIGNED.split(", ")])
            block += 1


def align_tokens(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Align the byte-level tokens (A) and the sentence pieces (B) of every text.

    `docs` has doc_id (integer) and text; other columns are ignored. Both encode a blank followed by
    the text, and strings of special tokens are plain text. Returns one row per row of `docs`: doc_id,
    n_a and n_b (tokens), n_groups, n_links (pairs of tokens with overlapping bytes), groups (the ids
    of every group, as `a1,a2|b1;a3|b2,b3`), pairs (distinct linked ids: A's times 2**32 plus B's),
    times (how many links each has) and block (documents that were aligned together).

    Null and empty texts have no tokens, nor have texts that a tokenizer changes (such as those with
    U+2581, which stands for a blank). Repeated rows are aligned as often as they occur. An empty
    table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_align, folder=tokenizer_dir), ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, docs, best) for every linked pair of ids: documents that link it, and whether no other
    pair of the same first id is linked in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = stored(counts, "pair-counts").withColumn("a", F.expr(f"pair div {PAIR}"))
    most = counts.groupBy("a").agg(F.max("docs").alias("most"))
    return counts.join(most, "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _score(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the counts of a block's pairs by document."""
    counts = counts.sort_by("pair")
    known, docs, best = (counts[name].to_numpy() for name in ("pair", "docs", "best"))
    pairs, times = (documents[name].combine_chunks() for name in ("pairs", "times"))
    owner = np.repeat(np.arange(len(pairs)), pc.list_value_length(pairs).to_numpy())
    place = np.searchsorted(known, pairs.flatten().to_numpy())
    times = times.flatten().to_numpy()
    # Summed as integers, which a weighted bincount would not do.
    sums = [np.zeros(len(pairs), np.int64) for _ in range(2)]
    for total, weight in zip(sums, (best, docs), strict=True):
        np.add.at(total, owner, times * weight[place])
    kept = documents.drop_columns(["block", "pairs", "times"])
    return kept.append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """Add to aligned documents how common their links are in the whole corpus.

    `aligned` comes from `align_tokens`, with columns of any other name added or left out. `n_best` is
    the number of links that are the most common of their first id, ties included; `count_sum` is the
    number of documents that have a link's pair, summed over all links. `block`, `pairs` and `times` go.
    """
    aligned = stored(aligned, "aligned-documents")
    held = aligned.select(F.col("block").alias("holder"), F.explode("pairs").alias("pair")).distinct()
    answers = held.join(pair_counts(aligned), "pair")
    fields = [field for field in aligned.schema if field.name not in ("block", "pairs", "times")]
    schema = T.StructType([*fields, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    return aligned.groupBy("block").cogroup(answers.groupBy("holder")).applyInArrow(_score, schema)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document."""
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])
    hashed = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    return with_pair_counts(aligned.withColumn("groups_sha256", hashed).drop("groups"))
