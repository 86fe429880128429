"""Find documents that contain benchmark items, by ranked retrieval and a check of both parts.

The items form a BM25 inverted index. Every passage of every document is a query against it, and all
items are wanted that it scores at a share of what the item's own text would. Block-max WAND skips the
others twice. A block of items is left out if the best that the passage's words give within it is not
enough. In the remaining blocks the lists of postings move on together, past every item that the lists
which have reached it can't lift over the threshold.

Each retrieved item is verified: its question and its answer must both stand in the passage, each within
a stretch hardly longer than itself, where a changed, missing or added word costs no more than itself.

Passages fit the items they are searched for. Items are indexed by length, in classes that double, so a
long item leaves the passages for short ones as they are. Word weights come from all items.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.wordhash import Words, slices, words_of
from tidewater.sources.tables import read_table

# Items searched in one pass over the documents. More items take several passes, so that an index stays small.
PASS_ITEMS = 100_000
MOST_BLOCKS = 256
SHORTEST_PASSAGE = 32

# Words in more than this share of the items decide little. What they can add is known for every
# item beforehand, so that only the others are looked up for every passage.
COMMON = 0.05

_SENTENCE_END = re.compile(r"[.?!][\"')\]]*\s+|\n+")

COLUMNS = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"


def _words(texts: pa.Array) -> Words:
    """Words without case and punctuation."""
    return words_of(pc.utf8_lower(texts), bare=True)


def _in_order(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the part's words that the passage has in the same order (longest common subsequence)."""
    places: dict[int, int] = {}
    for i, word in enumerate(part.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(part)) - 1
    free = every  # one bit for each word; those of the subsequence are cleared
    for word in passage[np.isin(passage, part)].tolist():
        met = free & places[word]
        free = (free + met | free - met) & every
    return 1 - free.bit_count() / len(part) if len(part) else 1.0


def _best_stretch(part: np.ndarray, passage: np.ndarray) -> float:
    """The share of the part's words that some stretch of the passage, about as long as the part, has in order."""
    step = max(1, len(part) // 8)
    starts = range(0, max(1, len(passage) - len(part)), step)
    return max((_in_order(part, passage[k : k + len(part) + 2 * step]) for k in starts), default=1.0)


def _stands(share: float, size: int, overlap: float) -> bool:
    """Whether enough of a part is there; in a short one of three words or more, one may differ."""
    return share >= overlap or (size >= 3 and round((1 - share) * size) <= 1)


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item before its last sentence or line; one of a single sentence has no answer."""
    body = text.rstrip(" .!?\n")
    ends = [match.end() for match in _SENTENCE_END.finditer(body)]
    return (body[: ends[-1]], body[ends[-1] :]) if ends else (body, "")


@dataclass
class Statistics:
    """In how many items each word stands, and how long items are."""

    items: int
    mean_length: float
    terms: np.ndarray
    found: np.ndarray


class ItemIndex:
    """BM25 postings of items, as shares of the score at which an item is retrieved.

    So an item is wanted when the postings of a passage's words add up to 1, whatever its length.
    """

    def __init__(self, ids: list[int], texts: list[str], words: Words, known: Statistics, share: float, k1: float = 1.2, b: float = 0.75) -> None:
        self.ids = ids
        owner = np.repeat(np.arange(len(ids)), words.counts)
        self.terms, index = np.unique(words.hashes, return_inverse=True)
        pairs, counts = np.unique(index * len(ids) + owner, return_counts=True)
        term, self.items = np.divmod(pairs, len(ids))
        found = known.found[np.searchsorted(known.terms, self.terms)]
        idf = np.log1p((known.items - found + 0.5) / (found + 0.5))
        norm = k1 * (1 - b + b * words.counts / max(1.0, known.mean_length))
        scores = idf[term] * counts * (k1 + 1) / (counts + norm[self.items])
        self.least = share * np.bincount(self.items, scores, len(ids))
        self.shares = scores / self.least[self.items]
        self.rare = found <= max(1.0, COMMON * known.items)
        common = np.bincount(self.items, np.where(self.rare[term], 0, self.shares), len(ids))
        size = max(8, -(-len(ids) // MOST_BLOCKS))
        blocks = -(-len(ids) // size)
        # For every word and block: the best share, and where the block's postings begin.
        self.block_best = np.zeros((len(self.terms), blocks), np.float32)
        np.maximum.at(self.block_best, (term, self.items // size), self.shares)
        self.first = np.searchsorted(pairs, np.arange(len(self.terms))[:, None] * len(ids) + np.arange(blocks + 1) * size)
        self.first[:, -1] = np.searchsorted(term, np.arange(len(self.terms)), "right")
        # What a passage's rare words must give for any item of a block to be wanted.
        self.block_bar = 1 - np.maximum.reduceat(common, np.arange(0, len(ids), size)).astype(np.float32) - 1e-3
        self.parts = []
        for i, text in enumerate(texts):
            own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
            size = len(_words(pa.array([question_and_answer(text)[1]])).hashes)
            self.parts.append((own[: len(own) - size], own[len(own) - size :]))
        # A passage is two blocks of words, each as long as the longest item: every item lies whole in one.
        self.half = max(SHORTEST_PASSAGE, int(words.counts.max()))

    def retrieve(self, terms: np.ndarray, block: int) -> list[tuple[int, float]]:
        """The wanted items of a block for a passage with these distinct terms, with their scores, by WAND."""
        best = self.block_best[terms, block].astype(float) + 1e-6
        lists = [
            [int(self.items[at]), at, end, bound]
            for at, end, bound in zip(self.first[terms, block].tolist(), self.first[terms, block + 1].tolist(), best.tolist(), strict=True)
            if at < end
        ]
        found = []
        while lists:
            lists.sort()
            reach, pivot = 0.0, None
            for item, _, _, bound in lists:
                reach += bound
                if reach >= 1:
                    pivot = item
                    break
            if pivot is None:
                break
            if lists[0][0] == pivot:
                total = sum(float(self.shares[at]) for item, at, _, _ in lists if item == pivot)
                if total >= 1 - 1e-9:
                    found.append((pivot, total * float(self.least[pivot])))
                pivot += 1
            # Lists behind the pivot skip to it; no item before it can be wanted.
            for postings in lists:
                if postings[0] < pivot:
                    postings[1] += int(np.searchsorted(self.items[postings[1] : postings[2]], pivot))
                    postings[0] = int(self.items[postings[1]]) if postings[1] < postings[2] else -1
            lists = [postings for postings in lists if postings[0] >= 0]
        return found

    def passages(self, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """The passages that may reach an item: document, words, distinct terms, and the blocks of items."""
        place = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[place] == words.hashes
        # Every word of a half passage counts once, with the best it gives to any item of an index block.
        halves = -(-words.counts // self.half)
        begins = np.append(0, np.cumsum(halves))
        owner = np.repeat(np.arange(len(halves)), words.counts)
        half = begins[owner] + (np.arange(len(owner)) - words.bounds[owner]) // self.half
        half, term = np.divmod(np.unique(half[known] * len(self.terms) + place[known]), len(self.terms))
        first = np.searchsorted(half, np.arange(begins[-1] + 1))
        rare = self.rare[term]
        holders, at = np.unique(half[rare], return_index=True)
        most = np.zeros((begins[-1] + 1, self.block_best.shape[1]), np.float32)
        if len(holders):
            most[holders] = np.add.reduceat(self.block_best[term[rare]], at)
        inner = ~np.isin(np.arange(1, begins[-1] + 1), begins)  # a passage ends with its document
        most[:-1][inner] += most[1:][inner]
        enough = most[:-1] >= self.block_bar
        for i in np.flatnonzero(enough.any(axis=1)).tolist():
            doc = int(np.searchsorted(begins, i, "right")) - 1
            start = words.bounds[doc] + (i - begins[doc]) * self.half
            terms = np.unique(term[first[i] : first[min(i + 2, begins[doc + 1])]])
            yield doc, words.hashes[start : min(start + 2 * self.half, words.bounds[doc + 1])], terms, np.flatnonzero(enough[i])


def _search(batches: Iterator[pa.RecordBatch], indexes: list[ItemIndex], overlap: float) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in COLUMNS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64()]
    for batch in batches:
        for part in slices(batch, "text"):
            words = _words(part.column("text"))
            ids = part.column("doc_id").to_pylist()
            rows = []
            for index in indexes:
                found: dict[tuple[int, int], tuple] = {}
                for doc, passage, terms, blocks in index.passages(words):
                    for item, score in (hit for block in blocks.tolist() for hit in index.retrieve(terms, block)):
                        if (doc, item) in found and found[doc, item][0] >= score:
                            continue
                        shares = [_best_stretch(piece, passage) for piece in index.parts[item]]
                        if all(_stands(share, len(piece), overlap) for share, piece in zip(shares, index.parts[item], strict=True)):
                            found[doc, item] = (score, *shares)
                rows += [(ids[doc], index.ids[item], *values) for (doc, item), values in found.items()]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _words(batch.column("text"))
        owner = np.repeat(np.arange(batch.num_rows), words.counts)
        pairs = np.unique(np.stack([owner.astype(np.uint64), words.hashes]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[1].view(np.int64)), pa.array(np.zeros(pairs.shape[1], np.int64))], ["word", "length"])
        yield pa.RecordBatch.from_arrays([pa.array([None] * batch.num_rows, pa.int64()), pa.array(words.counts)], ["word", "length"])


def item_statistics(items: DataFrame) -> Statistics:
    """Word counts over all items; they grow with the benchmark, not with the documents."""
    counts = items.select("text").mapInArrow(_distinct_words, "word long, length long")
    counts = counts.groupBy("word").agg(F.count("*").alias("n"), F.sum("length").alias("words")).toArrow()
    whole = pc.is_null(counts["word"])
    total = counts.filter(whole).to_pylist()[0] if pc.any(whole).as_py() else {"n": 0, "words": 0}
    counts = counts.filter(pc.invert(whole))
    terms, found = counts["word"].to_numpy().view(np.uint64), counts["n"].to_numpy()
    order = np.argsort(terms)
    return Statistics(total["n"], total["words"] / max(1, total["n"]), terms[order], found[order])


def item_indexes(rows: list[tuple[int, str]], known: Statistics, share: float) -> list[ItemIndex]:
    """One index for each class of lengths among the items."""
    sizes = _words(pa.array([text for _, text in rows], pa.string())).counts
    classes = np.ceil(np.log2(np.maximum(sizes, SHORTEST_PASSAGE))).astype(int)
    indexes = []
    for k in np.unique(classes):
        ids, texts = zip(*(row for row, own in zip(rows, classes, strict=True) if own == k), strict=True)
        indexes.append(ItemIndex(list(ids), list(texts), _words(pa.array(texts, pa.string())), known, share))
    return indexes


def find_contamination(docs: DataFrame, items: DataFrame, share: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """Find the benchmark items that stand in each document.

    `docs` has doc_id and text, `items` item_id and text; other columns are ignored. Returns one row
    per document and item found: doc_id, item_id, score (the best passage's BM25 score),
    question_overlap and answer_overlap: the share of their words that a stretch of that passage, about
    as long as the part, has in order. Each is at least `overlap`, or a single word of three or more
    differs. The answer is the item's last sentence or line. Case and punctuation don't matter.

    Items without words are left out; null and empty texts contain nothing. Repeated rows of `docs`
    are searched as often as they occur. Empty inputs give an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.select(F.col("item_id").cast("long"), "text").where("text rlike '[^\\\\s\\\\p{Punct}]'")
    known = item_statistics(items)
    found = docs.sparkSession.createDataFrame([], COLUMNS)
    passes = -(-known.items // PASS_ITEMS)
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).orderBy("item_id", "text").collect()
        indexes = item_indexes([tuple(row) for row in rows], known, share)
        found = found.unionByName(docs.mapInArrow(partial(_search, indexes=indexes, overlap=overlap), COLUMNS))
    return found


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` that contain no benchmark item, with all their columns."""
    found = find_contamination(docs, items).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the items."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
