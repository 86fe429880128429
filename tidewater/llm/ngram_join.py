"""Find documents whose word n-grams overlap strongly: an exact set-similarity join.

Two documents link when the Jaccard similarity of their sets of word n-grams reaches a threshold.
The join never compares all pairs:

1. Equal sets become one class, so exact copies cost one set however many there are.
2. N-grams get one global order, rare ones first. Two similar sets must share an n-gram among the
   first few of each (the prefix filter), and most sets are dropped here, because their first
   n-grams occur nowhere else.
3. Sets that share such n-grams form candidate groups. A group's sets are kept by families, as
   their few differences from what most of the family hold. A set looks up its own differences
   there, and passes by families that are too far away.

Only links that join separate groups are kept, so a family of near copies gives one link per
member, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import packed
from tidewater.llm.graph import connected_components
from tidewater.llm.wordhash import mix, run_hashes, slices, words_of
from tidewater.session import ensure_context_checkpoint
from tidewater.sources.tables import read_table

# N-grams are ordered by their document counts only in this share of the hash space; the others
# follow in the order of their hashes. Counting fewer n-grams keeps the shuffle small, and a set
# still has far more counted n-grams than its prefix needs.
COUNTED = 3 * 2**61

# A candidate group is compared in blocks of about so many n-grams and sets at most.
BLOCK_NGRAMS, BLOCK_SETS = 1 << 20, 10_000

# Less than any room for differences.
TAKEN = -(2**62)


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of every text in ascending order, where each text's begin, set ids.

    Words are compared with A to Z in lower case. A text with fewer than n words has one n-gram of
    all its words; a text without words has none, and set id 0.
    """
    words = words_of(texts, lower=True)
    starts, hashes = words.windows(n)
    owner = np.searchsorted(words.bounds, starts, "right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        hashes = np.append(hashes, run_hashes(words.hashes, words.bounds[short], words.bounds[short + 1]))
        owner = np.append(owner, short)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[new], owner[new]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes)))
    sizes = np.diff(bounds)
    ids = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)) >> np.uint64(1)
    return hashes, bounds, np.where(sizes > 0, ids, 0).astype(np.int64)


def prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of its first n-grams a set needs, so that every similar set shares one of them."""
    return sizes + (-sizes * percent) // 100 + 1


def _identify(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            _, bounds, ids = ngram_sets(part.column("text"), n)
            arrays = [part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(ids, mask=ids == 0)]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "set_id"])


def _partition(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each n-gram: counted ones and the others are each spread over all of them."""
    late = hashes >= COUNTED
    return np.where(late, packed.by_range(hashes - np.uint64(COUNTED) * late, parts, 2**64 - COUNTED), packed.by_range(hashes, parts, COUNTED))


def _deal_ngrams(batches: Iterator[pa.RecordBatch], n: int, percent: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Send the counted n-grams of every set to the partition of their hash."""
    seen: set[int] = set()
    dealt = packed.Gatherer(parts, lambda x: _partition(x["ngrams"], parts))
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, bounds, ids = ngram_sets(part.column("text"), n)
            sizes = np.diff(bounds)
            fresh = np.zeros(len(ids), bool)
            for i, key in enumerate(ids.tolist()):
                if key and key not in seen:
                    seen.add(key)
                    fresh[i] = True
            owner = np.repeat(np.arange(len(ids)), sizes)
            counted = np.bincount(owner, hashes < COUNTED, minlength=len(ids)).astype(np.int64)
            # Hashes ascend within a set: the counted ones, then what its prefix needs beyond them.
            taken = np.maximum(counted, np.minimum(sizes, prefix_length(sizes, percent)))
            place = np.arange(len(hashes)) - bounds[owner]
            keep = fresh[owner] & (place < taken[owner])
            hashes, owner = hashes[keep], owner[keep]
            yield from dealt.add(
                ngrams=hashes, sets=ids.view(np.uint64)[owner],
                sizes=sizes[owner].astype(np.int32), counted=counted[owner].astype(np.int32),
            )
    yield from dealt.rest()


def _count_ngrams(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Count the sets of every n-gram; send those in several sets to the partition of their set."""
    for rows in packed.each_partition(batches):
        x = packed.unpack(rows, ngrams=np.uint64, sets=np.uint64, sizes=np.int32, counted=np.int32)
        order = np.argsort(x["ngrams"])
        ngrams = x["ngrams"][order]
        repeated = np.zeros(len(ngrams), bool)
        repeated[1:] = ngrams[1:] == ngrams[:-1]
        repeated[:-1] |= repeated[1:]
        order = order[repeated]
        order = order[np.lexsort((x["sets"][order], x["ngrams"][order]))]
        x = {name: values[order] for name, values in x.items()}
        first = np.ones(len(order), bool)  # a set can arrive from several tasks
        first[1:] = (x["ngrams"][1:] != x["ngrams"][:-1]) | (x["sets"][1:] != x["sets"][:-1])
        x = {name: values[first] for name, values in x.items()}
        _, index, counts = np.unique(x["ngrams"], return_inverse=True, return_counts=True)
        x["found"] = counts[index].astype(np.int32)
        x = {name: values[x["found"] > 1] for name, values in x.items()}
        for chunk in packed.in_chunks(x):
            yield packed.pack(chunk["sets"] % np.uint64(parts), parts, **chunk)


def _prefixes(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The shared n-grams within each set's prefix."""
    for rows in packed.each_partition(batches):
        x = packed.unpack(rows, ngrams=np.uint64, sets=np.uint64, sizes=np.int32, counted=np.int32, found=np.int32)
        late = x["ngrams"] >= COUNTED
        order = np.lexsort((x["ngrams"], np.where(late, 0, x["found"]), late, x["sets"]))
        x = {name: values[order] for name, values in x.items()}
        late = late[order]
        sets, index, shared = np.unique(x["sets"], return_inverse=True, return_counts=True)
        early = np.bincount(index, ~late, minlength=len(sets)).astype(np.int64)
        start = np.cumsum(shared) - shared
        alone = x["counted"] - early[index]  # counted n-grams of this set only; they come first
        place = np.arange(len(index)) - start[index] + alone
        keep = late | (place < prefix_length(x["sizes"].astype(np.int64), percent))
        arrays = [pa.array(x["ngrams"][keep].view(np.int64)), pa.array(x["sets"][keep].view(np.int64))]
        yield pa.RecordBatch.from_arrays(arrays, ["ngram", "set_id"])


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class Families:
    """N-gram sets as differences from what most sets of their family hold.

    Near copies differ in a few n-grams, so a set is compared with a whole family by looking up only
    its own differences. Every set is compared with every family, unless the family's base is too
    far away: two sets differ by at least the difference of their distances to the base.
    """

    def __init__(self, ngrams: np.ndarray, sizes: np.ndarray, percent: int) -> None:
        """`ngrams` holds the numbered n-grams of all sets, set after set; `sizes` their lengths."""
        self.percent, self.width = percent, int(ngrams.max()) + 1
        self.ngrams, self.sizes = ngrams, sizes
        self.bounds = np.append(0, np.cumsum(sizes))
        owner = np.repeat(np.arange(len(sizes)), sizes)
        family = self._families(owner)
        self.members = np.argsort(family, kind="stable")
        self.first = np.searchsorted(family[self.members], np.arange(family.max() + 2))
        place = np.empty(len(sizes), np.int64)
        place[self.members] = np.arange(len(sizes))
        # A family's base: the n-grams of more than half of its sets.
        held, counts = np.unique(family[owner] * self.width + ngrams, return_counts=True)
        held = held[2 * counts > np.diff(self.first)[held // self.width]]
        self.base = held % self.width
        self.base_bounds = np.searchsorted(held // self.width, np.arange(len(self.first)))
        order = np.argsort(self.base, kind="stable")
        self.base_family = (held // self.width)[order]
        self.base_start = np.searchsorted(self.base[order], np.arange(self.width + 1))
        # Every set's differences from its base, to be looked up by family and n-gram.
        starts, ends = self.base_bounds[family], self.base_bounds[family + 1]
        expected = np.repeat(np.arange(len(sizes)), ends - starts) * self.width + self.base[_ranges(starts, ends)]
        differences = np.setxor1d(owner * self.width + ngrams, expected, assume_unique=True)
        sets = differences // self.width
        keys = family[sets] * self.width + differences % self.width
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], place[sets[order]]
        self.place, self.family = place, family
        away = np.bincount(place[sets], minlength=len(sizes))
        self.farthest = np.maximum.reduceat(away, self.first[:-1])
        self.room = (100 - percent) * sizes[self.members] - (100 + percent) * away
        self.free = np.ones(len(sizes), bool)
        self.left = np.diff(self.first)

    def _families(self, owner: np.ndarray) -> np.ndarray:
        """Each set's family: the sets that share half of their n-grams with its first one."""
        order = np.argsort(self.ngrams, kind="stable")
        holders, start = owner[order], np.searchsorted(self.ngrams[order], np.arange(self.width + 1))
        family = np.full(len(self.sizes), -1)
        count = 0
        for i in range(len(family)):
            if family[i] < 0:
                path = self.ngrams[self.bounds[i] : self.bounds[i + 1]]
                near, shared = np.unique(holders[_ranges(start[path], start[path + 1])], return_counts=True)
                near = near[2 * shared >= np.maximum(self.sizes[near], len(path))]
                family[near[family[near] < 0]] = count
                count += 1
        return family

    def take(self, sets: np.ndarray) -> None:
        """These sets belong to a component now; searches pass them by."""
        self.free[sets] = False
        self.room[self.place[sets]] = TAKEN
        np.subtract.at(self.left, self.family[sets], 1)

    def similar(self, i: int) -> np.ndarray:
        """The free sets that are similar to set i."""
        path, percent = self.ngrams[self.bounds[i] : self.bounds[i + 1]], self.percent
        in_base = self.base_family[_ranges(self.base_start[path], self.base_start[path + 1])]
        distance = len(path) + np.diff(self.base_bounds) - 2 * np.bincount(in_base, minlength=len(self.left))
        near = (distance - self.farthest) * percent <= (100 - percent) * len(path)
        found = [np.zeros(0, np.int64)]
        for k in np.flatnonzero(near & (self.left > 0)).tolist():
            start, end = self.first[k], self.first[k + 1]
            own = np.setxor1d(path, self.base[self.base_bounds[k] : self.base_bounds[k + 1]], assume_unique=True) + k * self.width
            places = self.places[_ranges(np.searchsorted(self.keys, own), np.searchsorted(self.keys, own, "right"))]
            # Similar: (100 + percent) * differences <= (100 - percent) * both sizes. Differences that
            # both sets have from the base are none between them.
            room = self.room[start:end] + 2 * (100 + percent) * np.bincount(places - start, minlength=end - start)
            close = np.flatnonzero(room >= (100 + percent) * len(own) - (100 - percent) * len(path))
            found.append(self.members[start + close])
        return np.concatenate(found)

    def links(self) -> Iterator[tuple[int, int]]:
        """Links that connect the components of similar sets: one for each set but a component's first."""
        for first in range(len(self.sizes)):
            if not self.free[first]:
                continue
            self.take(np.array([first]))
            waiting = [first]
            while waiting:
                others = self.similar(waiting.pop())
                self.take(others)
                for other in others.tolist():
                    yield first, other
                    waiting.append(other)


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Join sets of distinct n-gram hashes: links that connect all similar ones."""
    _, ngrams = np.unique(np.concatenate(sets), return_inverse=True)
    return list(Families(ngrams, np.array([len(s) for s in sets]), percent).links())


def _read_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """The n-grams of candidate sets, each from the text that stands for its set."""
    for batch in batches:
        for part in slices(batch, "text"):
            hashes, bounds, ids = ngram_sets(part.column("text"), n)
            right = np.flatnonzero(ids == part.column("set_id").to_numpy())  # ids of documents may repeat
            ngrams = [hashes[bounds[i] : bounds[i + 1]].tobytes() for i in right]
            names = ["candidates", "blocks", "set_id"]
            arrays = [part.column(name).take(pa.array(right)) for name in names]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(ngrams, pa.binary())], [*names, "ngrams"])


def _join_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Join the sets of each group; rows arrive sorted by group."""

    def joined(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        ids = list(sets)
        links = similar_links(list(sets.values()), percent) if len(ids) > 1 else []
        ends = [pa.array([ids[link[k]] for link in links], pa.int64()) for k in (0, 1)]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    current, sets = None, {}
    for batch in batches:
        keys = zip(*(batch.column(name).to_pylist() for name in ("candidates", "low", "high")), strict=True)
        for key, set_id, ngrams in zip(keys, batch.column("set_id").to_pylist(), batch.column("ngrams"), strict=True):
            if key != current:
                if sets:
                    yield joined(sets)
                current, sets = key, {}
            sets[set_id] = np.frombuffer(ngrams.as_buffer(), np.uint64).copy()
    if sets:
        yield joined(sets)


def shingle_sets(docs: DataFrame, n: int = 5) -> DataFrame:
    """(doc_id, n_shingles, set_id) of every document; set_id is null where the set is empty."""
    columns = "doc_id long, n_shingles long, set_id long"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(partial(_identify, n=n), columns)


def candidate_edges(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(a, b) set ids that connect all sets sharing an n-gram within their prefixes."""
    parts = packed.partitions(docs)
    columns = ["ngrams", "sets", "sizes", "counted"]
    dealt = docs.select("text").mapInArrow(partial(_deal_ngrams, n=n, percent=percent, parts=parts), packed.schema(*columns))
    counted = packed.exchange(dealt, parts).mapInArrow(partial(_count_ngrams, parts=parts), packed.schema(*columns, "found"))
    shared = packed.exchange(counted, parts).mapInArrow(partial(_prefixes, percent=percent), "ngram long, set_id long").checkpoint()
    first = shared.groupBy("ngram").agg(F.min("set_id").alias("a"))
    return shared.join(first, "ngram").where("a < set_id").select("a", F.col("set_id").alias("b")).distinct()


def similar_components(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar sets of word n-grams.

    `docs` has doc_id (integer) and text; other columns are ignored. Two documents link when
    100 * |A and B| >= percent * |A or B|. Returns one row per row of `docs`: doc_id, n_shingles,
    component_id (the smallest doc_id of its component).

    Null, empty and blank texts have no n-grams and form a component each. Texts with fewer than n
    words have one n-gram of all their words. Rows with equal doc_id and different texts are
    judged by their texts. An empty table gives an empty result.
    """
    ensure_context_checkpoint(docs.sparkSession)
    known = shingle_sets(docs, n).checkpoint()
    edges = candidate_edges(docs, n, percent)
    candidates = connected_components(edges, "a", "b").select(F.col("node").alias("set_id"), F.col("component").alias("candidates"))
    classes = known.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("size"))
    chosen = classes.join(candidates, "set_id")
    blocks = F.ceil(F.greatest(F.sum("size") / BLOCK_NGRAMS, F.count("*") / BLOCK_SETS)).cast("int")
    blocks = chosen.groupBy("candidates").agg(blocks.alias("blocks"))
    chosen = chosen.join(blocks, "candidates").select("doc_id", "set_id", "candidates", "blocks")
    # A group of several blocks is joined block against block, every pair of blocks in its own task.
    sets = (
        docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id")
        .mapInArrow(partial(_read_sets, n=n), "candidates long, blocks int, set_id long, ngrams binary")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("candidates", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "set_id", "ngrams")
    )
    links = (
        sets.repartition("candidates", "low", "high")
        .sortWithinPartitions("candidates", "low", "high")
        .mapInArrow(partial(_join_groups, percent=percent), "a long, b long")
    )
    linked = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")
    joined = classes.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = joined.join(smallest, "component").select("set_id", "component_id")
    return known.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of similar documents.

    Returns the kept rows of `docs` with their columns. Documents without words are all kept, and
    so are repeated rows of a kept doc_id.
    """
    kept = similar_components(docs, n, percent).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other: five-word shingles, similarity 0.8 or more."""
    return similar_components(read_table(spark, tables_dir, "documents"))
