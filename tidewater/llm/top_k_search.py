"""Exact search for the vectors with the highest inner products, by no-random-access aggregation.

Every component of the vectors is a list sorted by value, made for a block of vectors and read by
thousands of queries. For a query, each list's largest gains and losses stand at its two ends. All lists are read inwards from
there down to a common level: no entry left unread can add or take more than that level. This
bounds every vector's score from below and above. Reading stops when few vectors can still reach
the best k; only these get their final scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table

# Vectors and queries that one task compares at a time. The data that travels is least if both are
# alike; with so many queries, sorting a block's lists costs next to nothing.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 8192

# Reading stops once this part of a block's vectors is left; comparing them is cheaper then.
ENOUGH = 16

# The first level, as a part of a typical entry's gain; each further level is half the last.
FIRST_LEVEL = 0.35


class SortedLists:
    """The components of a block of integer vectors as lists in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.values = np.ascontiguousarray(np.sort(vectors, axis=0).T.astype(float))
        self.top = float(np.abs(vectors).max(initial=0)) + 1
        self.typical = np.abs(vectors).mean(axis=0)
        # Lists one after the other in one ascending array, so that one search covers them all.
        self.shift = np.arange(vectors.shape[1]) * (2 * self.top + 1)
        self.joined = (self.values + self.shift[:, None]).ravel()

    def levels(self, query: np.ndarray) -> Iterator[float]:
        level = FIRST_LEVEL * float(np.mean(np.abs(query) * self.typical))
        while level >= 1:
            yield level
            level /= 2
        yield 0.0

    def survivors(self, query: np.ndarray, k: int) -> np.ndarray:
        """Positions of all vectors that can be among the best k; ties are kept."""
        count = len(self.ids)
        lists = np.flatnonzero(query)
        low, high = np.zeros(len(lists), int), np.full(len(lists), count)
        known, entries = np.zeros(count), np.zeros(count)
        left = np.arange(count)
        for level in self.levels(query):
            reach = np.minimum(level / np.abs(query[lists]), self.top)
            first = lists * count
            until = np.searchsorted(self.joined, self.shift[lists] - reach, "right") - first
            since = np.searchsorted(self.joined, self.shift[lists] + reach, "left") - first
            until, since = np.maximum(until, low), np.minimum(since, high)
            if level == 0:  # the ends meet
                since = until
            spans = [
                (i, slice(a, b))
                for i, *ends in zip(lists.tolist(), low.tolist(), until.tolist(), since.tolist(), high.tolist(), strict=True)
                for a, b in (ends[:2], ends[2:])
                if a < b
            ]
            low, high = until, since
            if spans:
                found = np.concatenate([self.order[i, span] for i, span in spans])
                gains = np.concatenate([self.values[i, span] * query[i] for i, span in spans])
                known += np.bincount(found, gains, count)
                entries += np.bincount(found, minlength=count)
            slack = level * (len(lists) - entries)
            if count > k:
                bar = np.partition(known - slack, count - k)[count - k]
                left = np.flatnonzero(known + slack >= bar)
            if len(left) <= max(4 * k, count // ENOUGH):
                break
        return left

    def best(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best k vectors but the query's own; ties go to the smaller id."""
        own = np.count_nonzero(self.ids == query_id)
        left = self.survivors(query.astype(float), k + own)
        left = left[self.ids[left] != query_id]
        scores = self.vectors[left] @ query
        order = np.lexsort((self.ids[left], -scores))[:k]
        return self.ids[left][order], scores[order]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = table["vector"].combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    matrix = np.zeros((len(column), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def _search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    longest = [pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py() or 0 for t in (queries, vectors)]
    found: dict[str, list[np.ndarray]] = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and vectors.num_rows:
        lists = SortedLists(vectors["id"].to_numpy(), _matrix(vectors, max(*longest, 1)))
        for query_id, query in zip(queries["id"].to_pylist(), _matrix(queries, max(*longest, 1)), strict=True):
            ids, scores = lists.best(query, query_id, k)
            for name, values in zip(found, (np.full(len(ids), query_id), ids, scores), strict=True):
                found[name].append(values)
    return pa.table({name: pa.array(np.concatenate(v) if v else [], pa.int64()) for name, v in found.items()})


def usable_vectors(table: DataFrame, vector_id: str, vector: str, scale: int = 1024) -> DataFrame:
    """(id, vector): components become floor(scale * x); vectors that are null or hold null or non-finite ones go."""
    whole = F.transform(vector, lambda x: x.cast("double"))
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    usable = table.select(F.col(vector_id).cast("long").alias("id"), whole.alias("vector"))
    usable = usable.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", odd))
    return usable.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For every query, the k vectors with the highest inner products: query_id, rank, vec_id, score.

    Both inputs have id (bigint) and vector (array<bigint>), as `usable_vectors` makes them. A
    query's own id is no candidate. Ties go to the smaller id, and repeated rows compete as often as
    they occur. Shorter vectors are filled up with zeros; scores must fit 52 bits. A query with
    fewer than k candidates gets them all, and empty inputs give an empty result.

    Queries and vectors meet in blocks: every vector travels once for each block of queries, and
    every query once for each block of vectors.
    """
    vector_blocks = 1 + vectors.count() // BLOCK_VECTORS
    query_blocks = 1 + queries.count() // BLOCK_QUERIES

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        block: Column = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
        return rows.select("id", "vector", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    asked = dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks)
    given = dealt(vectors, "vector_block", vector_blocks, "query_block", query_blocks)
    keys = ["query_block", "vector_block"]
    found = asked.groupBy(keys).cogroup(given.groupBy(keys)).applyInArrow(
        lambda asked, given: _search_block(asked, given, k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most similar embeddings of every hundredth one."""
    vectors = usable_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, vectors.where("id % 100 = 0"))
