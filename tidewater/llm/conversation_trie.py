"""Build the prefix trie of all conversations: which begin alike, how far, and what sharing them saves.

Two conversations share a node for every turn up to which they are equal. Tasks build z-fast tries of
batches of conversations. Such a trie keeps only nodes where paths fork or end, each in a hash table
under its handle: the prefix of its path whose length, among those on the edge above the node, is
divisible by the highest power of two. A fat binary search over a new conversation's prefixes needs a
logarithmic number of lookups to find the node where it leaves the trie; the edge there is split.

Prefixes are named by digests, so equal nodes of different batches meet in Spark and their counts are
added. Then the edges are expanded: every node of every depth gets a row. A prefix that very many
conversations share costs one row for each batch, not one for each conversation.

Sums over subtrees need no descent. The conversation with the smallest id owns each node; what it owns
is a chain down to its end. Every chain adds its sums to the nodes above it, which its path names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.stored import stored

ROOT = bytes(16)

# Turns of the conversations that share one trie; it takes a few hundred bytes for each of them at most.
BATCH_TURNS = 200_000

PATHS = "conv_id long, path array<binary>, words array<long>"
NODES = "node binary, parent binary, depth long, words long, conv_id long, n_convs long, n_ends long"


def two_fattest(low: int, high: int) -> int:
    """The number in (low, high] that is divisible by the highest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


@dataclass(eq=False)
class Node:
    """The edge from depth `top` (exclusive) to `depth`, on the path of a conversation that takes it."""

    path: list[bytes]
    words: list[int]
    top: int
    depth: int
    above: Node | None = None
    below: dict[bytes, Node] = field(default_factory=dict)  # by the digest of their first turn
    members: int = 0
    ends: int = 0
    smallest: int = 2**63 - 1

    @property
    def handle(self) -> bytes:
        return self.path[two_fattest(self.top, self.depth)]


class ZFastTrie:
    """A compacted trie of conversations; a path holds the digest of every prefix, the empty one first."""

    def __init__(self) -> None:
        self.root = Node([ROOT], [0], -1, 0)
        self.by_handle: dict[bytes, Node] = {}

    def exit_node(self, path: list[bytes]) -> Node:
        """The node on whose edge, or at whose end, a path leaves the trie."""
        found, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = two_fattest(low, high)
            node = self.by_handle.get(path[middle])
            if node is None:
                high = middle - 1
            else:
                found, low = node, node.depth
        end = len(path) - 1
        if found.depth < end and path[found.depth] == found.path[found.depth]:
            # The path may still follow the first turns of an edge whose handle lies further down.
            found = found.below.get(path[found.depth + 1], found)
        return found

    def insert(self, path: list[bytes], words: list[int], conv_id: int) -> None:
        node, end = self.exit_node(path), len(path) - 1
        low, high = max(node.top, 0), min(node.depth, end)
        while low < high:  # how far the path follows the edge
            middle = (low + high + 1) // 2
            low, high = (middle, high) if path[middle] == node.path[middle] else (low, middle - 1)
        if low < node.depth:
            node = self._split(node, low)
        if low < end:
            leaf = Node(path, words, low, end, node)
            node.below[path[low + 1]] = self.by_handle[leaf.handle] = leaf
            node = leaf
        node.members += 1
        node.ends += 1
        node.smallest = min(conv_id, node.smallest)

    def _split(self, node: Node, depth: int) -> Node:
        upper = Node(node.path, node.words, node.top, depth, node.above, {node.path[depth + 1]: node})
        del self.by_handle[node.handle]
        node.above.below[node.path[node.top + 1]] = upper
        node.above, node.top = upper, depth
        self.by_handle[upper.handle], self.by_handle[node.handle] = upper, node
        return upper

    def expanded(self) -> Iterator[tuple]:
        """A row for every depth of every edge; what ends below a node counts for it too."""
        for node in sorted(self.by_handle.values(), key=lambda n: -n.depth):
            node.above.members += node.members
            node.above.smallest = min(node.smallest, node.above.smallest)
        for node in [self.root, *self.by_handle.values()]:
            for d in range(node.top + 1, node.depth + 1):
                parent = node.path[d - 1] if d else None
                yield node.path[d], parent, d, node.words[d], node.smallest, node.members, node.ends * (d == node.depth)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name every prefix of every conversation by the digest of its turns."""
    for batch in batches:
        paths, words = [], []
        for turns in batch.column("turns").to_pylist():
            path = [ROOT]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=16).digest())
            paths.append(path)
            words.append([0, *(turn["words"] for turn in turns)])
        arrays = [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(words, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["conv_id", "path", "words"])


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Insert conversations into a trie and return its nodes; a full trie makes room for a new one."""
    names = [column.split()[0] for column in NODES.split(", ")]
    types = [pa.binary(), pa.binary(), *[pa.int64()] * 5]

    def rows(trie: ZFastTrie) -> pa.RecordBatch:
        columns = zip(*trie.expanded(), strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    trie, turns = ZFastTrie(), 0
    for batch in batches:
        for conv_id, path, words in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            trie.insert(path, words, conv_id)
            turns += len(path)
            if turns >= BATCH_TURNS:
                yield rows(trie)
                trie, turns = ZFastTrie(), 0
    if turns:
        yield rows(trie)


def conversation_paths(turns: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): the digest of every prefix of every conversation, and the words of its last turn.

    `turns` has conv_id (integer), turn (its place), role and text; `others` has the conv_id of
    conversations without turns. Null roles and texts are empty, a null turn comes first, equal turns
    are ordered by their content, and rows without conv_id are left out. Texts stay where they are:
    a turn travels as 16 bytes and a number. One conversation must fit into a task in this form.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long")
    own = turns.select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), words.alias("words")).alias("one"))
    if others is not None:
        own = own.unionByName(others.select(F.col("conv_id").cast("long"), F.lit(None).cast(own.schema["one"].dataType).alias("one")))
    gathered = own.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    return stored(gathered.mapInArrow(_digests, PATHS), "conversation-paths")


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row for every node of the trie of all conversations, whose paths come from `conversation_paths`.

    node and parent are digests (the root has no parent); depth is the number of turns. The members of a
    node are the conversations that begin with its turns: n_convs is their number, conv_id the smallest
    of them and n_ends those that end there. parent_conv_id is the parent's conv_id, n_children the number
    of children, and n_leaves the nodes without children in the subtree, which includes the node itself.
    saved_tokens is how many words a cache of shared prefixes saves in the subtree: each node's last turn
    is read once, not once for each member.

    Equal conversations end at the same node. No conversations give no rows.
    """
    nodes = paths.mapInArrow(_nodes, NODES).groupBy("node").agg(
        *(F.first(name).alias(name) for name in ("parent", "depth", "words")),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_ends").alias("n_ends"),
    )
    nodes = stored(nodes, "trie-nodes")
    # A node's members that don't end there go on to its children.
    saved, leaf = (F.col("n_convs") - 1) * F.col("words"), (F.col("n_convs") == F.col("n_ends")).cast("long")
    chains = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum(saved).alias("saved"), F.sum(leaf).alias("leaves"))
    above = (
        chains.join(paths, "conv_id")
        .select("top", "saved", "leaves", F.posexplode(F.slice("path", F.lit(1), F.col("top").cast("int"))).alias("at", "node"))
        .groupBy("node")
        .agg(F.sum("saved").alias("more_saved"), F.sum("leaves").alias("more_leaves"), F.sum((F.col("at") == F.col("top") - 1).cast("long")).alias("forks"))
    )
    chain = Window.partitionBy("conv_id")
    upwards = chain.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.select(
        "*", F.sum(saved).over(upwards).alias("saved"), F.sum(leaf).over(upwards).alias("leaves"),
        (F.count("*").over(upwards) > 1).cast("long").alias("next"),
    )
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    sum_of = lambda own, more: (F.col(own) + F.coalesce(F.col(more), F.lit(0))).alias
    return nodes.join(above, "node", "left").join(owners, "parent", "left").select(
        "node", "parent", "depth", "conv_id", "parent_conv_id", "n_convs", "n_ends", sum_of("next", "forks")("n_children"),
        sum_of("leaves", "more_leaves")("n_leaves"), sum_of("saved", "more_saved")("saved_tokens"),
    )


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join neighbouring ids of one node to text."""
    for batch in batches:
        if batch.num_rows:
            nodes, ids = batch.column("node"), batch.column("conv_id")
            starts = np.append(0, 1 + np.flatnonzero(pc.not_equal(nodes[1:], nodes[:-1]).to_numpy(zero_copy_only=False)))
            lists = pa.ListArray.from_arrays(pa.array(np.append(starts, len(ids)), pa.int32()), ids.cast(pa.string()))
            first = pa.array(starts)
            yield pa.RecordBatch.from_arrays([nodes.take(first), ids.take(first), pc.binary_join(lists, ",")], ["node", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the texts of each node in turn; rows arrive in order."""
    current, digest = None, None
    for batch in batches:
        nodes, hashes = [], []
        for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                nodes.append(current)
                hashes.append(digest.hexdigest())
            current, digest = node, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def hashed_ends(paths: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ascending conv_ids that end at a node, joined by commas.

    Ids are sorted and joined in ranges, so a node where very many conversations end is spread over tasks
    until only its finished texts are hashed, one after the other.
    """
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id")
    texts = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_join_ids, "node binary, first long, ids string")
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_hash_ids, "node binary, ends_sha256 string")
