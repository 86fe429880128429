"""The prefix trie of conversations against plain Python, over turns made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from tidewater.llm import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def made_up_conversations(n: int = 300) -> dict[int, list[tuple]]:
    """Many conversations begin alike, some are equal, one is long, and some have no turns."""
    draw = random.Random(6)
    turn = lambda: (draw.choice(["user", "bot", None]), draw.choice(["hi", "hi there", "", None, "a  b\tc d"]))
    found = {i: [turn() for _ in range(draw.choice([0, 1, 2, 3, 5, 8]))] for i in range(n)}
    found[n] = [("user", "again")] * 700
    return found | {n + 1: found[n][:350], n + 2: found[n]}


def check_trie(spark, batch_turns, monkeypatch):
    monkeypatch.setattr(conversation_trie, "BATCH_TURNS", batch_turns)
    talks = made_up_conversations()
    rows = [(i, k or None, *turn, "x") for i, own in talks.items() for k, turn in enumerate(own)] + [(None, 1, "user", "lost", "x")]
    turns = spark.createDataFrame(rows, SCHEMA)
    others = spark.createDataFrame([(i,) for i, own in talks.items() if not own], "conv_id long")
    paths = conversation_trie.conversation_paths(turns, others)
    nodes = conversation_trie.prefix_trie(paths).join(conversation_trie.hashed_ends(paths), "node", "left").collect()

    talks = {i: tuple((role or "", text or "") for role, text in own) for i, own in talks.items()}
    members, below = defaultdict(list), defaultdict(list)
    for i, own in talks.items():
        for d in range(len(own) + 1):
            members[own[:d]].append(i)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    leaves, saved, expected = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].encode().split()) if node else 0
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = sum(saved[child] for child in below[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(i) for i in sorted(members[node]) if talks[i] == node)
        expected.append((
            min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]), len(below[node]),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest() if ends else None,
        ))
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    found = [tuple(-1 if row[name] is None and name == "parent_conv_id" else row[name] for name in names) for row in nodes]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_trie_equals_plain_python(spark, monkeypatch):
    check_trie(spark, 200_000, monkeypatch)


def test_tries_of_small_batches_merge(spark, monkeypatch):
    check_trie(spark, 40, monkeypatch)


def test_two_fattest_is_the_roundest_number():
    roundness = lambda i: i & -i
    assert all(conversation_trie.two_fattest(a, b) == max(range(a + 1, b + 1), key=roundness) for b in range(1, 70) for a in range(b))


def test_no_conversations_give_no_nodes(spark):
    paths = conversation_trie.conversation_paths(spark.createDataFrame([], SCHEMA))
    assert conversation_trie.prefix_trie(paths).count() == conversation_trie.hashed_ends(paths).count() == 0
