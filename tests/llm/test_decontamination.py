"""Retrieval and verification of benchmark items, over texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import decontamination as dc

ITEMS = "item_id long, text string"
DOCS = "doc_id long, text string, item_id string"


def made_up_items(draw: random.Random, n: int) -> list[tuple[int, str]]:
    """Questions with answers in a small vocabulary, so that many words are shared."""
    word = lambda: f"w{int(draw.paretovariate(0.7)) % 400}"
    return [(i, " ".join(word() for _ in range(draw.randint(8, 60))) + "? " + " ".join(word() for _ in range(draw.randint(1, 6)))) for i in range(n)]


def plain_scores(items: list[tuple[int, str]], passage: set[str]) -> dict[int, float]:
    """BM25 of every item, from the formula."""
    texts = {i: text.replace("?", "").split() for i, text in items}
    mean = sum(map(len, texts.values())) / len(texts)
    scores = {}
    for i, own in texts.items():
        total = limit = 0.0
        for word in set(own):
            holders = sum(word in other for other in texts.values())
            n = own.count(word)
            score = np.log1p((len(texts) - holders + 0.5) / (holders + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(own) / mean))
            limit += score
            total += score * (word in passage)
        scores[i] = (total, limit)
    return scores


def test_wand_retrieves_what_plain_ranking_does(spark):
    draw = random.Random(3)
    items = made_up_items(draw, 150)
    indexes = dc.item_indexes(items, dc.item_statistics(spark.createDataFrame(items, ITEMS)), 0.6)
    assert len(indexes) == 3  # up to 32, 64 and 128 words
    texts = [" ".join([text.replace("?", "") if draw.random() < 0.5 else "filler " * 30, "w1 w2 w3 " * 9]) for _, text in draw.sample(items, 25)]
    words = dc._words(pa.array(texts))
    found = 0
    for index in indexes:
        got = {}
        for doc, passage, terms, blocks in index.passages(words):
            for block in blocks.tolist():
                for item, score in index.retrieve(terms, block):
                    got.setdefault((doc, passage.tobytes()), {})[index.ids[item]] = score
        names = dict(zip(words.hashes.tolist(), " ".join(texts).split(), strict=True))
        for doc in range(len(texts)):
            own = words.hashes[words.bounds[doc] : words.bounds[doc + 1]]
            for start in range(0, len(own), index.half):
                passage = own[start : start + 2 * index.half]
                plain = plain_scores(items, {names[h] for h in passage.tolist()})
                want = {i: total for i, (total, limit) in plain.items() if i in index.ids and total >= 0.6 * limit}
                assert got.get((doc, passage.tobytes()), {}) == pytest.approx(want)
                found += len(want)
    assert found > 10


def matches(spark, docs, items):
    rows = dc.find_contamination(spark.createDataFrame([(i, text, "x") for i, text in docs], DOCS), spark.createDataFrame(items, ITEMS)).collect()
    return {(row["doc_id"], row["item_id"]): row["score"] for row in rows}


def test_a_long_item_changes_no_other_match(spark):
    draw = random.Random(8)
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu? Xi omicron"
    filler = lambda n: " ".join(f"f{draw.randrange(900)}" for _ in range(n))
    scattered = " ".join(f"{word} {filler(12)}" for word in item.replace("?", "").split())
    docs = [(1, scattered), (2, f"{filler(70)} {item} {filler(50)}"), (3, filler(400)), (4, None), (5, "")]
    short = [(1, item), *((i + 10, text) for i, text in made_up_items(draw, 20))]
    long = [(2, " ".join(f"f{draw.randrange(900)}" for _ in range(3000)) + ". " + item)]
    assert matches(spark, docs, short).keys() == matches(spark, docs, short + long).keys() == {(2, 1)}


def test_question_and_answer_must_both_be_there(spark):
    question, answer = "Which river flows through the old town of Brenmark and its seven mills", "The Quillwater"
    items = [(1, f"{question}? {answer}."), (2, "An item of one sentence only about seven herons on the roof of a mill.")]
    docs = [(1, f"so {question} then"), (2, f"so {question} then: {answer}"), (3, answer), (4, "see " + items[1][1])]
    assert matches(spark, docs, items).keys() == {(2, 1), (4, 2)}
    assert dc.question_and_answer("Who? Me") == ("Who? ", "Me") and dc.question_and_answer("A b\nc.") == ("A b\n", "c")


def test_scores_do_not_depend_on_passes(spark, monkeypatch):
    items = made_up_items(random.Random(5), 90)
    docs = [(i, "before " * 20 + text + " after" * 20) for i, text in items]
    whole = matches(spark, docs, items)
    monkeypatch.setattr(dc, "PASS_ITEMS", 25)
    assert len(whole) >= 90 and matches(spark, docs, items) == pytest.approx(whole)
