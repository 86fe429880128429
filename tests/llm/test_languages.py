"""Languages of texts and pages, over rows made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
from tidewater.llm import language_id
from tidewater.llm.sequence_packing import token_ids


def test_many_languages_and_extra_columns(spark):
    draw = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyz"
    own = {f"x{k}": draw.sample(letters, 5) for k in range(120)}  # made-up languages with letters of their own
    text = lambda code: " ".join("".join(draw.choices(own[code], k=4)) for _ in range(60))
    rows = [(i, text(code), code, None, None, "a", 1, "b") for i, code in enumerate([*own] * 5)]
    rows += [(1000 + i, text(code), None, None, None, "a", 1, "b") for i, code in enumerate(own)] + [(2000, None, None, None, None, "a", 1, "b")]
    schema = "doc_id long, text string, declared string, host string, suffix string, letters string, trigrams long, likelihoods string"
    docs = spark.createDataFrame(rows, schema)
    found = {row["doc_id"]: row for row in language_id.identify_languages(docs).collect()}
    assert len(found) == len(rows) and found[0]["letters"] == "a" and found[0]["likelihoods"] == "b"
    assert sum(found[1000 + i]["language"] == code for i, code in enumerate(own)) >= 0.9 * len(own)
    assert not found[2000]["accepted"]


def test_pages_are_read_without_markup(spark, sf001):
    found = language_id.page_languages(spark, sf001)
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    assert found.count() == pages.count() and found.where("accepted and language is not null").count() >= 0.8 * pages.count()


def test_pipeline_keeps_clean_documents_and_packs_them(spark, sf001, scratch, monkeypatch):
    table = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 300")
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first()["text"]
    clean = table.where("length(text) > 300").orderBy("doc_id").first()
    # Made-up documents: a copy, a leaked benchmark item, no language, and an address.
    extra = [(9001, clean["text"]), (9002, f"{clean['text'][:200]} {item}"), (9003, "0 1 2 3"), (9004, f"{clean['text'][::-1]} me@example.org")]
    rows = [(i, text, clean["lang"], "made-up", len(text)) for i, text in extra]
    table.unionByName(spark.createDataFrame(rows, table.schema)).write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{sf001}/benchmark.parquet").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    kept = {piece["doc_id"] for piece in pieces}
    assert clean["doc_id"] in kept and not kept & {9001, 9002, 9003}
    ids = [i for piece in sorted(pieces, key=lambda p: p["start"]) if piece["doc_id"] == clean["doc_id"] for i in piece["ids"]]
    assert ids == [*token_ids(clean["text"], corpus_pipeline.os.environ["TOKENIZER_DIR"]), 0]
