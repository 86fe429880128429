"""Masking of personal data in odd and very long texts; all addresses are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tidewater.llm import personal_data


def test_texts_with_very_many_addresses(spark):
    lines = [f"né{i} wrote u{i}@example.org today" for i in range(30_000)]
    rows = [(1, " ".join(lines), "x", 5), (2, None, "y", 0), (3, "", "z", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, n_chars long")
    spans = personal_data.with_personal_data(docs).where("doc_id = 1").first()["spans"]
    text = rows[0][1]
    assert [text[s["start"] : s["end"]] for s in spans] == [f"u{i}@example.org" for i in range(30_000)]
    clean = {row["doc_id"]: row for row in personal_data.remove_personal_data(docs).collect()}
    assert clean[1]["text"] == " ".join(f"né{i} wrote [email] today" for i in range(30_000))
    assert clean[1]["n_chars"] == len(clean[1]["text"]) and clean[1]["spans"] == "x" and clean[2]["text"] is None and clean[3]["text"] == ""


def test_running_sum_over_many_blocks(spark):
    for n in (0, 1, 255, 256, 257, 1500):
        numbers = F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: i % 7) if n else F.array().cast("array<int>")
        found = spark.range(1).select(personal_data._running_sum(numbers)).first()[0]
        assert found == [sum(i % 7 for i in range(1, k + 1)) for k in range(1, n + 1)]


def made_up_prose(texts: int) -> list[tuple[int, str]]:
    """Words that say nothing about the addresses among them; many occur once."""
    draw = random.Random(texts)
    word = lambda: "".join(draw.choices("abcdefghijklm", k=draw.choice([2, 3, 3, 4, 6])))
    prose = lambda n: " ".join(word() for _ in range(n))
    return [(i, f"{prose(20)} {f'm{i}@example.org' if i % 10 == 0 else ''} {prose(20)}") for i in range(texts)]


def test_prose_without_associations_keeps_its_words(spark):
    for texts in (200, 3000):
        rows = made_up_prose(texts) + [(10_000 + i, f"{text} ask Zoltan or z@example.org") for i, text in made_up_prose(4)]
        found = personal_data.with_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
        masked = [(row["doc_id"], rows_text[s["start"] : s["end"]]) for row in found.collect() for rows_text in [row["text"]] for s in row["spans"] if s["kind"] != "email"]
        assert {(10_000 + i, "Zoltan") for i in range(4)} <= set(masked)  # a name that stands with one address only
        assert sum(word not in ("Zoltan", "ask", "or", "z") for _, word in masked) <= texts / 1000


def test_empty_documents_keep_their_columns(spark):
    none = spark.createDataFrame([], "doc_id long, text string, _held long")
    assert personal_data.remove_personal_data(none).columns == none.columns and personal_data.remove_personal_data(none).count() == 0
