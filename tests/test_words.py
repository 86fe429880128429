"""Tokenising and counting words."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.operators import scan, sketches
from tidewater.operators import words as word_ops
from tidewater.plans import words as word_plans

# The five-line text sample.
HELLO = ["hello world", "hello flink", "hello everyone", "how are you", "thank you"]


def lines(spark, values):
    return spark.createDataFrame([(i, "hello.txt", v) for i, v in enumerate(values)], "seq bigint, source_file string, value string")


def test_sample_word_count(spark):
    counts = {r["word"]: r["cnt"] for r in word_ops.word_counts(word_ops.tokenize(lines(spark, HELLO))).collect()}
    assert counts == {"hello": 3, "you": 2, "world": 1, "flink": 1, "everyone": 1, "how": 1, "are": 1, "thank": 1}


def test_sample_running_word_count(spark):
    for hot in (None, 1):
        out = word_ops.running_word_count(word_ops.tokenize(lines(spark, HELLO)), hot_key_rows=hot)
        got = [(r["word"], r["cnt"]) for r in out.orderBy("seq", "pos").collect()]
        assert got == [
            ("hello", 1), ("world", 1), ("hello", 2), ("flink", 1), ("hello", 3), ("everyone", 1),
            ("how", 1), ("are", 1), ("you", 1), ("thank", 1), ("you", 2),
        ]


def test_tokenize_edge_cases(spark):
    # Made-up lines with doubled, leading and trailing spaces, a tab and non-ASCII words.
    values = ["a  b  ", " a", "", "   ", "a\tb", "Straße, ß's 😀"]
    out = word_ops.tokenize(lines(spark, values)).orderBy("seq", "pos").collect()
    by_line = {}
    for r in out:
        by_line.setdefault(r["seq"], []).append(r["word"])
    assert by_line == {0: ["a", "", "b"], 1: ["", "a"], 2: [""], 4: ["a\tb"], 5: ["Straße,", "ß's", "😀"]}


def test_joining_words_restores_line_without_trailing_spaces(spark, sf001):
    text = spark.read.parquet(f"{sf001}/text_lines.parquet")
    ordered = F.sort_array(F.collect_list(F.struct("pos", "word")))
    words = word_ops.tokenize(text).groupBy("seq").agg(
        F.array_join(F.transform(ordered, lambda s: s["word"]), " ").alias("joined")
    )
    rebuilt = {r["seq"]: r["joined"] for r in words.collect()}
    for r in text.collect():
        stripped = r["value"].rstrip(" ")
        if stripped == "" and r["value"] != "":
            assert r["seq"] not in rebuilt
        else:
            assert rebuilt[r["seq"]] == stripped


def test_approx_distinct_within_five_percent(spark, sf001):
    exact = word_plans.word_count_job(spark, sf001).count()
    est = word_plans.approx_distinct_words(spark, sf001).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_guarantees(spark, sf001):
    exact = {r["word"]: r["cnt"] for r in word_plans.word_count_job(spark, sf001).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["est_cnt"] for r in word_plans.approx_heavy_words(spark, sf001).collect()}
    for w, c in exact.items():
        if c >= 0.001 * total:
            assert w in got
        if c < 0.0009 * total:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0001 * total


def test_heavy_hitters_with_tiny_capacity_bounds_error(spark):
    # Skewed made-up words: one very common, a few common, many rare.
    values = ["x " * 50 + "y " * 10 + " ".join(f"r{i}" for i in range(k * 7, k * 7 + 7)) for k in range(40)]
    words = word_ops.tokenize(lines(spark, values), keep=()).repartition(4)
    exact = {r["word"]: r["cnt"] for r in word_ops.word_counts(words).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["est_cnt"] for r in sketches.heavy_hitters(words, "word", threshold=0.05, error=0.01).collect()}
    assert "x" in got and "y" in got
    for w, est in got.items():
        assert exact[w] - 0.01 * total <= est <= exact[w]


def test_crowded_words_hold_every_common_word_whole(spark):
    rows = [(i, word) for i, word in enumerate(["a"] * 9 + ["b"] * 4 + ["c"] * 4 + [None] * 7 + [""])]
    words = spark.createDataFrame(rows, "seq bigint, word string")
    assert word_ops.crowded_words(words, 9) is None
    for groups in (1, 3, 1 << 20):
        found = [tuple(row) for row in word_ops.crowded_words(words, 5, groups).select("seq", "word").collect()]
        kept = {word for _, word in found}
        assert {"a", None} <= kept
        assert sorted(found) == [row for row in rows if row[1] in kept]
    assert kept == {"a", None}


def test_running_count_sorts_few_rows_at_a_time(spark, monkeypatch):
    lines = spark.createDataFrame([(i, f"a b{i % 7} a") for i in range(60)], "seq long, value string")
    expected = sorted(word_ops.running_word_count(word_ops.tokenize(lines)).collect())
    monkeypatch.setattr(scan, "TASK_ROWS", 5)
    counted = word_ops.running_word_count(word_ops.tokenize(lines))
    assert counted.rdd.getNumPartitions() == 36
    assert sorted(counted.collect()) == expected
