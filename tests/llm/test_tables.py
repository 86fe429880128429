"""Top-k search and web archives against plain Python."""

from __future__ import annotations

import gzip
import io
import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm import top_k_search, warc
from tidewater.session import work_path


@pytest.mark.parametrize(("most_vectors", "most_queries"), [(8192, 8192), (70, 2)])
def test_best_vectors_equal_brute_force(spark, monkeypatch, most_vectors, most_queries):
    monkeypatch.setattr(top_k_search, "BLOCK_VECTORS", most_vectors)
    monkeypatch.setattr(top_k_search, "BLOCK_QUERIES", most_queries)
    draw = random.Random(5)
    rows = [(i, [draw.randint(-3, 3) / 4 for _ in range(6)], "x") for i in range(300)]
    odd = [(900, None, "x"), (901, [None, 1.0], "x"), (902, [float("nan")] * 6, "x"), (903, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    vectors = top_k_search.usable_vectors(table, "vec_id", "embedding")
    whole = {i: [int(1024 * x // 1) for x in v] for i, v, _ in rows} | {903: []}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)}
    assert {tuple(row) for row in top_k_search.top_k(vectors, vectors.where("id % 50 = 0")).collect()} == expected


def test_archives_hold_every_page_whatever_the_ranges(spark):
    # Payloads that contain the gzip magic and whole gzip members, copies, nulls and small ones.
    inner = gzip.compress(b"text " * 400)
    payloads = [b"a" * 1500, b"a" * 1500, b"b" * 10, b"b" * 10, None, b"", b"\x1f\x8b\x08" * 900, inner * 40, inner * 40]
    rows = [(i, None if i % 2 else "http://example.org/\r\nx", bytearray(p) if p is not None else None) for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "record_id long, target_uri string, payload binary").repartition(2)
    archives = warc.write_warc(pages, work_path(spark, "tests"))
    for size in (37, 1 << 20):
        records = warc.read_warc(archives, size).select(
            warc.record_number(F.col("record_id")).alias("id"), "record_type", warc.record_number(F.col("refers_to")).alias("to"), "payload_bytes", "payload"
        )
        found = {row["id"]: row for row in records.collect()}
        assert len(found) == records.count() == len(payloads)
        for i, payload in enumerate(payloads):
            original = {0: 1, 7: 8}.get(i)
            assert found[i]["to"] == original and found[i]["payload_bytes"] == len(payload or b"")
            assert found[i]["payload"] == (None if original else bytearray(payload or b""))


def test_one_read_serves_many_records():
    class Counted(io.BytesIO):
        reads = 0

        def read(self, size=-1):
            self.reads += 1
            return super().read(size)

    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\ntext\r\n\r\n"
    member = gzip.compress(record)
    archive = b"damaged \x1f\x8b" + member * 500 + b"\x1f\x8b\x08 damaged too" + member * 500 + b"\x1f\x8b"
    for cuts in ([0, len(archive)], [0, 9, 11, 5000, 5001, len(archive) // 2, len(archive)]):
        file = Counted(archive)
        ranges = list(zip(cuts, cuts[1:]))
        found = [place for start, end in ranges for place, _ in warc.scan_range(file, start, end, window=100)]
        assert len(found) == len(set(found)) == 1000
        assert file.reads < 6 * len(ranges)
