"""The history of sensors and the comparison of feeds."""

from __future__ import annotations

import math

from tidewater.plans import history, sensor, topic


def test_history_table_replaces_an_earlier_run(spark, sf0001, scratch):
    for _ in range(2):
        history.write_sensor_history(spark, sf0001, f"{scratch}/history", f"{scratch}/invalid")
    table = spark.read.parquet(f"{scratch}/history")
    want = history.sensor_history_job(spark, sf0001)
    assert table.count() == want.count() and table.drop("day").exceptAll(want).count() == 0
    assert table.where("day != floor(event_ms / 86400000)").count() == 0
    assert spark.read.parquet(f"{scratch}/invalid").count() == sensor.invalid_sensor_lines(spark, sf0001).count()


def test_exported_files_hold_the_history_in_time_order(spark, sf0001, scratch):
    lines = history.write_history_export(spark, sf0001, scratch, files=5).orderBy("file_no", "line_no").collect()
    want = {(r["event_ms"], r["id"]): r["temperature"] for r in history.sensor_history_job(spark, sf0001).collect()}
    parsed = [line["line"].split(", ") for line in lines]
    assert [(int(ms), name) for name, ms, _ in parsed] == sorted(want)
    assert all(repr(float(t)) == repr(want[int(ms), name]) for name, ms, t in parsed)
    files = spark.read.text(scratch).select("_metadata.file_name", "_metadata.file_block_start", "value").collect()
    texts: dict[str, list[str]] = {}
    for name, _, value in files:
        texts.setdefault(name, []).append(value)
    assert [texts[name] for name in sorted(texts)] == [[r["line"] for r in lines if r["file_no"] == k] for k in range(1, 6)]
    assert max(map(len, texts.values())) - min(map(len, texts.values())) <= 1


def test_feed_coverage_equals_a_loop(spark, sf0001):
    want = {}
    feeds = [sensor.readings(spark, sf0001), topic.topic_readings_job(spark, sf0001)]
    for feed, rows in enumerate(feeds):
        for r in rows.collect():
            seconds = r["timestamp"] // 1000 if abs(r["timestamp"]) >= 10**11 else r["timestamp"]
            entry = want.setdefault((r["id"], seconds // 86400), [0, 0, None, None])
            best, value = entry[2 + feed], r["temperature"]
            entry[feed] += 1
            entry[2 + feed] = value if best is None or math.isnan(value) or value > best else best
    got = {(r[0], r[1]): list(r[2:]) for r in history.sensor_feed_coverage(spark, sf0001).collect()}
    assert repr(sorted(got.items())) == repr(sorted(want.items()))
