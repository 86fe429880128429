"""Runs of high readings and producer retries against plain Python."""

from __future__ import annotations

from collections import defaultdict

from tidewater.functions.order import is_high
from tidewater.plans import episodes, retries, sensor


def test_episodes_equal_a_loop_over_readings(spark, sf0001):
    rows = sensor.readings(spark, sf0001).withColumn("high", is_high("temperature")).orderBy("seq").collect()
    running, expected = {}, []
    for row in rows:
        run = running.get(row["id"])
        if row["high"]:
            if run is None:
                run = running[row["id"]] = [row["id"], row["seq"], None, None, 0, row["temperature"]]
                expected.append(run)
            run[2], run[4], run[5] = row["seq"], run[4] + 1, max(run[5], row["temperature"])
        elif run is not None:
            run[3] = row["seq"]
            running[row["id"]] = None
    found = episodes.high_temperature_episodes(spark, sf0001)
    assert found.columns == ["id", "first_seq", "last_seq", "end_seq", "readings", "peak"]
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == sorted(map(tuple, expected), key=lambda r: r[1])
    cut = episodes.episodes_of(sensor.readings(spark, sf0001), hot_key_rows=50)
    assert sorted(row["first_seq"] for row in cut.collect()) == sorted(row[1] for row in expected)


def test_retries_are_told_apart_from_repeats(spark, sf0001):
    marked = retries.mark_retries(spark.read.parquet(f"{sf0001}/producer_messages.parquet")).collect()
    first = defaultdict(lambda: float("inf"))
    stamp = lambda r: (r["topic"], r["partition"], r["producer_id"], r["producer_seq"])
    for r in marked:
        first[stamp(r)] = min(first[stamp(r)], r["offset"])
    assert all(r["retry"] == (None not in stamp(r) and r["offset"] > first[stamp(r)]) for r in marked)
    counts = retries.retry_free_reading_counts(spark, sf0001).collect()
    assert 0 < sum(r["retries"] for r in counts) <= sum(r["retry"] for r in marked)
