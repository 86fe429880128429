"""The jobs over raw text files give the expected rows for the two sample files."""

from __future__ import annotations

import os

from tidewater.plans import files

# The five-line text sample and the four-line sensor sample, as files.
HELLO = "hello world\nhello flink\nhello everyone\nhow are you\nthank you"
SENSOR = "sensor_1, 1547718199, 35.8\nsensor_1, 1547718201, 150.4\nsensor_1, 1547718202, 6.7\nsensor_1, 1547718205, 38.1"


def write(folder: str, name: str, text: str) -> str:
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local, exist_ok=True)
    with open(os.path.join(local, name), "w", newline="") as f:
        f.write(text)
    return f"{folder}/{name}"


def test_word_count_over_a_text_file(spark, scratch):
    path = write(scratch, "Hello.txt", HELLO)
    counts = {r["word"]: r["cnt"] for r in files.word_count_files(spark, path).collect()}
    assert counts == {"hello": 3, "you": 2, "world": 1, "flink": 1, "everyone": 1, "how": 1, "are": 1, "thank": 1}
    running = [(r["word"], r["cnt"]) for r in files.running_word_count_files(spark, path).orderBy("seq", "pos").collect()]
    assert running[:5] == [("hello", 1), ("world", 1), ("hello", 2), ("flink", 1), ("hello", 3)]
    assert running[-1] == ("you", 2)


def test_sensor_jobs_over_a_text_file(spark, scratch):
    path = write(scratch, "Sensor.txt", SENSOR)
    max_by = [(r["timestamp"], r["temperature"]) for r in files.rolling_max_by_files(spark, path).orderBy("seq").collect()]
    assert max_by == [(1547718199, 35.8), (1547718201, 150.4), (1547718201, 150.4), (1547718201, 150.4)]
    reduce = [(r["timestamp"], r["temperature"]) for r in files.rolling_reduce_files(spark, path).orderBy("seq").collect()]
    assert reduce == [(1547718199, 35.8), (1547718201, 150.4), (1547718202, 150.4), (1547718205, 150.4)]
    kept = sorted((r["token"], r["len"]) for r in files.field_lengths_files(spark, path).collect())
    assert kept == [("150.4", 10)] + [("SENSOR_1", 16)] * 4
    lines = {f"{r['label']}> {r['line']}" for r in files.split_merge_files(spark, path).collect()}
    assert "lowStream> SensorReading{id='sensor_1', timestamp=1547718202, temperature=6.7}" in lines
    assert "combine> (sensor_1,6.7,低温！)" in lines
    assert files.invalid_lines_files(spark, path).count() == 0
