"""Sources (text, literal, topic, plug-in) and sinks."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.operators.numbering import number_rows
from tidewater.plans import simulator, topic
from tidewater.sinks import cut_into_files, write_files, write_labelled_text
from tidewater.sources import file_log, literal
from tidewater.sources.custom import StepReplaySource, read_step_replay, read_step_replay_stream
from tidewater.sources.tables import READING_SCHEMA, table_path
from tidewater.sources.text import number_lines, read_numbered_lines, read_text_lines, read_text_split_lines
from tidewater.streaming.sinks import append_files


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_literal_source_keeps_order(spark):
    df = literal.from_collection(spark, literal.EXAMPLE_READINGS, READING_SCHEMA)
    assert [tuple(r) for r in df.orderBy("seq").collect()] == [(i, *row) for i, row in enumerate(literal.EXAMPLE_READINGS)]


def test_text_source_keeps_cr_and_line_order(spark, scratch):
    folder = _local(scratch)
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", newline="") as f:
        f.write("one\r\n\n  three \nfour")
    rows = read_text_lines(spark, scratch).orderBy("order").collect()
    assert [r["value"] for r in rows] == ["one\r", "", "  three ", "four"]
    assert {r["source_file"] for r in rows} == {"a.txt"}


def test_step_replay_source_equals_table(spark, sf001):
    path = table_path(sf001, "sensor_steps")
    replayed = read_step_replay(spark, path)
    table = spark.read.parquet(path)
    assert replayed.exceptAll(table).count() == 0 and table.exceptAll(replayed).count() == 0


def test_custom_source_walk_equals_table_walk(spark, sf001):
    a = simulator.custom_source_read(spark, sf001)
    b = simulator.simulated_walk_job(spark, sf001)
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()


def test_topic_decode_keeps_nulls_bom_and_retries(spark, sf001):
    decoded = topic.topic_decode_job(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    assert decoded.count() == raw.where(F.col("topic") == "sensor").count()
    assert decoded.where(F.col("value").isNull()).count() == raw.where(F.col("value").isNull()).count()
    assert decoded.where(F.col("key").isNull()).count() == raw.where(F.col("key").isNull()).count()


def test_topic_readings_skip_invalid_records(spark, sf001):
    readings = topic.topic_readings_job(spark, sf001)
    keys = readings.select("partition", "offset")
    assert keys.distinct().count() == keys.count()
    raw = [(r["partition"], r["offset"]) for r in topic.topic_decode_job(spark, sf001).where("value IS NULL").collect()]
    assert raw and not set(raw) & {tuple(r) for r in keys.collect()}


def test_write_files_makes_exactly_n_files(spark, sf001, scratch):
    df = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    write_files(df, scratch, 8)
    parts = [n for n in os.listdir(_local(scratch)) if n.startswith("part-")]
    assert len(parts) == 8
    back = spark.read.parquet(scratch)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


@pytest.mark.parametrize("rows, partitions, files", [(8, 8, 8), (20, 10, 20), (21, 3, 4)])
def test_write_files_leaves_no_file_empty(spark, scratch, rows, partitions, files):
    df = spark.range(0, rows, 1, partitions)
    write_files(df, scratch, files)
    sizes = spark.read.parquet(scratch).groupBy(F.input_file_name()).count()
    assert sizes.count() == files
    assert sorted(r[0] for r in spark.read.parquet(scratch).collect()) == list(range(rows))


@pytest.mark.parametrize("width", [16, 64])
def test_write_files_keeps_every_row_of_a_shuffled_input(spark, scratch, width):
    keep = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    spark.conf.set("spark.sql.shuffle.partitions", str(width))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        grouped = spark.range(200_000).groupBy((F.col("id") * 7 % 100_003).alias("k")).agg(F.count("*").alias("n"), F.max("id").alias("m"))
        joined = grouped.join(spark.range(100_003).withColumnRenamed("id", "k"), "k")
        for name, df in (("grouped", grouped), ("joined", joined)):
            write_files(df, f"{scratch}/{name}", 7)
            found = spark.read.parquet(f"{scratch}/{name}")
            assert len(found.inputFiles()) == 7
            assert found.count() == 100_003 and found.exceptAll(df).count() == 0
    finally:
        for name, value in keep.items():
            spark.conf.set(name, value)


def test_rows_are_numbered_in_sort_order(spark):
    rows = spark.range(5000).select((F.col("id") * 37 % 5003).alias("k"), F.lit(None).cast("string").alias("x")).orderBy("k")
    numbers = [row["n"] for row in number_rows(rows, "n").orderBy("k").collect()]
    assert numbers == list(range(5000))
    assert number_rows(rows.limit(0)).count() == 0


@pytest.mark.parametrize("rows, files", [(10, 4), (8, 8), (3, 5), (0, 2), (9, 1)])
def test_rows_are_cut_into_equally_long_files(spark, rows, files):
    found = cut_into_files(spark.range(rows), files).orderBy("id").collect()
    lengths = [rows // files + (i < rows % files) for i in range(files)]
    expected = [(i + 1, k + 1) for i, length in enumerate(lengths) for k in range(length)]
    assert [(row["file_no"], row["line_no"]) for row in found] == expected


def test_lines_that_lost_their_order_are_refused(spark, scratch):
    spark.range(5000).select(F.col("id").cast("string")).coalesce(1).write.text(f"{scratch}/texts")
    lines = read_text_split_lines(spark, f"{scratch}/texts")
    assert number_lines(lines, 5).where("value + 5 != seq").count() == 0
    assert number_lines(lines.where("value < 100")).count() == 100
    with pytest.raises(ValueError, match="in order"):
        number_lines(lines.repartition(7, "value"))


def test_lines_of_equally_named_files_get_positions_of_their_own(spark, scratch):
    for folder, lines in (("a", ["1", "2"]), ("b", ["3", "4", "5"])):
        os.makedirs(os.path.join(_local(scratch), folder))
        with open(os.path.join(_local(scratch), folder, "part.txt"), "w") as out:
            out.write("\n".join(lines))
    rows = read_numbered_lines(spark, f"{scratch}/*").orderBy("seq").collect()
    assert [(r["seq"], r["value"]) for r in rows] == [(i, str(i + 1)) for i in range(5)]


def test_labelled_text_sink(spark, scratch):
    df = spark.createDataFrame([("highStream", "x"), ("combine", "(a,1.0,高温！)")], "label string, line string")
    write_labelled_text(df, scratch)
    back = sorted(r["value"] for r in spark.read.text(scratch).collect())
    assert back == ["combine> (a,1.0,高温！)", "highStream> x"]


def test_step_replay_stream_reads_every_file_once_whatever_its_name(spark, sf0001, scratch):
    steps = spark.read.parquet(table_path(sf0001, "sensor_steps"))
    low, high = steps.where("seq < 100"), steps.where("seq >= 100")

    def replayed():
        stream = read_step_replay_stream(spark, f"{scratch}/steps", f"{scratch}/log")
        append_files(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
        return sorted(map(tuple, spark.read.parquet(f"{scratch}/out").collect()))

    low.write.parquet(f"{scratch}/steps/m")
    assert replayed() == sorted(map(tuple, low.collect()))
    # The next file's name sorts before the one already read, and the stream starts anew.
    high.write.parquet(f"{scratch}/steps/a")
    assert replayed() == sorted(map(tuple, steps.collect()))
    assert replayed() == sorted(map(tuple, steps.collect()))


def test_file_with_an_old_time_is_read_when_it_appears(tmp_path):
    table = pa.table({"seq": [1]})
    source = StepReplaySource({"path": str(tmp_path), "log": str(tmp_path / "_log")})
    reader = source.streamReader(None)
    pq.write_table(table, tmp_path / "new.parquet")
    first = reader.latestOffset()
    pq.write_table(table, tmp_path / "restored.parquet")
    os.utime(tmp_path / "restored.parquet", (1_000_000, 1_000_000))  # years before the other file
    second = reader.latestOffset()
    assert [part.path for part in reader.partitions(first, second)] == [str(tmp_path / "restored.parquet")]
    assert reader.partitions(second, reader.latestOffset()) == []
    # A restarted query, and one whose last offset named its files.
    again = source.streamReader(None)
    assert again.latestOffset() == second
    assert [part.path for part in again.partitions(first, second)] == [str(tmp_path / "restored.parquet")]
    assert again.partitions({"files": [[1, str(tmp_path / name)] for name in ("new.parquet", "restored.parquet")]}, second) == []


def test_offsets_do_not_grow_with_the_number_of_files(tmp_path, monkeypatch):
    monkeypatch.setattr(file_log, "SNAPSHOT_EVERY", 4)
    log = file_log.FileLog(str(tmp_path))
    files = {}
    for n in range(11):
        files |= {f"{n}-{k}": k for k in range(n + 1)}
        assert log.add(files) == log.add(files) == n + 1
    again = file_log.FileLog(str(tmp_path))
    assert (again.known, again.last) == (files, 11) and again.entry(2) == {"1-0": 0, "1-1": 1}


def test_changed_file_stops_the_step_replay_stream(tmp_path):
    file = tmp_path / "a.parquet"
    pq.write_table(pa.table({"seq": [1]}), file)
    reader = StepReplaySource({"path": str(tmp_path), "log": str(tmp_path / "_log")}).streamReader(None)
    read = reader.latestOffset()
    assert len(reader.partitions(reader.initialOffset(), read)) == 1
    os.utime(file, (1, 1))
    pq.write_table(pa.table({"seq": [1, 2]}), file)
    with pytest.raises(ValueError, match="a.parquet"):
        reader.partitions(read, reader.latestOffset())


def test_numbered_lines_from_raw_files_feed_the_jobs(spark, scratch):
    from tidewater.operators import words as word_ops
    from tidewater.sources.text import read_numbered_lines

    folder = _local(scratch)
    os.makedirs(folder)
    # The five-line text sample split over two files, and a big made-up file read in splits.
    with open(os.path.join(folder, "a.txt"), "w", newline="") as f:
        f.write("hello world\nhello flink\nhello everyone\n")
    with open(os.path.join(folder, "b.txt"), "w", newline="") as f:
        f.write("how are you\nthank you")
    big = [f"row {i}" + ("\r" if i % 9 == 0 else "") for i in range(1500)]
    with open(os.path.join(folder, "c.txt"), "w", newline="") as f:
        f.write("".join(line + "\n" for line in big))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        lines = read_numbered_lines(spark, scratch)
        got = sorted((r["seq"], r["source_file"], r["value"]) for r in lines.collect())
        counts = {r["word"]: r["cnt"] for r in word_ops.word_counts(word_ops.tokenize(lines.where(F.col("source_file") != "c.txt"))).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    sample = ["hello world", "hello flink", "hello everyone", "how are you", "thank you"]
    want = [(i, "a.txt" if i < 3 else "b.txt", v) for i, v in enumerate(sample)] + [(5 + i, "c.txt", v) for i, v in enumerate(big)]
    assert got == want
    assert counts == {"hello": 3, "you": 2, "world": 1, "flink": 1, "everyone": 1, "how": 1, "are": 1, "thank": 1}


def test_live_sources_build_without_connecting(spark):
    from tidewater.sources.topic import kafka_options
    from tidewater.streaming.jobs import socket_word_count

    opts = kafka_options("broker:9092")
    assert opts["subscribe"] == "sensor" and opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["startingOffsets"] == "earliest" and opts["failOnDataLoss"] == "true"
    counts = socket_word_count(spark, "localhost", 9999)
    assert counts.isStreaming and counts.columns == ["pos", "word", "cnt"]
