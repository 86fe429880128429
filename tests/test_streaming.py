"""Streams equal their batch jobs whatever the micro-batch cuts, also across restarts."""

from __future__ import annotations

import math
import os
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators import rolling
from tidewater.operators import words as word_ops
from tidewater.plans import sensor
from tidewater.sources.tables import LINES_SCHEMA, MESSAGE_SCHEMA
from tidewater.streaming import jobs, sinks, state, totals

# Two made-up sensors with a tie, a late timestamp, a NaN and a bad line, as text lines.
EDGE_LINES = [
    "a, 10, 5.0",
    "a, 11, 9.0",
    "b, 20, -3.0",
    "a, 12, 9.0",
    "not a reading",
    "a, 8, 1.0",
    "b, 21, NaN",
    "b, 22, 4.0",
]


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def stage(spark, rows, schema, folder: str, cuts: list[int]) -> None:
    """Write ``rows`` as one Parquet file per slice between ``cuts``, oldest first."""
    bounds = [0, *cuts, len(rows)]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = f"{folder}/part{i:03d}"
        spark.createDataFrame(rows[lo:hi], schema).coalesce(1).write.parquet(part)
    base = time.time() - 100
    for i, name in enumerate(sorted(os.listdir(_local(folder)))):
        for f in os.listdir(os.path.join(_local(folder), name)):
            os.utime(os.path.join(_local(folder), name, f), (base + i, base + i))


def lines_rows(values):
    return [(i, "edge.txt", v) for i, v in enumerate(values)]


def norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def bag(df: DataFrame):
    return sorted(map(norm, df.collect()), key=repr)


def run(stream: DataFrame, out: str, checkpoint: str) -> None:
    sinks.append_files(stream, out, checkpoint).awaitTermination()


def read_lines(spark, folder):
    # Staged slices live in sub-folders; read them all as one stream, one file per trigger.
    return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_ingest_writes_every_line_once_across_restart(spark, scratch):
    rows = lines_rows(EDGE_LINES)
    folder = f"{scratch}/in"
    stage(spark, rows[:4], LINES_SCHEMA, folder, [2])
    readings, quarantine, cp = f"{scratch}/readings", f"{scratch}/quarantine", f"{scratch}/cp"
    jobs.ingest_sensor_lines(read_lines(spark, folder), readings, quarantine, cp).awaitTermination()
    spark.createDataFrame(rows[4:], LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/part900")
    jobs.ingest_sensor_lines(read_lines(spark, folder), readings, quarantine, cp).awaitTermination()
    good = sinks.read_batches(spark, readings)
    bad = sinks.read_batches(spark, quarantine)
    assert good.count() == 7 and bad.count() == 1
    assert bad.first()["reason"] == "too_few_fields"
    rejected = [row for row in rows if row[0] == bad.first()["seq"]]
    assert bad.select("seq", "source_file", "value").collect() == rejected
    assert good.select("seq").distinct().count() == 7


def test_upserts_equal_batch_totals(spark, scratch):
    values = ["a b a", "b c", "", "a"]
    rows = lines_rows(values)
    stage(spark, rows, LINES_SCHEMA, f"{scratch}/in", [1, 2])
    table = f"{scratch}/totals"
    jobs.upsert_word_totals(read_lines(spark, f"{scratch}/in"), table, f"{scratch}/cp").awaitTermination()
    got = {r["word"]: r["cnt"] for r in jobs.read_word_totals(spark, table).collect()}
    assert got == {"a": 3, "b": 2, "c": 1, "": 1}


def test_totals_survive_replays_and_compaction(spark, scratch, monkeypatch):
    monkeypatch.setattr(totals, "COMPACT_EVERY", 3)
    merge = lambda parts: parts.groupBy("word").agg(F.sum("cnt").alias("cnt"))
    table, last = totals.Totals(scratch, ["word"], merge, buckets=4), 13
    assert table.read(spark) is None
    for batch_id in [0, 1, 1, 2, 2, 3, 4, 5, 5, *range(6, last + 1), last]:  # some batches are run again
        counts = spark.createDataFrame([("all", 1), (f"only {batch_id}", 1)], "word string, cnt bigint")
        earlier = table.exchange(counts, batch_id)
        known = {} if earlier is None else {r["word"]: r["cnt"] for r in earlier.collect()}
        assert known.get("all", 0) == batch_id and f"only {batch_id}" not in known
        got = {r["word"]: r["cnt"] for r in table.read(spark).collect()}
        assert got == {"all": batch_id + 1} | {f"only {n}": 1 for n in range(batch_id + 1)}


def test_a_batch_reads_the_buckets_of_its_own_keys_only(spark, scratch):
    merge = lambda parts: parts.groupBy("k").agg(F.max("v").alias("v"))
    table = totals.Totals(scratch, ["k"], merge, buckets=50)
    many = spark.range(20_000).select(F.col("id").alias("k"), F.lit(1).alias("v"))
    assert table.exchange(many, 0) is None and table.exchange(many.limit(0), 1).count() == 0
    earlier = table.exchange(many.where("k = 7"), 2)
    assert earlier.where("k = 7").count() == 1 and earlier.count() < 20_000 / 25
    plan = earlier._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_retries_are_dropped_across_a_restart(spark, scratch):
    # Made-up records: (offset, payload, producer, its sequence number).
    sent = [(0, b"s, 1, 5.0", 7, 1), (1, b"s, 1, 5.0", 7, 2), (2, b"s, 1, 5.0", 7, 1), (3, b"bad", 7, 3), (4, b"s, 1, 5.0", None, 1)]
    late = [(5, b"s, 1, 5.0", 7, 2), (6, b"bad", 7, 3), (7, b"s, 1, 5.0", None, 1), (8, b"s, 2, 6.0", 8, 1)]
    schema = "topic string, partition int, offset bigint, key binary, value binary, producer_id bigint, producer_seq bigint"
    readings, rejected = f"{scratch}/readings", f"{scratch}/rejected"
    for part in (sent, late):
        rows = [("sensor", 0, offset, None, value, producer, number) for offset, value, producer, number in part]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        records = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        jobs.ingest_sent_once(records, readings, rejected, f"{scratch}/stamps", f"{scratch}/checkpoint").awaitTermination()
    assert sorted(r["offset"] for r in sinks.read_batches(spark, readings).collect()) == [0, 1, 4, 7, 8]
    assert [r["offset"] for r in sinks.read_batches(spark, rejected).collect()] == [3]


def test_hottest_upsert_equals_batch(spark, scratch):
    rows = lines_rows(EDGE_LINES)
    stage(spark, rows, LINES_SCHEMA, f"{scratch}/in", [2, 5])
    table = f"{scratch}/hottest"
    jobs.upsert_hottest(read_lines(spark, f"{scratch}/in"), table, f"{scratch}/cp").awaitTermination()
    got = {r["id"]: (r["seq"], r["temperature"]) for r in jobs.read_hottest(spark, table).collect()}
    assert got["a"] == (1, 9.0)
    assert got["b"][0] == 6 and math.isnan(got["b"][1])


def test_split_merge_stream_equals_batch(spark, scratch):
    rows = lines_rows(EDGE_LINES)
    stage(spark, rows, LINES_SCHEMA, f"{scratch}/in", [3])
    out = f"{scratch}/out"
    run(jobs.split_merge(read_lines(spark, f"{scratch}/in")), out, f"{scratch}/cp")
    want = sensor.split_merge_lines(sensor.parse.parse_readings(spark.createDataFrame(rows, LINES_SCHEMA)))
    assert bag(spark.read.parquet(out).select(*want.columns)) == bag(want)


def test_topic_rolling_orders_by_partition_then_offset(spark, scratch):
    # Made-up topic records: one sensor spread over two partitions, a retry and a bad payload.
    records = [
        (b"s", b"s, 1, 5.0", "sensor", 0, 0),
        (b"s", b"s, 2, 7.0", "sensor", 0, 1),
        (b"s", b"s, 2, 7.0", "sensor", 0, 2),
        (None, b"s, 3, 6.0", "sensor", 1, 0),
        (b"s", b"s, 4, x\xff", "sensor", 1, 1),
        (b"s", None, "sensor", 1, 2),
        (b"s", b"s, 5, 8.0", "sensor", 1, 3),
    ]
    rows = [(*r, None, 0) for r in records]
    stage(spark, rows, MESSAGE_SCHEMA, f"{scratch}/in", [2, 4])
    stream = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
    out = f"{scratch}/out"
    jobs.topic_rolling_max_by_batches(stream, out, f"{scratch}/state", f"{scratch}/cp").awaitTermination()
    got = {(r["partition"], r["offset"]): (r["timestamp"], r["temperature"]) for r in sinks.read_batches(spark, out).collect()}
    assert got == {(0, 0): (1, 5.0), (0, 1): (2, 7.0), (0, 2): (2, 7.0), (1, 0): (2, 7.0), (1, 3): (5, 8.0)}


def test_landing_text_files_assigns_arrival_positions(spark, scratch):
    folder = _local(f"{scratch}/files")
    os.makedirs(folder)
    # Made-up files: CR, empty and all-space lines must land unchanged.
    contents = {"f-000.txt": ["one\r", "", "  two  "], "f-001.txt": ["three"], "f-002.txt": ["", "four", "   "]}
    base = time.time() - 100
    for i, (name, lines) in enumerate(sorted(contents.items())):
        path = os.path.join(folder, name)
        with open(path, "w", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
        os.utime(path, (base + i, base + i))
    table = f"{scratch}/landed"
    jobs.land_text_files(spark, f"{scratch}/files", table, f"{scratch}/cp", max_files_per_trigger=2).awaitTermination()
    got = sorted((r["seq"], r["source_file"], r["value"]) for r in sinks.read_batches(spark, table).collect())
    want, seq = [], 0
    for name, lines in sorted(contents.items()):
        for line in lines:
            want.append((seq, name, line))
            seq += 1
    assert got == want


def test_stateless_field_stream_keeps_plan_free_of_state(spark, scratch):
    rows = lines_rows(EDGE_LINES)
    stage(spark, rows, LINES_SCHEMA, f"{scratch}/in", [4])
    stream = jobs.field_lengths(read_lines(spark, f"{scratch}/in"))
    assert stream.isStreaming
    out = f"{scratch}/out"
    run(stream, out, f"{scratch}/cp")
    assert spark.read.parquet(out).where(F.col("len").between(10, 16)).count() == spark.read.parquet(out).count()


def test_batched_rolling_streams_equal_batch_and_survive_restart(spark, scratch):
    rows = lines_rows(EDGE_LINES)
    folder = f"{scratch}/in"
    stage(spark, rows[:4], LINES_SCHEMA, folder, [2])
    want_lines = spark.createDataFrame(rows, LINES_SCHEMA)
    readings = sensor.parse.parse_readings(want_lines)
    for name, start, want in [
        ("max_by", jobs.rolling_max_by_batches, rolling.rolling_max_by(readings)),
        ("reduce", jobs.rolling_reduce_batches, rolling.rolling_max(readings)),
    ]:
        out, state, cp = f"{scratch}/{name}_out", f"{scratch}/{name}_state", f"{scratch}/{name}_cp"
        start(read_lines(spark, folder), out, state, cp).awaitTermination()
        if name == "max_by":
            # A later file arrives after the first run; the restart continues from the state table.
            spark.createDataFrame(rows[4:], LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/part900")
            start(read_lines(spark, folder), out, state, cp).awaitTermination()
        else:
            start(read_lines(spark, folder), out, state, cp).awaitTermination()
        got = sinks.read_batches(spark, out).select(*want.columns)
        assert bag(got) == bag(want), name


def test_batched_word_count_and_walk(spark, scratch):
    values = ["hello world", "hello flink", "", "  ", "hello  you", "you"]
    rows = lines_rows(values)
    stage(spark, rows, LINES_SCHEMA, f"{scratch}/in", [1, 3])
    out = f"{scratch}/words"
    jobs.running_word_count_batches(read_lines(spark, f"{scratch}/in"), out, f"{scratch}/ws", f"{scratch}/wc").awaitTermination()
    want = word_ops.running_word_count(word_ops.tokenize(spark.createDataFrame(rows, LINES_SCHEMA)))
    assert bag(sinks.read_batches(spark, out).select(*want.columns)) == bag(want)

    steps = [(i, f"s{i % 2}", 1000 + i, 60.0 + (i % 2), float(i) / 3) for i in range(12)]
    schema = "seq bigint, id string, timestamp bigint, start double, step double"
    stage(spark, steps, schema, f"{scratch}/steps", [3, 7])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(f"{scratch}/steps")
    out2 = f"{scratch}/walk"
    jobs.simulated_walk_batches(stream, out2, f"{scratch}/ss", f"{scratch}/sc").awaitTermination()
    want2 = {r["seq"]: r["temperature"] for r in rolling.running_level(spark.createDataFrame(steps, schema)).collect()}
    got2 = {r["seq"]: r["temperature"] for r in sinks.read_batches(spark, out2).collect()}
    assert set(got2) == set(want2) and all(math.isclose(got2[k], want2[k], rel_tol=1e-9) for k in want2)


def test_user_fold_stream_equals_rolling_reduce(spark, scratch):
    from tidewater.plans.user import keep_max_temperature

    rows = lines_rows(EDGE_LINES)
    stage(spark, rows, LINES_SCHEMA, f"{scratch}/in", [2, 5])
    out = f"{scratch}/out"
    run(jobs.fold_readings(read_lines(spark, f"{scratch}/in"), keep_max_temperature), out, f"{scratch}/cp")
    want = rolling.rolling_max(sensor.parse.parse_readings(spark.createDataFrame(rows, LINES_SCHEMA)))
    assert bag(spark.read.parquet(out).select(*want.columns)) == bag(want)


def test_landing_continues_positions_after_restart(spark, scratch):
    folder = _local(f"{scratch}/files")
    os.makedirs(folder)
    base = time.time() - 100

    def add(i, name, lines):
        path = os.path.join(folder, name)
        with open(path, "w", newline="") as f:
            f.write("".join(line + "\n" for line in lines))
        os.utime(path, (base + i, base + i))

    # Made-up files arriving in two waves, with a query restart in between.
    add(0, "f-000.txt", ["a", "b"])
    add(1, "f-001.txt", ["c"])
    table, cp = f"{scratch}/landed", f"{scratch}/cp"
    jobs.land_text_files(spark, f"{scratch}/files", table, cp, max_files_per_trigger=1).awaitTermination()
    add(2, "f-002.txt", ["d", "", "e"])
    jobs.land_text_files(spark, f"{scratch}/files", table, cp, max_files_per_trigger=1).awaitTermination()
    got = sorted((r["seq"], r["value"]) for r in sinks.read_batches(spark, table).collect())
    assert got == [(0, "a"), (1, "b"), (2, "c"), (3, "d"), (4, ""), (5, "e")]


def test_work_path_needs_a_shared_checkpoint_folder(spark):
    from tidewater.session import checkpoint_root

    assert checkpoint_root(spark)


def test_landing_a_file_read_in_many_splits(spark, scratch):
    folder = _local(f"{scratch}/files")
    os.makedirs(folder)
    # A made-up file big enough to be cut into many splits, with empty and CR lines.
    lines = [("" if i % 17 == 0 else f"line {i}" + ("\r" if i % 23 == 0 else "")) for i in range(2000)]
    with open(os.path.join(folder, "big.txt"), "w", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    with open(os.path.join(folder, "small.txt"), "w", newline="") as f:
        f.write("x\ny\n")
    os.utime(os.path.join(folder, "big.txt"), (time.time() - 50, time.time() - 50))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        table = f"{scratch}/landed"
        jobs.land_text_files(spark, f"{scratch}/files", table, f"{scratch}/cp").awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    got = sorted((r["seq"], r["source_file"], r["value"]) for r in sinks.read_batches(spark, table).collect())
    want = [(i, "big.txt", v) for i, v in enumerate(lines)] + [(2000, "small.txt", "x"), (2001, "small.txt", "y")]
    assert got == want


def test_raw_text_files_landed_then_rolled(spark, scratch):
    folder = _local(f"{scratch}/raw")
    os.makedirs(folder)
    base = time.time() - 100
    # Made-up sensor files arriving one after another.
    for i, chunk in enumerate([EDGE_LINES[:3], EDGE_LINES[3:6], EDGE_LINES[6:]]):
        path = os.path.join(folder, f"part-{i:03d}.txt")
        with open(path, "w", newline="") as f:
            f.write("".join(line + "\n" for line in chunk))
        os.utime(path, (base + i, base + i))
    landed = f"{scratch}/landed"
    jobs.land_text_files(spark, f"{scratch}/raw", landed, f"{scratch}/cp_land", max_files_per_trigger=1).awaitTermination()
    lines = jobs.read_lines_stream(spark, landed, max_files_per_trigger=1)
    out = f"{scratch}/rolled"
    jobs.rolling_max_by_batches(lines, out, f"{scratch}/state", f"{scratch}/cp_roll").awaitTermination()
    want = rolling.rolling_max_by(sensor.parse.parse_readings(spark.createDataFrame(lines_rows(EDGE_LINES), LINES_SCHEMA)))
    got = sinks.read_batches(spark, out).select(*want.columns)
    assert bag(got) == bag(want)


def test_session_configure_sets_scale_settings(spark):
    from tidewater import session

    before = {k: spark.conf.get(k, None) for k in [*session.RECOMMENDED_CONF, "spark.sql.shuffle.partitions"]}
    try:
        session.configure(spark, shuffle_partitions=24)
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "24"
        assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "24"
    finally:
        for k, v in before.items():
            if v is not None:
                spark.conf.set(k, v)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")


def test_folds_hand_on_results_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(state, "FOLD_ROWS", 2)
    stage(spark, lines_rows(EDGE_LINES), LINES_SCHEMA, f"{scratch}/in", [5])
    lines = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*")
    hotter = lambda last, row: row if row["temperature"] > last["temperature"] else last | {"seq": row["seq"]}
    run(jobs.fold_readings(lines, hotter), f"{scratch}/out", f"{scratch}/checkpoint")
    found = spark.read.parquet(f"{scratch}/out").where("id = 'a'").orderBy("seq").collect()
    assert [(r["seq"], r["timestamp"], r["temperature"]) for r in found] == [(0, 10, 5.0), (1, 11, 9.0), (3, 11, 9.0), (5, 11, 9.0)]


def test_folders_are_written_without_sorting(spark, scratch):
    stage(spark, lines_rows(EDGE_LINES), LINES_SCHEMA, f"{scratch}/in", [])
    lines = spark.readStream.schema(LINES_SCHEMA).parquet(f"{scratch}/in/*")
    spark.conf.unset(sinks.OPEN_WRITERS)
    sinks.append_files(jobs.split_merge(lines), f"{scratch}/out", f"{scratch}/checkpoint", partition_by=["label"]).awaitTermination()
    assert int(spark.conf.get(sinks.OPEN_WRITERS)) >= 4
    batch = jobs.split_merge(spark.read.schema(LINES_SCHEMA).parquet(f"{scratch}/in/*"))
    assert bag(spark.read.parquet(f"{scratch}/out").select(batch.columns)) == bag(batch)
