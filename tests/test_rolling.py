"""Rolling per-key aggregates: golden rows, ties, NaN, late timestamps and hot keys."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tidewater.operators import rolling
from tidewater.plans import quality, sensor

# Made-up readings with two keys, a tie, a late timestamp and a NaN: seq, id, timestamp, temperature.
EDGE_ROWS = [
    (0, "a", 10, 5.0),
    (1, "a", 11, 9.0),
    (2, "b", 20, -3.0),
    (3, "a", 12, 9.0),
    (4, "a", 8, 1.0),
    (5, "b", 21, float("nan")),
    (6, "b", 22, 4.0),
]
MAX_BY = {0: (10, 5.0), 1: (11, 9.0), 2: (20, -3.0), 3: (11, 9.0), 4: (11, 9.0), 5: (21, math.nan), 6: (21, math.nan)}
REDUCE = {0: (10, 5.0), 1: (11, 9.0), 2: (20, -3.0), 3: (12, 9.0), 4: (8, 9.0), 5: (21, math.nan), 6: (22, math.nan)}
SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"


def same(a, b):
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b))


def norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def first(row):
    return row[0]


def as_map(df):
    return {r["seq"]: (r["timestamp"], r["temperature"]) for r in df.collect()}


def check(got, want):
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and same(got[k][1], want[k][1]), (k, got[k], want[k])


def test_rolling_max_by_edge_rows(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    check(as_map(rolling.rolling_max_by(df)), MAX_BY)


def test_rolling_reduce_edge_rows(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    check(as_map(rolling.rolling_max(df)), REDUCE)


def test_hot_key_split_matches_edge_rows(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    check(as_map(rolling.rolling_max_by(df, hot_key_rows=1)), MAX_BY)
    check(as_map(rolling.rolling_max(df, hot_key_rows=1)), REDUCE)


def test_positive_zero_beats_negative_zero(spark):
    df = spark.createDataFrame([(0, "z", 1, -0.0), (1, "z", 2, 0.0), (2, "z", 3, -0.0)], SCHEMA)
    got = {r["seq"]: r["temperature"] for r in rolling.rolling_max(df).collect()}
    assert math.copysign(1, got[0]) < 0 and math.copysign(1, got[1]) > 0 and math.copysign(1, got[2]) > 0
    by = {r["seq"]: r["timestamp"] for r in rolling.rolling_max_by(df).collect()}
    assert by == {0: 1, 1: 2, 2: 2}


def test_sample_rolling_outputs(spark):
    rows = [(0, "sensor_1", 1547718199, 35.8), (1, "sensor_1", 1547718201, 150.4), (2, "sensor_1", 1547718202, 6.7), (3, "sensor_1", 1547718205, 38.1)]
    df = spark.createDataFrame(rows, SCHEMA)
    check(as_map(rolling.rolling_max_by(df)), {0: (1547718199, 35.8), 1: (1547718201, 150.4), 2: (1547718201, 150.4), 3: (1547718201, 150.4)})
    check(as_map(rolling.rolling_max(df)), {0: (1547718199, 35.8), 1: (1547718201, 150.4), 2: (1547718202, 150.4), 3: (1547718205, 150.4)})


def test_hot_key_path_equals_plain_window_on_real_lines(spark, sf001):
    readings = sensor.readings(spark, sf001).cache()
    plain = rolling.rolling_max_by(readings, hot_key_rows=None).collect()
    split = rolling.rolling_max_by(readings, hot_key_rows=500).collect()
    assert sorted(map(norm, plain), key=first) == sorted(map(norm, split), key=first)
    plain_r = rolling.rolling_max(readings, hot_key_rows=None).collect()
    split_r = rolling.rolling_max(readings, hot_key_rows=50).collect()
    assert sorted(map(norm, plain_r), key=first) == sorted(map(norm, split_r), key=first)
    readings.unpersist()


def test_hot_key_plan_broadcasts_small_tables(spark):
    df = spark.createDataFrame(EDGE_ROWS * 1, SCHEMA)
    plan = rolling.rolling_max_by(df, hot_key_rows=1)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_running_count_and_condition(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    out = rolling.running_count(df, "id", "seq", condition=F.col("temperature") > 4.5, name="n", hot_key_rows=1)
    got = {r["seq"]: r["n"] for r in out.collect()}
    assert got == {0: 1, 1: 2, 2: 0, 3: 3, 4: 3, 5: 1, 6: 1}


def test_running_level_emits_before_step(spark):
    rows = [(0, "s", 0, 60.0, 1.0), (1, "s", 0, 60.0, -2.0), (2, "s", 0, 60.0, 0.5), (3, "t", 0, 10.0, 3.0)]
    df = spark.createDataFrame(rows, "seq bigint, id string, timestamp bigint, start double, step double")
    for hot in (None, 1):
        got = {r["seq"]: r["temperature"] for r in rolling.running_level(df, hot_key_rows=hot).collect()}
        assert got == {0: 60.0, 1: 61.0, 2: 59.0, 3: 10.0}


def test_row_count_is_preserved(spark, sf001):
    readings = sensor.readings(spark, sf001)
    assert sensor.rolling_max_by_job(spark, sf001).count() == readings.count()


def test_topic_order_hot_key_cut_matches_plain(spark):
    # Made-up records of one sensor over two partitions, out of offset order across them.
    rows = [(p, o, "s", 100 + 3 * o + p, float((o * 7 + p * 3) % 11)) for p in range(2) for o in range(30)]
    df = spark.createDataFrame(rows, "partition int, offset bigint, id string, timestamp bigint, temperature double")
    plain = rolling.rolling_max_by(df, "id", ["partition", "offset"], hot_key_rows=None).collect()
    cut = rolling.rolling_max_by(df, "id", ["partition", "offset"], hot_key_rows=7).collect()
    assert sorted(map(norm, plain)) == sorted(map(norm, cut))
    plain_r = rolling.rolling_max(df, "id", ["partition", "offset"], hot_key_rows=None).collect()
    cut_r = rolling.rolling_max(df, "id", ["partition", "offset"], hot_key_rows=7).collect()
    assert sorted(map(norm, plain_r)) == sorted(map(norm, cut_r))


def test_keys_by_position_and_selector(spark):
    df = spark.createDataFrame(EDGE_ROWS, SCHEMA)
    by_position = as_map(rolling.rolling_max_by(df, key=1))
    check(by_position, MAX_BY)
    # A computed key: upper-cased ids fold "a" and "A" together.
    mixed = spark.createDataFrame([(0, "a", 1, 1.0), (1, "A", 2, 5.0), (2, "a", 3, 2.0)], SCHEMA)
    out = rolling.rolling_max_by(mixed, key=F.upper("id"))
    assert {r["seq"]: r["temperature"] for r in out.collect()} == {0: 1.0, 1: 5.0, 2: 5.0}
    assert "key" in out.columns


def test_carry_joined_by_shuffle_when_large(spark):
    from tidewater.functions.order import java_double_key
    from tidewater.operators.scan import RunningAgg, running

    df = spark.createDataFrame(EDGE_ROWS * 1, SCHEMA)
    agg = [RunningAgg("top", "max", java_double_key("temperature")), RunningAgg("n", "sum", F.lit(1))]
    shuffled = running(df, ["id"], ["seq"], agg, hot_key_rows=1, broadcast_carry_rows=0)
    plain = running(df, ["id"], ["seq"], agg, hot_key_rows=None)
    assert sorted(map(norm, shuffled.select("seq", "top.v", "n").collect())) == sorted(map(norm, plain.select("seq", "top.v", "n").collect()))


def test_topic_order_holds_beyond_large_offsets(spark):
    far = 1 << 41
    rows = [("s", p, o, o, float((o * 7 + p) % 11)) for p in (0, 1) for o in (1, 2, far, far + 1, far + 2)]
    df = spark.createDataFrame(rows, "id string, partition int, offset bigint, timestamp bigint, temperature double")
    order = ["partition", "offset"]
    for job in (rolling.rolling_max_by, rolling.rolling_max):
        whole = job(df, order=order, hot_key_rows=None).collect()
        for size in (1, 2, 3):
            assert sorted(job(df, order=order, hot_key_rows=size).collect()) == sorted(whole)


def test_timestamp_units_at_the_limits_of_64_bits(spark):
    limits = spark.createDataFrame([(-(2**63),), (2**63 - 1,), (-1,)], "ts bigint")
    found = [r[0] for r in limits.select(quality.epoch_seconds(F.col("ts"))).collect()]
    assert found == [-(2**63) // 1000, (2**63 - 1) // 1000, -1]
