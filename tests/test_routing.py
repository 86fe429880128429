"""Tags, selection, co-map, union and the rendered split-and-merge lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidewater.operators import routing
from tidewater.plans import collection, sensor

SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"
SAMPLE = [(0, "sensor_1", 1547718199, 35.8), (1, "sensor_1", 1547718201, 150.4), (2, "sensor_1", 1547718202, 6.7), (3, "sensor_1", 1547718205, 38.1)]


def test_tag_boundaries(spark):
    # Made-up temperatures at and around the boundary.
    df = spark.createDataFrame([(0, 30.0), (1, 30.01), (2, float("nan")), (3, None), (4, float("inf")), (5, float("-inf"))], "seq bigint, temperature double")
    got = {r["seq"]: r["tags"] for r in routing.split_tags(df).collect()}
    assert got == {0: ["low"], 1: ["high"], 2: ["low"], 3: ["low"], 4: ["high"], 5: ["low"]}


def test_select_several_tags_keeps_each_row_once(spark):
    df = spark.createDataFrame([(0, ["x", "y"]), (1, ["y"]), (2, ["z"])], "seq bigint, tags array<string>")
    assert sorted(r["seq"] for r in routing.select_tags(df, "x", "y").collect()) == [0, 1]


def test_union_all_rejects_widening(spark):
    a = spark.createDataFrame([(1, 2.0)], "a bigint, b double")
    b = spark.createDataFrame([(1, 2)], "a bigint, b int")
    with pytest.raises(ValueError):
        routing.union_all(a, b)
    assert routing.union_all(a, a, a).count() == 3


def test_co_map_merges_two_shapes(spark):
    warn = spark.createDataFrame([("s", 40.0)], "id string, temperature double")
    low = spark.createDataFrame(SAMPLE[2:3], SCHEMA)
    out = routing.co_map(
        warn,
        low,
        lambda d: d.select("id", "temperature", F.lit(routing.HIGH_STATUS).alias("status")),
        lambda d: d.select("id", "temperature", F.lit(routing.LOW_STATUS).alias("status")),
    )
    assert sorted(tuple(r) for r in out.collect()) == [("s", 40.0, "高温！"), ("sensor_1", 6.7, "低温！")]


def test_split_merge_sample_lines(spark):
    r = spark.createDataFrame(SAMPLE, SCHEMA)
    rows = sensor.split_merge_lines(r).collect()
    lines = [f"{x['label']}> {x['line']}" for x in rows]
    assert len(lines) == 12
    assert "lowStream> SensorReading{id='sensor_1', timestamp=1547718202, temperature=6.7}" in lines
    assert "combine> (sensor_1,6.7,低温！)" in lines
    labels = [x["label"] for x in rows]
    assert labels.count("highStream") == 3 and labels.count("lowStream") == 1
    assert labels.count("allStream") == 4 and labels.count("combine") == 4


def test_union_high_low_low_counts(spark, sf001):
    high = sensor.select_high(spark, sf001).count()
    low = sensor.select_low(spark, sf001).count()
    assert sensor.union_high_low_low(spark, sf001).count() == high + 2 * low
    assert high + low == sensor.readings(spark, sf001).count()


def test_collection_print_doubles_rows_and_prints_nulls(spark, sf001):
    rows = collection.collection_print_job(spark, sf001)
    readings = spark.read.parquet(f"{sf001}/sensor_readings.parquet")
    assert rows.count() == 2 * readings.count()
    nulls = rows.where(F.col("line").contains("id='null'")).count()
    assert nulls == 2 * readings.where(F.col("id").isNull()).count()
