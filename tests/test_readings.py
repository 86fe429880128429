"""Parsing sensor lines into readings, with reasons for invalid lines."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tidewater.operators import readings as parse
from tidewater.sources.tables import LINES_SCHEMA

# The four-line sensor sample: one sensor, a space after each comma.
SENSOR_SAMPLE = [
    "sensor_1, 1547718199, 35.8",
    "sensor_1, 1547718201, 150.4",
    "sensor_1, 1547718202, 6.7",
    "sensor_1, 1547718205, 38.1",
]


def lines_df(spark, values):
    return spark.createDataFrame([(i, "f.txt", v) for i, v in enumerate(values)], LINES_SCHEMA)


def classified(spark, values):
    rows = parse.classify_lines(lines_df(spark, values)).orderBy("seq").collect()
    return [(r["reason"], r["id"], r["timestamp"], r["temperature"]) for r in rows]


def test_sample_lines_parse(spark):
    got = classified(spark, SENSOR_SAMPLE)
    assert got == [
        (None, "sensor_1", 1547718199, 35.8),
        (None, "sensor_1", 1547718201, 150.4),
        (None, "sensor_1", 1547718202, 6.7),
        (None, "sensor_1", 1547718205, 38.1),
    ]


def test_extra_fields_are_ignored(spark):
    assert classified(spark, ["a, 1, 2.5, extra"]) == [(None, "a", 1, 2.5)]


def test_reasons_follow_rule_order(spark):
    # Made-up dirty lines, one per rule.
    got = classified(spark, ["a,1", "a,x,1", "a,1.5,1", "", "   ", "a, 1, hot", "a, 1, 2,", "a, 1,"])
    assert [g[0] for g in got] == [
        "too_few_fields",
        "bad_timestamp",
        "bad_timestamp",
        "too_few_fields",
        "too_few_fields",
        "bad_temperature",
        None,
        "too_few_fields",
    ]


def test_number_spellings(spark):
    # Made-up lines with every number spelling the rules accept or reject.
    values = [
        "s, +12, +41.5",
        "s, -3, -0.0",
        "s, 7, 3.58E1",
        "s, 7, 1e2",
        "s, 7, NaN",
        "s, 7, -Infinity",
        "s, 7, 5.",
        "s, 7, .5",
        "s, 9223372036854775807, 1",
        "s, 9223372036854775808, 1",
        "s, 7, inf",
        "s, 7, 35,8",
        "s, 7, 71.1 ",
        "s, 2019-01-05T10:00:00, 1",
        "s, 1546338661.5, 1",
    ]
    got = classified(spark, values)
    assert got[0] == (None, "s", 12, 41.5)
    assert got[1][0] is None and got[1][3] == 0.0 and math.copysign(1, got[1][3]) < 0
    assert got[2][3] == 35.8 and got[3][3] == 100.0
    assert math.isnan(got[4][3]) and got[5][3] == float("-inf")
    assert got[6][3] == 5.0 and got[7][3] == 0.5
    assert got[8][2] == 9223372036854775807
    assert [g[0] for g in got[9:]] == [
        "bad_timestamp",
        "bad_temperature",
        None,
        "bad_temperature",
        "bad_timestamp",
        "bad_timestamp",
    ]
    assert got[11][3] == 35.0


def test_ids_keep_case_quotes_and_inner_spaces(spark):
    # Made-up ids with padding, quotes and case.
    got = classified(spark, ['  "Sensor_1" ,\t12 , 1.0\r', "SENSOR 2,1,1"])
    assert [g[1] for g in got] == ['"Sensor_1"', "SENSOR 2"]


def test_valid_and_invalid_partition_the_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/sensor_lines.parquet")
    good = parse.parse_readings(lines)
    bad = parse.invalid_lines(lines)
    assert good.count() + bad.count() == lines.count()
    assert good.join(bad, "seq").count() == 0


def test_strict_parse_fails_naming_a_bad_line(spark):
    with pytest.raises(parse.InvalidLineError, match="seq=1"):
        parse.parse_readings_strict(lines_df(spark, ["a, 1, 2", "a,1", "b, 2, 3"]))


def test_strict_parse_of_clean_lines(spark):
    out = parse.parse_readings_strict(lines_df(spark, SENSOR_SAMPLE)).select("id").collect()
    assert len(out) == 4


def test_validity_counts_sum_to_lines(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/sensor_lines.parquet")
    counts = parse.validity_counts(lines)
    totals = counts.agg(
        F.sum("lines").alias("lines"),
        (F.sum("valid") + F.sum("too_few_fields") + F.sum("bad_timestamp") + F.sum("bad_temperature")).alias("parts"),
    ).first()
    assert totals["lines"] == totals["parts"] == lines.count()
