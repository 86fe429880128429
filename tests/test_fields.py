"""Comma fields: explode, upper-case with doubled length, keep doubled lengths 10 to 16."""

from __future__ import annotations

from tidewater.operators import fields


def lines(spark, values):
    return spark.createDataFrame([(i, "f.txt", v) for i, v in enumerate(values)], "seq bigint, source_file string, value string")


def test_length_bounds_keep_five_and_eight(spark):
    # Made-up fields of lengths 4, 5, 8 and 9.
    out = fields.field_lengths(lines(spark, ["abcd,abcde,abcdefgh,abcdefghi"])).orderBy("pos").collect()
    assert [(r["pos"], r["token"], r["len"]) for r in out] == [(1, "ABCDE", 10), (2, "ABCDEFGH", 16)]


def test_sample_lines_keep_five_fields(spark):
    sample = ["sensor_1, 1547718199, 35.8", "sensor_1, 1547718201, 150.4", "sensor_1, 1547718202, 6.7", "sensor_1, 1547718205, 38.1"]
    exploded = fields.explode_fields(lines(spark, sample))
    assert exploded.count() == 12
    kept = sorted((r["token"], r["len"]) for r in fields.field_lengths(lines(spark, sample)).collect())
    assert kept == [("150.4", 10)] + [("SENSOR_1", 16)] * 4


def test_sharp_s_grows_but_length_is_measured_before(spark):
    out = fields.upper_double(fields.explode_fields(lines(spark, ["straße, x😀"]))).orderBy("pos").collect()
    assert [(r["token"], r["len"]) for r in out] == [("STRASSE", 12), ("X😀", 6)]


def test_trailing_and_only_commas(spark):
    # Made-up lines with trailing, only and padded commas.
    out = fields.explode_fields(lines(spark, ["a,b,", ",,,", "", " , "])).orderBy("seq", "pos").collect()
    assert [(r["seq"], r["pos"], r["token"]) for r in out] == [(0, 0, "a"), (0, 1, "b"), (2, 0, ""), (3, 0, ""), (3, 1, "")]
