"""Column functions: Java-compatible split, trim, length, case, double text and UTF-8."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions import (
    full_upper,
    java_double_text,
    java_double_text_of,
    java_split,
    java_trim,
    utf16_length,
    utf8_text,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_split_on_space_keeps_leading_and_inner_empties(spark):
    assert one(spark, java_split("v", " "), "a  b  ") == ["a", "", "b"]
    assert one(spark, java_split("v", " "), " a") == ["", "a"]


def test_split_of_empty_and_separator_only_strings(spark):
    assert one(spark, java_split("v", " "), "") == [""]
    assert one(spark, java_split("v", " "), "   ") == []
    assert one(spark, java_split("v", ","), ",,,") == []
    assert one(spark, java_split("v", " "), "a\tb") == ["a\tb"]


def test_split_null_stays_null(spark):
    assert one(spark, java_split("v", ","), None) is None


def test_trim_removes_control_characters_but_not_no_break_space(spark):
    assert one(spark, java_trim("v"), "\t a \r") == "a"
    assert one(spark, java_trim("v"), "\x00x\x1f") == "x"
    assert one(spark, java_trim("v"), "a ") == "a "


def test_utf16_length_counts_surrogate_pairs(spark):
    assert one(spark, utf16_length("v"), "a😀") == 3
    assert one(spark, utf16_length("v"), "") == 0


def test_upper_uses_full_case_mapping(spark):
    assert one(spark, full_upper("v"), "straße") == "STRASSE"


JAVA_TEXT = [
    (30.0, "30.0"),
    (35.8, "35.8"),
    (1e7, "1.0E7"),
    (1.5e-4, "1.5E-4"),
    (0.001, "0.001"),
    (1e23, "1.0E23"),
    (12345678.9, "1.23456789E7"),
    (100.0, "100.0"),
    (-0.0, "-0.0"),
    (0.0, "0.0"),
    (-41.5, "-41.5"),
    (9999999.0, "9999999.0"),
    (5e-324, "4.9E-324"),
    (1.7976931348623157e308, "1.7976931348623157E308"),
]


def test_java_double_text_examples():
    for value, text in JAVA_TEXT:
        assert java_double_text_of(value) == text, value
    assert java_double_text_of(float("nan")) == "NaN"
    assert java_double_text_of(float("inf")) == "Infinity"
    assert java_double_text_of(float("-inf")) == "-Infinity"


@settings(max_examples=300, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_java_double_text_reads_back_and_is_shortest(value):
    text = java_double_text_of(value)
    assert float(text) == value
    if value != 0:
        mantissa = text.split("E")[0].lstrip("-").replace(".", "").strip("0")
        shortest = repr(abs(value)).split("e")[0].replace(".", "").strip("0")
        # Java may use two digits where one would do, when two are closer to the value.
        assert len(mantissa) <= max(2, len(shortest))


def test_java_double_text_column_handles_specials_and_null(spark):
    rows = [(35.8,), (float("nan"),), (float("inf"),), (float("-inf"),), (-0.0,), (None,), (1e23,), (0.0,), (-0.0,)]
    df = spark.createDataFrame(rows, "v double").coalesce(1)
    out = [r["t"] for r in df.select(java_double_text("v").alias("t")).collect()]
    assert out == ["35.8", "NaN", "Infinity", "-Infinity", "-0.0", "null", "1.0E23", "0.0", "-0.0"]


def _per_byte(data: bytes) -> str:
    out, i = [], 0
    while i < len(data):
        try:
            out.append(data[i:].decode("utf-8"))
            break
        except UnicodeDecodeError as e:
            out.append(data[i:i + e.start].decode("utf-8"))
            out.append("�" * (e.end - e.start))
            i += e.end
    return "".join(out)


def test_utf8_text_replaces_each_stray_byte(spark):
    # Made-up byte strings: stray, truncated and byte-order-marked payloads.
    cases = [b"a\xff", b"a\xe2\x82A", b"\xf0\x90\x8d", b"\xef\xbb\xbfsensor_1", b"5\xb0C", "héllo😀".encode(), b""]
    df = spark.createDataFrame([(c,) for c in cases] + [(None,)], "v binary")
    got = [r["t"] for r in df.select(utf8_text("v").alias("t")).collect()]
    assert got == [_per_byte(c) for c in cases] + [None]
    assert got[0] == "a�"
    assert got[1] == "a��A"
    assert got[3].startswith("﻿")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=20))
def test_utf8_text_matches_per_byte_decoding(spark, blobs):
    df = spark.createDataFrame([(b,) for b in blobs], "v binary")
    got = [r["t"] for r in df.select(utf8_text("v").alias("t")).collect()]
    assert got == [_per_byte(b) for b in blobs]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=50))
def test_jvm_and_python_paths_agree(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["t"] for r in df.select(java_double_text("v").alias("t")).collect()]
    assert got == [java_double_text_of(v) for v in values]


def test_jvm_path_on_short_decimals(spark):
    values = [35.8, 51.402, 63.4770322, 3.58e1, 1e2, 0.001, 0.0011, 1234567.0, 9999999.999, 1e-3, 2.5e-5, 41.5, -7.25]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r["t"] for r in df.select(java_double_text("v").alias("t")).collect()]
    assert got == [java_double_text_of(v) for v in values]
