"""Caller-supplied Python functions give the same rows as the column forms."""

from __future__ import annotations

import math

from tidewater.operators import udf
from tidewater.plans import sensor, user, words


def rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=key)


def norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def test_user_map_parses_like_the_column_parser(spark, sf001):
    mapped = user.user_map_lines(spark, sf001).where("id IS NOT NULL")
    assert sorted(map(norm, mapped.collect())) == sorted(map(norm, sensor.sensor_file_ingest(spark, sf001).collect()))


def test_user_flat_map_tokenizes_like_tokenize(spark, sf001):
    assert sorted(map(tuple, user.user_flat_map_lines(spark, sf001).collect())) == sorted(
        map(tuple, words.tokenize_words(spark, sf001).collect())
    )


def test_user_filter_matches_select_high(spark, sf001):
    got = sorted(map(norm, user.user_filter_readings(spark, sf001).collect()))
    assert got == sorted(map(norm, sensor.select_high(spark, sf001).collect()))


def test_user_fold_matches_rolling_reduce(spark, sf001):
    got = sorted(map(norm, user.user_fold_by_sensor(spark, sf001).collect()))
    want = sorted(map(norm, sensor.rolling_reduce_job(spark, sf001).collect()))
    assert got == want


def test_merged_folds_equal_sequential_ones(spark, sf0001):
    readings = sensor.readings(spark, sf0001)
    fold = lambda **how: udf.fold_by_key(readings, "id", "seq", user.keep_max_temperature, user.READING_SCHEMA, **how)
    want = sorted(map(norm, fold().collect()))
    for tasks in (1, 7, 60):  # the hot sensor's readings end up in several stretches
        assert sorted(map(norm, fold(merge=user.keep_max_temperature, num_partitions=tasks).collect())) == want


def test_longest_rise_equals_a_loop(spark, sf001):
    longest, current = {}, {}
    for r in sensor.readings(spark, sf001).orderBy("seq").collect():
        last = current.get(r["id"])
        first, n = (last[0], last[1] + 1) if last and r["temperature"] > last[2] else (r["seq"], 1)
        current[r["id"]] = (first, n, r["temperature"])
        if n > longest.get(r["id"], (0, 0, 0))[2]:
            longest[r["id"]] = (first, r["seq"], n)
    for width in ("3", "40"):
        kept = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", width)
        try:
            assert {r[0]: tuple(r)[1:] for r in user.user_aggregate_by_sensor(spark, sf001).collect()} == longest
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", kept)


def test_user_tags_and_comap(spark, sf001):
    tagged = user.user_tag_readings(spark, sf001)
    assert tagged.count() == sensor.select_high(spark, sf001).count()
    merged = sorted(map(norm, user.user_comap(spark, sf001).collect()))
    assert merged == sorted(map(norm, sensor.connect_comap(spark, sf001).collect()))


def test_column_forms_stay_on_the_jvm(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n bigint, s string")
    from pyspark.sql import functions as F

    out = udf.map_rows(df, {"n2": F.col("n") * 2})
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
    assert [r["n2"] for r in out.collect()] == [2, 4]
