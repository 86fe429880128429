"""Results do not depend on partition counts or Arrow batch sizes."""

from __future__ import annotations

import math

from tidewater.plans import sensor, user, words


def norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def bag(df):
    return sorted(map(norm, df.collect()), key=repr)


def with_conf(spark, key, value, fn):
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        return fn()
    finally:
        spark.conf.set(key, previous)


def test_rolling_and_counts_ignore_shuffle_partitions(spark, sf0001):
    for job in (sensor.rolling_max_by_job, sensor.running_high_count, words.running_word_count, words.word_count_job):
        a = with_conf(spark, "spark.sql.shuffle.partitions", "3", lambda: bag(job(spark, sf0001)))
        b = with_conf(spark, "spark.sql.shuffle.partitions", "11", lambda: bag(job(spark, sf0001)))
        assert a == b, job.__name__


def test_python_paths_ignore_arrow_batch_size(spark, sf0001):
    for job in (sensor.split_merge_job, user.user_fold_by_sensor, user.user_map_lines, words.approx_heavy_words):
        small = with_conf(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7", lambda: bag(job(spark, sf0001)))
        default = bag(job(spark, sf0001))
        assert small == default, job.__name__
