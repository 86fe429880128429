"""Physical plans: JVM-only built-in jobs, pruned scans, no single-partition funnels."""

from __future__ import annotations

import pytest

from tidewater.plans import collection, quality, sensor, simulator, topic, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = {
    "sensor_file_ingest": sensor.sensor_file_ingest,
    "invalid_sensor_lines": sensor.invalid_sensor_lines,
    "file_validity_counts": sensor.file_validity_counts,
    "hottest_reading_per_sensor": sensor.hottest_reading_per_sensor,
    "max_temperature_per_sensor": sensor.max_temperature_per_sensor,
    "high_low_counts": sensor.high_low_counts,
    "rolling_max_by_job": sensor.rolling_max_by_job,
    "rolling_reduce_job": sensor.rolling_reduce_job,
    "running_high_count": sensor.running_high_count,
    "connect_comap": sensor.connect_comap,
    "union_high_low_low": sensor.union_high_low_low,
    "field_length_job": sensor.field_length_job,
    "word_count_job": words.word_count_job,
    "running_word_count": words.running_word_count,
    "word_count_by_file": words.word_count_by_file,
    "approx_distinct_words": words.approx_distinct_words,
    "topic_readings": topic.topic_readings_job,
    "topic_decode_job": topic.topic_decode_job,
    "collection_comap": collection.collection_comap,
    "simulated_walk_job": simulator.simulated_walk_job,
    "simulated_rolling_max": simulator.simulated_rolling_max,
    "timestamp_units": quality.timestamp_units,
    "late_readings": quality.late_readings,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_builtin_jobs_have_no_python_stage(spark, sf001, name):
    plan = plan_text(JVM_ONLY[name](spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), name


# One-row results merge one fixed-size partial aggregate per task in a single partition.
GLOBAL_AGGREGATES = {"approx_distinct_words"}


@pytest.mark.parametrize("name", sorted(set(JVM_ONLY) - GLOBAL_AGGREGATES))
def test_no_single_partition_exchange_outside_scalar_subqueries(spark, sf001, name):
    df = JVM_ONLY[name](spark, sf001)
    plan = df._jdf.queryExecution().executedPlan()
    main = plan.toString().split("Subquery")[0]
    assert "SinglePartition" not in main, name


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(words.word_count_job(spark, sf001))
    assert "ReadSchema: struct<value:string>" in plan
    plan = plan_text(sensor.hottest_reading_per_sensor(spark, sf001))
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan
    plan = plan_text(collection.collection_comap(spark, sf001))
    assert "ReadSchema: struct<id:string,temperature:double>" in plan


def test_rolling_job_shuffles_once_by_sensor(spark, sf001):
    plan = plan_text(sensor.rolling_max_by_job(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_counts_aggregate_before_the_shuffle(spark, sf001):
    plan = plan_text(words.word_count_job(spark, sf001))
    assert "partial_count" in plan


def test_per_sensor_maximum_hash_aggregates(spark, sf001):
    plan = plan_text(sensor.max_temperature_per_sensor(spark, sf001))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


PARSED_ONCE = {
    "sensor_file_ingest": sensor.sensor_file_ingest,
    "invalid_sensor_lines": sensor.invalid_sensor_lines,
    "select_high": sensor.select_high,
    "connect_comap": sensor.connect_comap,
    "topic_readings": topic.topic_readings_job,
    "split_merge_job": sensor.split_merge_job,
}


@pytest.mark.parametrize("name", sorted(PARSED_ONCE))
def test_lines_are_parsed_once(spark, sf001, name):
    # The temperature pattern appears once: no filter re-evaluates the parse below the projections.
    plan = plan_text(PARSED_ONCE[name](spark, sf001))
    assert plan.count("NaN|Infinity") == 1, name
