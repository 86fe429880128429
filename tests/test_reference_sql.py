"""Batch jobs equal their reference SQL run by DuckDB over the same tables.

Checked on the sf0.01 tables and on the small tables with nulls, repeated rows and keys.
"""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pytest

from tidewater.plans import collection, history, intervals, quality, retries, sensor, simulator, words

TABLES = ["sensor_lines", "text_lines", "sensor_messages", "sensor_readings", "sensor_steps", "producer_messages"]

CASES = {
    "sensor_file_ingest": (sensor.sensor_file_ingest, sensor.SENSOR_FILE_INGEST_SQL),
    "invalid_sensor_lines": (sensor.invalid_sensor_lines, sensor.INVALID_SENSOR_LINES_SQL),
    "file_validity_counts": (sensor.file_validity_counts, sensor.FILE_VALIDITY_COUNTS_SQL),
    "hottest_reading_per_sensor": (sensor.hottest_reading_per_sensor, sensor.HOTTEST_READING_PER_SENSOR_SQL),
    "max_temperature_per_sensor": (sensor.max_temperature_per_sensor, sensor.MAX_TEMPERATURE_PER_SENSOR_SQL),
    "readings_per_sensor": (sensor.readings_per_sensor, sensor.READINGS_PER_SENSOR_SQL),
    "high_low_counts": (sensor.high_low_counts, sensor.HIGH_LOW_COUNTS_SQL),
    "rolling_max_by_job": (sensor.rolling_max_by_job, sensor.ROLLING_MAX_BY_SQL),
    "rolling_reduce_job": (sensor.rolling_reduce_job, sensor.ROLLING_REDUCE_SQL),
    "running_high_count": (sensor.running_high_count, sensor.RUNNING_HIGH_COUNT_SQL),
    "split_tags": (sensor.split_tags, sensor.SPLIT_TAGS_SQL),
    "select_high": (sensor.select_high, sensor.SELECT_HIGH_SQL),
    "select_low": (sensor.select_low, sensor.SELECT_LOW_SQL),
    "select_all_tags": (sensor.select_all_tags, sensor.SELECT_ALL_TAGS_SQL),
    "project_warning": (sensor.project_warning, sensor.PROJECT_WARNING_SQL),
    "connect_comap": (sensor.connect_comap, sensor.CONNECT_COMAP_SQL),
    "union_high_low_low": (sensor.union_high_low_low, sensor.UNION_HIGH_LOW_LOW_SQL),
    "explode_fields": (sensor.explode_fields, sensor.EXPLODE_FIELDS_SQL),
    "upper_double_fields": (sensor.upper_double_fields, sensor.UPPER_DOUBLE_FIELDS_SQL),
    "field_length_job": (sensor.field_length_job, sensor.FIELD_LENGTH_SQL),
    "collection_comap": (collection.collection_comap, collection.COLLECTION_COMAP_SQL),
    "repartition_readings": (collection.repartition_readings, collection.REPARTITION_READINGS_SQL),
    "tokenize_words": (words.tokenize_words, words.TOKENIZE_WORDS_SQL),
    "word_count_job": (words.word_count_job, words.WORD_COUNT_SQL),
    "word_count_by_file": (words.word_count_by_file, words.WORD_COUNT_BY_FILE_SQL),
    "file_keywords": (words.file_keywords, words.FILE_KEYWORDS_SQL),
    "sensor_history_job": (history.sensor_history_job, history.SENSOR_HISTORY_SQL),
    "sensor_outages": (intervals.sensor_outages, intervals.SENSOR_OUTAGES_SQL),
    "daily_temperature_job": (intervals.daily_temperature_job, intervals.DAILY_TEMPERATURE_SQL),
    "lost_sends": (retries.lost_sends, retries.LOST_SENDS_SQL),
    "set_phrases": (words.set_phrases, words.SET_PHRASES_SQL),
    "running_word_count": (words.running_word_count, words.RUNNING_WORD_COUNT_SQL),
    "simulated_walk_job": (simulator.simulated_walk_job, simulator.SIMULATED_WALK_SQL),
    "simulated_rolling_max": (simulator.simulated_rolling_max, simulator.SIMULATED_ROLLING_MAX_SQL),
    "simulated_high_low": (simulator.simulated_high_low, simulator.SIMULATED_HIGH_LOW_SQL),
    "timestamp_units": (quality.timestamp_units, quality.TIMESTAMP_UNITS_SQL),
    "late_readings": (quality.late_readings, quality.LATE_READINGS_SQL),
}


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0.0:
            return "-0.0" if math.copysign(1, v) < 0 else "0.0"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, tables, name):
    folder, con = tables
    job, sql = CASES[name]
    df = job(spark, folder)
    got = Counter(norm(tuple(r)) for r in df.collect())
    rel = con.execute(sql)
    assert [d[0] for d in rel.description] == df.columns
    want = Counter(norm(tuple(r)) for r in rel.fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
