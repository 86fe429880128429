"""Data-quality jobs over sensor readings: timestamp units and late arrivals.

Sensor lines carry epoch timestamps in seconds, but some writers use milliseconds, and
some readings arrive after newer ones of the same sensor. These jobs size both problems
before anything relies on time:

* :func:`timestamp_units` counts, per sensor, readings written in seconds and in
  milliseconds (13-digit values);
* :func:`late_readings` lists readings whose time, in seconds, is older than the newest
  earlier reading of the same sensor in arrival order, with how late they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.scan import RunningAgg, running
from tidewater.plans.sensor import SENSOR_LINES_CTE, line_keys, readings

# Epoch values from 10**11 up are milliseconds: 10**11 seconds lies past the year 5000.
MILLIS_FROM = 10**11


def is_millis(ts: Column) -> Column:
    return (ts >= MILLIS_FROM) | (ts <= -MILLIS_FROM)


def epoch_seconds(ts: Column) -> Column:
    """A timestamp in whole epoch seconds, whatever unit it was written in."""
    whole = F.call_function("div", ts, F.lit(1000)) - F.when(ts % 1000 < 0, 1).otherwise(0)
    return F.when(is_millis(ts), whole).otherwise(ts)


def timestamp_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: valid readings, how many carry seconds and how many milliseconds."""
    millis = is_millis(F.col("timestamp"))
    return readings(spark, tables_dir).groupBy("id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(~millis).alias("seconds"),
        F.count_if(millis).alias("millis"),
    )


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings older than the newest earlier reading of their sensor (seconds, seq order).

    Columns: ``seq``, ``id``, ``timestamp`` as written, ``newest_before`` (seconds) and
    ``late_seconds`` (> 0).
    """
    r = readings(spark, tables_dir).withColumn("__sec", epoch_seconds(F.col("timestamp")))
    newest = RunningAgg("newest_before", "max", F.col("__sec"), exclusive=True)
    scanned = running(r, ["id"], ["seq"], [newest], key_sizes=line_keys(spark, tables_dir))
    return scanned.where(F.col("newest_before") > F.col("__sec")).select(
        "seq", "id", "timestamp", "newest_before", (F.col("newest_before") - F.col("__sec")).alias("late_seconds")
    )


# -- reference SQL (DuckDB) ------------------------------------------------------------------

TIMESTAMP_UNITS_SQL = SENSOR_LINES_CTE + """
SELECT id, count(*)::BIGINT AS readings,
  count_if(abs("timestamp") < 100000000000)::BIGINT AS seconds,
  count_if(abs("timestamp") >= 100000000000)::BIGINT AS millis
FROM readings GROUP BY id"""

LATE_READINGS_SQL = SENSOR_LINES_CTE + """,
secs AS (
  SELECT seq, id, "timestamp",
    CASE WHEN abs("timestamp") >= 100000000000 THEN floor("timestamp" / 1000)::BIGINT ELSE "timestamp" END AS sec
  FROM readings),
scanned AS (
  SELECT *, max(sec) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM secs)
SELECT seq, id, "timestamp", newest_before, newest_before - sec AS late_seconds
FROM scanned WHERE newest_before > sec"""
