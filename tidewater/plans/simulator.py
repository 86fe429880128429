"""Batch jobs over a sensor simulator's recorded random walk (``sensor_steps``).

The simulator emits each sensor's current level, then adds a step to it. The walk is
rebuilt per sensor in ``seq`` order: level = the first row's start plus the sum of the
earlier steps. Timestamps are copied and never order anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import rolling, routing
from tidewater.sources.custom import read_step_replay
from tidewater.sources.tables import sensor_steps, table_path

WALK_OUT = ("seq", "id", "timestamp", "temperature")


def walk_levels(steps: DataFrame) -> DataFrame:
    """Steps to emitted levels: ``seq``, ``id``, ``timestamp``, ``temperature``."""
    return rolling.running_level(steps).select(*WALK_OUT)


def simulated_walk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each simulated sensor's emitted level at every row."""
    return walk_levels(sensor_steps(spark, tables_dir))


def simulated_rolling_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each emitted level, the sensor's row with the highest level so far."""
    return rolling.rolling_max_by(simulated_walk_job(spark, tables_dir))


def simulated_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every emitted level with the merge job's high or low status text."""
    return simulated_walk_job(spark, tables_dir).select(
        "seq", "id", "temperature", routing.status_text("temperature").alias("status")
    )


def custom_source_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The walk read through the plug-in replay source, one partition per row group."""
    return walk_levels(read_step_replay(spark, table_path(tables_dir, "sensor_steps")))


# -- reference SQL (DuckDB) ------------------------------------------------------------------

WALK_CTE = """
WITH walk AS (
  SELECT seq, id, "timestamp",
    first_value(start) OVER (PARTITION BY id ORDER BY seq)
      + coalesce(sum(step) OVER (PARTITION BY id ORDER BY seq
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS temperature
  FROM sensor_steps)
"""

SIMULATED_WALK_SQL = WALK_CTE + """
SELECT seq, id, "timestamp", temperature FROM walk"""

SIMULATED_ROLLING_MAX_SQL = WALK_CTE + """
SELECT seq, id, b.ts AS "timestamp", b.t AS temperature FROM (
  SELECT seq, id, max({'t': temperature, 'o': -seq, 'ts': "timestamp"}) OVER (
    PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
  FROM walk)"""

SIMULATED_HIGH_LOW_SQL = WALK_CTE + """
SELECT seq, id, temperature,
  CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN '高温！' ELSE '低温！' END AS status
FROM walk"""
