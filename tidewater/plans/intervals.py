"""What happens between readings: outages of sensors, and daily means weighted by time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.order import is_high
from tidewater.operators.neighbours import with_next
from tidewater.plans.history import SENSOR_HISTORY_SQL, sensor_history_job

DAY_MS = 86_400_000


def outages(history: DataFrame) -> DataFrame:
    """Every stretch of more than a day without a reading of a sensor: ``id``, ``last_ms``, ``next_ms``, ``silent_ms``.

    Two readings of one UTC day are never that far apart, so the first and the last of each day decide.
    ``next_ms`` is null while a sensor is silent still; its silence counts up to the newest reading of all.
    """
    days = history.groupBy("id", F.floor(F.col("event_ms") / DAY_MS).alias("day")).agg(
        F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("last_ms")
    )
    by_day = Window.partitionBy("id").orderBy("day")
    newest = days.select(F.max("last_ms")).scalar()
    gaps = days.select("id", "last_ms", F.lead("first_ms").over(by_day).alias("next_ms"))
    silent = F.coalesce("next_ms", newest) - F.col("last_ms")
    return gaps.withColumn("silent_ms", silent).where(F.col("silent_ms") > DAY_MS)


def sensor_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When sensors fell silent for more than a day."""
    return outages(sensor_history_job(spark, tables_dir))


def daily_temperatures(history: DataFrame) -> DataFrame:
    """Per sensor and UTC day, the mean temperature weighted by time: ``covered_ms``, ``high_ms``, ``mean_temp``.

    A temperature holds until the sensor's next finite one, but for a day at most; the last holds for no
    time. What is held past midnight counts for the next day.
    """
    finite = history.where(~F.isnan("temperature") & (F.abs("temperature") < float("inf")))
    timed = with_next(finite.select("id", "event_ms", "temperature"), ["id"], "event_ms", DAY_MS)
    end = F.least("next.event_ms", F.col("event_ms") + DAY_MS)
    day = F.floor(F.col("event_ms") / DAY_MS)
    midnight = (day + 1) * DAY_MS
    parts = F.array(
        F.struct(day.alias("day"), (F.least(end, midnight) - F.col("event_ms")).alias("held")),
        F.struct((day + 1).alias("day"), (end - midnight).alias("held")),
    )
    held = timed.where("next is not null").select("id", "temperature", F.inline(parts)).where("held > 0")
    weighted = F.sum(F.col("temperature") * F.col("held")) / F.sum("held")
    return held.groupBy("id", "day").agg(
        F.sum("held").alias("covered_ms"),
        F.sum(F.when(is_high("temperature"), F.col("held")).otherwise(0)).alias("high_ms"),
        weighted.alias("mean_temp"),
    )


def daily_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How warm each sensor was on each day, although its readings come at irregular moments."""
    return daily_temperatures(sensor_history_job(spark, tables_dir))


# -- reference SQL (DuckDB) ------------------------------------------------------------------

SENSOR_OUTAGES_SQL = f"""
WITH history AS ({SENSOR_HISTORY_SQL}),
steps AS (
  SELECT id, event_ms AS last_ms, lead(event_ms) OVER (PARTITION BY id ORDER BY event_ms) AS next_ms,
    max(event_ms) OVER () AS newest
  FROM history)
SELECT id, last_ms, next_ms, coalesce(next_ms, newest) - last_ms AS silent_ms
FROM steps WHERE coalesce(next_ms, newest) - last_ms > {DAY_MS}"""

DAILY_TEMPERATURE_SQL = f"""
WITH history AS ({SENSOR_HISTORY_SQL}),
steps AS (
  SELECT id, temperature, event_ms AS t0,
    lead(event_ms) OVER (PARTITION BY id ORDER BY event_ms) AS later
  FROM history WHERE isfinite(temperature)),
parts AS (
  SELECT id, temperature, t0, least(later, t0 + {DAY_MS}) AS t1,
    unnest([floor(t0 / {DAY_MS})::BIGINT, floor(t0 / {DAY_MS})::BIGINT + 1]) AS day
  FROM steps WHERE later IS NOT NULL),
held AS (
  SELECT id, temperature, day, least(t1, (day + 1) * {DAY_MS}) - greatest(t0, day * {DAY_MS}) AS ms FROM parts)
SELECT id, day, sum(ms)::BIGINT AS covered_ms, coalesce(sum(ms) FILTER (temperature > 30), 0)::BIGINT AS high_ms,
  sum(temperature * ms) / sum(ms) AS mean_temp
FROM held WHERE ms > 0 GROUP BY id, day"""
