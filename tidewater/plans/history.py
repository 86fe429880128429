"""Jobs over the readings' own time: a clean history per sensor, and how well two feeds agree."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.render import java_double_text
from tidewater.operators import readings as parse
from tidewater.operators import routing
from tidewater.plans.quality import epoch_seconds, is_millis
from tidewater.plans.sensor import SENSOR_LINES_CTE, readings
from tidewater.plans.topic import topic_readings_job
from tidewater.session import work_path
from tidewater.sinks import cut_into_files, write_cut_text, write_table
from tidewater.sources.tables import sensor_lines

DAY = 86400


def start_of(seconds: Column, length: int) -> Column:
    """The first second of the day or hour (by its ``length``) that a time falls into."""
    return seconds - F.pmod(seconds, F.lit(length).cast("bigint"))


def latest_per_moment(rows: DataFrame) -> DataFrame:
    """One row per sensor and moment in milliseconds: the reading that arrived last."""
    ts = F.col("timestamp")
    timed = rows.withColumn("event_ms", F.when(is_millis(ts), ts).otherwise(ts * 1000))
    return timed.groupBy("id", "event_ms").agg(F.max("seq").alias("seq"), F.max_by("temperature", "seq").alias("temperature"))


def sensor_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A clean history: one reading per sensor and moment, later lines replacing earlier ones."""
    return latest_per_moment(readings(spark, tables_dir))


def write_sensor_history(spark: SparkSession, tables_dir: str, history_path: str, quarantine_path: str) -> None:
    """Write the history by UTC day (days since 1970) and the invalid lines, replacing earlier results."""
    classified = parse.classify_lines(sensor_lines(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        history = latest_per_moment(classified.where("reason IS NULL"))
        history = history.withColumn("day", F.expr(f"(event_ms - pmod(event_ms, {DAY * 1000}L)) div {DAY * 1000}L"))
        write_table(history.repartition("day", F.pmod(F.hash("id"), F.lit(16))), history_path, partition_by=["day"])
        write_table(classified.where("reason IS NOT NULL").select("seq", "source_file", "value", "reason"), quarantine_path)
    finally:
        classified.unpersist()


def history_lines(history: DataFrame, files: int) -> DataFrame:
    """The history as text lines in time order, cut into ``files`` equally long files.

    One row per line: ``file_no`` and ``line_no`` from 1, and ``line`` (``id, event_ms, temperature``), which
    parses back into the same reading.
    """
    ordered = history.orderBy("event_ms", "id")
    line = F.concat_ws(", ", "id", F.col("event_ms").cast("string"), java_double_text("temperature"))
    return cut_into_files(ordered.select(line.alias("line")), files).select("file_no", "line_no", "line")


def write_history_export(spark: SparkSession, tables_dir: str, path: str, files: int = 8) -> DataFrame:
    """Write the clean history as exactly ``files`` text files, in time order across all of them."""
    lines = history_lines(sensor_history_job(spark, tables_dir), files)
    write_cut_text(lines, path, files)
    return lines


def history_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hand the clean history over as eight equally long text files; returns their lines."""
    return write_history_export(spark, tables_dir, work_path(spark, "history-export"))


def feed_coverage(files: DataFrame, topic: DataFrame) -> DataFrame:
    """Per sensor and day: readings and highest temperature in each of two feeds."""
    feed = lambda rows, name: rows.select("id", "timestamp", "temperature", F.lit(name).alias("feed"))
    both = routing.union_all(feed(files, "file"), feed(topic, "topic"))
    day = F.call_function("div", start_of(epoch_seconds(F.col("timestamp")), DAY), F.lit(DAY))
    in_file, in_topic = F.col("feed") == "file", F.col("feed") == "topic"
    return both.groupBy("id", day.alias("day")).agg(
        F.count_if(in_file).alias("file_readings"),
        F.count_if(in_topic).alias("topic_readings"),
        F.max(F.when(in_file, F.col("temperature"))).alias("file_max"),
        F.max(F.when(in_topic, F.col("temperature"))).alias("topic_max"),
    )


def sensor_feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readings the files and the topic delivered per sensor and day, to find gaps."""
    return feed_coverage(readings(spark, tables_dir), topic_readings_job(spark, tables_dir))


SENSOR_HISTORY_SQL = SENSOR_LINES_CTE + """
SELECT id, event_ms, max(seq) AS seq, arg_max(temperature, seq) AS temperature
FROM (
  SELECT *, CASE WHEN abs("timestamp") >= 100000000000 THEN "timestamp" ELSE "timestamp" * 1000 END AS event_ms
  FROM readings)
GROUP BY id, event_ms"""
