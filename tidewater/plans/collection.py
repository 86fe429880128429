"""Batch jobs over the typed reading collection (``sensor_readings``).

The collection is a bag: no order, no key, nulls and exact repeats kept. Ids are kept as
stored, spaces and case included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.render import sensor_reading_line
from tidewater.operators import routing
from tidewater.plans.sensor import readings as file_readings
from tidewater.sinks import write_files, write_labelled_text
from tidewater.sources.literal import COLLECTION_LABEL, ELEMENTS_LABEL
from tidewater.sources.tables import sensor_readings

# Output files of the repartitioning job unless a count is given.
DEFAULT_FILES = 8


def collection_comap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading's id, temperature and high-or-low status text."""
    return sensor_readings(spark, tables_dir).select(
        "id", "temperature", routing.status_text("temperature").alias("status")
    )


def collection_print_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading rendered once under each of the two source labels.

    The collection is read once and each rendered line is emitted under both labels.
    """
    rendered = sensor_readings(spark, tables_dir).select(sensor_reading_line().alias("line"))
    labels = F.array(F.lit(ELEMENTS_LABEL), F.lit(COLLECTION_LABEL))
    return rendered.select(F.explode(labels).alias("label"), "line")


def write_collection_print(spark: SparkSession, tables_dir: str, path: str) -> None:
    write_labelled_text(collection_print_job(spark, tables_dir), path)


def all_readings_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collection's readings and the sensor files' valid readings, with their origin."""
    collection = sensor_readings(spark, tables_dir).select(
        F.lit("collection").alias("origin"), "id", "timestamp", "temperature"
    )
    files = file_readings(spark, tables_dir).select(
        F.lit("file").alias("origin"), "id", "timestamp", "temperature"
    )
    return routing.union_all(collection, files)


def repartition_readings(spark: SparkSession, tables_dir: str, partitions: int = DEFAULT_FILES) -> DataFrame:
    """The collection spread round-robin over ``partitions`` partitions, rows unchanged."""
    return sensor_readings(spark, tables_dir).repartition(partitions)


def write_repartitioned_readings(spark: SparkSession, tables_dir: str, path: str, files: int = DEFAULT_FILES) -> None:
    """Rewrite the collection as exactly ``files`` Parquet files."""
    write_files(sensor_readings(spark, tables_dir), path, files)


# -- reference SQL (DuckDB) ------------------------------------------------------------------

COLLECTION_COMAP_SQL = """
SELECT id, temperature,
  CASE WHEN temperature > 30 AND NOT isnan(temperature) THEN '高温！' ELSE '低温！' END AS status
FROM sensor_readings"""

REPARTITION_READINGS_SQL = """
SELECT id, "timestamp", temperature FROM sensor_readings"""
