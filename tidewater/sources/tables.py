"""The input tables and their schemas.

Each table is one Parquet dataset named ``<table>.parquet`` inside a tables folder:

* ``sensor_lines``    raw lines of sensor text files: ``seq``, ``source_file``, ``value``
* ``text_lines``      raw lines of free-text files, same columns
* ``sensor_messages`` records of the ``sensor`` topic with the Kafka source's columns
* ``sensor_readings`` a typed bag of readings: ``id``, ``timestamp``, ``temperature``
* ``sensor_steps``    a simulator's random walk: ``seq``, ``id``, ``timestamp``, ``start``, ``step``

``seq`` is the arrival position of a line or row; the rolling operators order by it.
Reads go through ``spark.read.parquet`` so filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LINES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

READING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

STEP_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("start", T.DoubleType()),
        T.StructField("step", T.DoubleType()),
    ]
)

# Smaller scans than this many splits are dealt to this many tasks.
SMALL_SCAN_TASKS = 8

SCHEMAS = {
    "sensor_lines": LINES_SCHEMA,
    "text_lines": LINES_SCHEMA,
    "sensor_messages": MESSAGE_SCHEMA,
    "sensor_readings": READING_SCHEMA,
    "sensor_steps": STEP_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Deal the rows of a small scan to ``SMALL_SCAN_TASKS`` tasks.

    Parsing text is CPU-bound and runs where the rows are read, so a small file with one row group
    would be parsed by a single task. A scan with as many splits or more (about 1 GB with Spark's
    default split size) is returned unchanged, whatever the size of the cluster.
    """
    if df.rdd.getNumPartitions() >= SMALL_SCAN_TASKS:
        return df
    return df.repartition(SMALL_SCAN_TASKS)


def sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, tables_dir, "sensor_lines"))


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, tables_dir, "text_lines"))


def sensor_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small_scan(read_table(spark, tables_dir, "sensor_messages"))


def sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def sensor_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_steps")
