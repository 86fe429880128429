"""Records of the ``sensor`` topic.

In production the records come from Spark's Kafka source, which needs the
``spark-sql-kafka`` connector on the classpath. Recorded topic data with the same columns
(``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``,
``timestampType``) can be read as a table or as a stream of Parquet files instead; every
topic job takes the records as a DataFrame and does not care which.

Arrival order within a partition is ``offset``; the Kafka source records consumed offsets in
its checkpoint, so a restarted query neither skips nor repeats records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.decode import utf8_text
from tidewater.sources.tables import MESSAGE_SCHEMA

SENSOR_TOPIC = "sensor"


def kafka_options(bootstrap_servers: str, topic: str = SENSOR_TOPIC, starting_offsets: str = "earliest") -> dict[str, str]:
    """Options of Spark's Kafka source for one topic."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }


def read_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = SENSOR_TOPIC,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming DataFrame over a Kafka topic (needs the Kafka connector)."""
    reader = spark.readStream.format("kafka").options(**kafka_options(bootstrap_servers, topic))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load()


def read_recorded_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of recorded topic records stored as Parquet files with the Kafka columns."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def decode_records(records: DataFrame, topic: str = SENSOR_TOPIC) -> DataFrame:
    """Records of ``topic`` with key and value decoded as UTF-8 text.

    Columns: ``topic``, ``partition``, ``offset``, ``key``, ``value``. Each stray byte becomes
    one U+FFFD, a byte-order mark is kept, nulls stay null, retries stay separate records.
    """
    return records.where(F.col("topic") == F.lit(topic)).select(
        "topic",
        "partition",
        "offset",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )
