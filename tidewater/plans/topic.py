"""Batch jobs over recorded records of the ``sensor`` topic (``sensor_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import readings as parse
from tidewater.sources.tables import sensor_messages
from tidewater.sources.topic import decode_records


def topic_decode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of the topic with key and payload decoded to text."""
    return decode_records(sensor_messages(spark, tables_dir))


def parse_records(decoded: DataFrame) -> DataFrame:
    """Decoded records with ``reason`` (null when the payload is a valid reading) and the
    parsed reading. A null payload is rejected; the record key is not used."""
    return parse.classify_lines(decoded, "value", keep=("partition", "offset"))


def topic_readings(records: DataFrame) -> DataFrame:
    """Valid records as readings: ``partition``, ``offset``, ``id``, ``timestamp``, ``temperature``.

    Valid rows come out of the parse's generator, so the decode and parse run once per record.
    """
    return parse.parse_readings(decode_records(records), "value", keep=("partition", "offset"))


def topic_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch read of the topic: decoded, parsed, invalid records skipped."""
    return topic_readings(sensor_messages(spark, tables_dir))
