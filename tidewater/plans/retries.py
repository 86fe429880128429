"""Audits of stamped topic records (``producer_messages``): producer retries, and sends that got lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.decode import utf8_text
from tidewater.operators import readings as parse
from tidewater.operators.neighbours import with_next
from tidewater.sources.tables import read_table
from tidewater.sources.topic import SENSOR_TOPIC

PRODUCER_STAMP = ["topic", "partition", "producer_id", "producer_seq"]


def mark_retries(records: DataFrame) -> DataFrame:
    """Add ``retry``: whether an earlier record of the partition bears the same producer's stamp.

    A record without a full stamp is never a retry. Its offset takes the stamp's place, so that
    such records don't gather in one group.
    """
    stamped = F.col("producer_id").isNotNull() & F.col("producer_seq").isNotNull()
    alone = F.when(~stamped, F.col("offset"))
    stamp = Window.partitionBy(*PRODUCER_STAMP, alone)
    return records.withColumn("retry", stamped & (F.col("offset") > F.min("offset").over(stamp)))


def retry_free_reading_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, the readings that were really sent, and the retries that would inflate them."""
    records = read_table(spark, tables_dir, "producer_messages").where(F.col("topic") == SENSOR_TOPIC)
    decoded = mark_retries(records).select("retry", utf8_text("value").alias("value"))
    valid = parse.parse_readings(decoded, "value", keep=("retry",))
    return valid.groupBy("id").agg(F.count_if(~F.col("retry")).alias("readings"), F.count_if("retry").alias("retries"))


# Sends of one producer that a task looks at together.
SENDS_TOGETHER = 1_000_000


def missing_sends(records: DataFrame) -> DataFrame:
    """Runs of send numbers that no record carries, per partition and producer.

    Producers number their sends from 0 without a gap. ``next_offset`` is where the first record after
    the run lies. What was lost after the highest number received can't be seen.
    """
    producer = ["partition", "producer_id"]
    stamped = records.where("producer_id is not null and producer_seq is not null")
    received = stamped.groupBy(*producer, "producer_seq").agg(F.min("offset").alias("offset"))
    # A send before the first, so that a run may begin at 0.
    before = received.select(*producer).distinct().select(*producer, F.lit(-1).cast("bigint").alias("producer_seq"), F.lit(None).cast("bigint").alias("offset"))
    steps = with_next(received.unionByName(before), producer, "producer_seq", SENDS_TOGETHER, carry=("offset",))
    after = F.col("next.producer_seq")
    return steps.where(after > F.col("producer_seq") + 1).select(
        *producer,
        (F.col("producer_seq") + 1).alias("first_missing"),
        (after - 1).alias("last_missing"),
        (after - 1 - F.col("producer_seq")).alias("sends"),
        F.col("next.offset").alias("next_offset"),
    )


def lost_sends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sends of every producer that never reached the sensor topic."""
    return missing_sends(read_table(spark, tables_dir, "producer_messages").where(F.col("topic") == SENSOR_TOPIC))


# -- reference SQL (DuckDB) ------------------------------------------------------------------

LOST_SENDS_SQL = """
WITH received AS (
  SELECT "partition", producer_id, producer_seq, min("offset") AS next_offset,
    coalesce(lag(producer_seq) OVER (PARTITION BY "partition", producer_id ORDER BY producer_seq), -1) AS earlier
  FROM producer_messages
  WHERE topic = 'sensor' AND producer_id IS NOT NULL AND producer_seq IS NOT NULL
  GROUP BY "partition", producer_id, producer_seq)
SELECT "partition", producer_id, earlier + 1 AS first_missing, producer_seq - 1 AS last_missing,
  producer_seq - earlier - 1 AS sends, next_offset
FROM received WHERE producer_seq > earlier + 1"""
