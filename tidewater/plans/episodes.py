"""Alerts over sensor readings: unbroken runs of high temperatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.order import is_high
from tidewater.operators.rolling import running_count
from tidewater.plans.sensor import line_keys, readings


def episodes_of(rows: DataFrame, key_sizes: DataFrame | None = None, **scan: int | None) -> DataFrame:
    """One row per unbroken run of high readings of a sensor, in ``seq`` order.

    The readings between a sensor's k-th low one and the next share the count k, and the low
    reading that follows them is the (k+1)-th. One skew-safe running count and one grouped
    aggregation therefore find every run with its end.
    """
    flagged = rows.select("seq", "id", "temperature", is_high("temperature").alias("high"))
    counted = running_count(flagged, "id", "seq", condition=~F.col("high"), name="lows", key_sizes=key_sizes, **scan)
    high, low = F.col("high"), ~F.col("high")
    runs = counted.groupBy("id", F.when(low, F.col("lows") - 1).otherwise(F.col("lows")).alias("run")).agg(
        F.min(F.when(high, F.col("seq"))).alias("first_seq"),
        F.max(F.when(high, F.col("seq"))).alias("last_seq"),
        F.min(F.when(low, F.col("seq"))).alias("end_seq"),
        F.count_if(high).alias("readings"),
        F.max(F.when(high, F.col("temperature"))).alias("peak"),
    )
    return runs.where("readings > 0").drop("run")


def high_temperature_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run of readings above 30 degrees: where it begins and ends, its length and peak."""
    return episodes_of(readings(spark, tables_dir), line_keys(spark, tables_dir))
