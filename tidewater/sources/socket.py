"""Lines arriving over a TCP socket.

Spark's socket source keeps no offsets, so a restarted query cannot replay what it has
already read; use it for demonstrations and files or a topic for anything that must
survive failures. The lines carry no position, which a running word count does not need:
every occurrence adds one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Streaming DataFrame of ``value`` lines read from ``host:port``."""
    return spark.readStream.format("socket").option("host", host).option("port", int(port)).load()
