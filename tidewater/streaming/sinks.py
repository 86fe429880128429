"""Exactly-once streaming sinks.

* :func:`append_files`  Spark's Parquet file sink: each micro-batch's files are listed in the
  sink's own log, so a replayed batch is never visible twice.
* :func:`write_batches` ``foreachBatch`` writers that put each micro-batch into its own
  ``batch_id=N`` folder with overwrite: a batch replayed after a restart replaces its own
  output, so every row is written once. Several tables can be fed from one read.

Keyed tables of totals are in :mod:`tidewater.streaming.totals`.
Folders starting with ``_`` (such as ``_totals``) are ignored by Spark's file readers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"
# Folders that a task writes to at once; rows of further ones are sorted first.
OPEN_WRITERS, FOLDERS_AT_ONCE = "spark.sql.maxConcurrentOutputFileWriters", 8


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def append_files(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table at ``path`` with exactly-once file commits.

    ``partition_by`` gives every value its own folder (one sink per label, for example)
    while the stream is still read once.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        # With a writer open for each folder, tasks need not sort their rows by folder. The sink reads
        # this setting of the session for every micro-batch, so it stays.
        conf = stream.sparkSession.conf
        conf.set(OPEN_WRITERS, max(int(conf.get(OPEN_WRITERS)), FOLDERS_AT_ONCE))
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _start(writer, trigger)


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batches(
    stream: DataFrame,
    outputs: dict[str, Callable[[DataFrame], DataFrame]],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Feed several tables from one streaming read.

    ``outputs`` maps a table path to a function selecting that table's rows from the
    micro-batch. The micro-batch is cached for the duration of its writes.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, select in outputs.items():
                select(batch).write.mode("overwrite").parquet(batch_folder(path, batch_id))
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written by :func:`write_batches`, without the batch column."""
    return spark.read.option("basePath", path).parquet(path).drop(BATCH_COLUMN)


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Whether a batch finished writing to ``folder``."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(folder + "/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
