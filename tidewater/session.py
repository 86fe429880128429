"""Session settings and the shared work folder.

Jobs that cut lineage or keep streaming state need a folder every executor can reach. That
folder is the one the cluster names in ``spark.checkpoint.dir``; nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for. Adaptive execution re-plans shuffles at run time: it
# coalesces small shuffle partitions towards the advisory size, splits skewed join
# partitions and turns joins into broadcasts when a side turns out small. The initial
# partition count bounds the finest split of a large shuffle; 128 MiB file splits keep scan
# tasks short.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}

# Streams with many keys keep their state in RocksDB (off-heap, spills to local disk and is
# checkpointed incrementally). Set before a query first starts; a checkpoint keeps it.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession, streaming: bool = False, shuffle_partitions: int | None = None) -> SparkSession:
    """Apply the runtime settings the jobs are tuned for and return the session.

    ``shuffle_partitions`` sets the initial shuffle width (adaptive execution coalesces it);
    size it so one partition of the largest shuffle fits a task's memory, for example
    input bytes / 128 MiB.
    """
    settings = dict(RECOMMENDED_CONF)
    if streaming:
        settings.update(STREAMING_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        settings["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (session or context setting). Raises when it is unset,
    because state and staged data must live where every executor and a restarted driver can
    read them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_context_checkpoint(spark: SparkSession) -> str:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint folder if the context has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = f"{checkpoint_root(spark)}/rdd"
    sc.setCheckpointDir(folder)
    return folder


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path under the shared checkpoint folder, unique to this call."""
    return "/".join([checkpoint_root(spark), "tidewater", *parts, uuid.uuid4().hex])
