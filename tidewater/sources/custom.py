"""Plug-in sources: a caller-written record producer read as a partitioned connector.

A producer is a Python :class:`pyspark.sql.datasource.DataSource`. Spark plans its
partitions on the driver and calls ``read`` for each partition on executors, so a producer
never funnels data through the driver. Streaming producers add offsets, which Spark records
in the query checkpoint so a restart resumes where it stopped.

:class:`StepReplaySource` is the producer behind the simulated-sensor jobs: it replays a
recorded random walk (``seq``, ``id``, ``timestamp``, ``start``, ``step``) stored as Parquet,
one partition per row group, yielding Arrow record batches. As a stream it delivers every file
once, whatever its name and age, and opens only files that are new (:mod:`tidewater.sources.file_log`).
Turning steps into levels is Spark's work (``operators.rolling.running_level``). The path is a
plain path or a URI that pyarrow can open on the driver and on executors, such as a shared
mount, HDFS or S3.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from tidewater.sources.file_log import FileLog
from tidewater.sources.tables import STEP_SCHEMA

STEP_REPLAY_FORMAT = "step_replay"


@dataclass
class RowGroupPartition(InputPartition):
    """One row group of a Parquet file below ``root``."""

    root: str
    path: str
    row_group: int


def _open(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root)


def _files(root: str) -> list[tuple[int, str]]:
    """(modification time, path) of every data file, oldest first."""
    store, folder = _open(root)
    if store.get_file_info(folder).type == fs.FileType.File:
        found = [store.get_file_info(folder)]
    else:
        found = store.get_file_info(fs.FileSelector(folder, recursive=True, allow_not_found=True))
    hidden = lambda path: any(part[:1] in ("_", ".") for part in path[len(folder):].split("/"))
    return sorted((f.mtime_ns, f.path) for f in found if f.type == fs.FileType.File and not hidden(f.path))


def _row_groups(root: str, paths: list[str]) -> list[RowGroupPartition]:
    store, _ = _open(root)
    return [
        RowGroupPartition(root, path, group)
        for path in paths
        for group in range(pq.read_metadata(path, filesystem=store).num_row_groups)
    ]


def _read_row_group(part: RowGroupPartition, columns: list[str]) -> Iterator[pa.RecordBatch]:
    store, _ = _open(part.root)
    with pq.ParquetFile(part.path, filesystem=store) as file:
        yield from file.iter_batches(row_groups=[part.row_group], columns=columns)


class _StepReader(DataSourceReader):
    def __init__(self, path: str, columns: list[str]):
        self.path = path
        self.columns = columns

    def partitions(self):
        return _row_groups(self.path, [path for _, path in _files(self.path)])

    def read(self, partition):
        yield from _read_row_group(partition, self.columns)


class _StepStreamReader(DataSourceStreamReader):
    """An offset is the number of an entry in the log of delivered files.

    So a file is read once whenever it appears, however old it is, and offsets don't grow with the
    number of files. Offsets of earlier versions named all files there were; these count as delivered.
    """

    def __init__(self, path: str, columns: list[str], log: str):
        self.path = path
        self.columns = columns
        self.log = FileLog(log)

    def initialOffset(self):
        return {"entry": 0}

    def latestOffset(self):
        return {"entry": self.log.add({path: time for time, path in _files(self.path)})}

    def partitions(self, start, end):
        delivered = {path for _, path in start.get("files", [])}
        entries = [self.log.entry(number) for number in range(start.get("entry", 0) + 1, end["entry"] + 1)]
        return _row_groups(self.path, sorted(path for entry in entries for path in entry if path not in delivered))

    def read(self, partition):
        yield from _read_row_group(partition, self.columns)

    def commit(self, end):
        # The files stay where they are; nothing to release once a batch is committed.
        return None

    def stop(self):
        # Each read opens and closes its own file, so no connection outlives a batch.
        return None


class StepReplaySource(DataSource):
    """Replays recorded simulator steps from the Parquet files at option ``path``."""

    @classmethod
    def name(cls):
        return STEP_REPLAY_FORMAT

    def schema(self):
        return STEP_SCHEMA

    def _columns(self) -> list[str]:
        return [f.name for f in STEP_SCHEMA.fields]

    def reader(self, schema):
        return _StepReader(self.options["path"], self._columns())

    def streamReader(self, schema):
        if "log" not in self.options:
            raise ValueError("a stream needs the option log: a shared folder of its own for the list of delivered files")
        return _StepStreamReader(self.options["path"], self._columns(), self.options["log"])


def register_source(spark: SparkSession, source_cls: type[DataSource]) -> str:
    """Register a caller-written data source class; returns the format name to read with."""
    spark.dataSource.register(source_cls)
    return source_cls.name()


def read_step_replay(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of recorded steps through the plug-in source."""
    register_source(spark, StepReplaySource)
    return spark.read.format(STEP_REPLAY_FORMAT).option("path", path).load()


def read_step_replay_stream(spark: SparkSession, path: str, log: str) -> DataFrame:
    """Streaming read of recorded steps through the plug-in source.

    ``log`` is a folder for the list of delivered files. Every query has its own, beside its checkpoint,
    and keeps it when it starts again.
    """
    register_source(spark, StepReplaySource)
    return spark.readStream.format(STEP_REPLAY_FORMAT).option("path", path).option("log", log).load()
