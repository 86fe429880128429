"""Keyed tables of totals that a stream keeps up to date, micro-batch by micro-batch.

A micro-batch writes the totals of its own rows only, to a folder of its own that a replay replaces.
Whoever needs a key's total merges what the batches wrote. To find it without reading all keys, totals
lie in buckets by the hash of their key::

    path/batch_id=N/bucket=B/...

so a batch that touches one key reads one bucket of the earlier batches. Every batch also rewrites a few
buckets as a whole, with all that came before, in turn: each is rewritten once in ``COMPACT_EVERY``
batches. No bucket is therefore spread over more than twice that many folders, and no batch rewrites
all totals.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.streaming.sinks import BATCH_COLUMN, batch_folder, child_folders, is_committed

# A longer interval rewrites old totals less often and leaves readers more folders to merge.
COMPACT_EVERY = 20

# More buckets make a batch of few keys read less, and every batch write more files.
BUCKETS = 8

BUCKET = "bucket"

Merge = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Totals:
    """The totals at ``path``: ``merge`` gives one row per key from several tables of totals.

    ``buckets`` must stay the same for as long as the table is used. A bucket should hold no more than
    a few hundred megabytes: 8 do for tens of millions of keys.
    """

    path: str
    keys: list[str]
    merge: Merge
    buckets: int = BUCKETS

    def _folders(self, batch_id: int) -> list[str]:
        # Rewriting begins with batch COMPACT_EVERY, so before twice that a bucket may need all folders.
        first = batch_id - COMPACT_EVERY if batch_id >= 2 * COMPACT_EVERY else 0
        return [batch_folder(self.path, n) for n in range(first, batch_id)]

    def _parts(self, spark: SparkSession, batch_id: int, buckets: Column, schema: T.StructType | None = None) -> DataFrame:
        """What the batches before ``batch_id`` wrote to some buckets, from each one's last rewriting on."""
        reader = spark.read.option("basePath", self.path)
        if schema is not None:
            reader = reader.schema(T.StructType([*schema, T.StructField(BATCH_COLUMN, T.IntegerType()), T.StructField(BUCKET, T.IntegerType())]))
        last = F.lit(batch_id - 1)
        rewritten = last - F.pmod(last - F.col(BUCKET), F.lit(COMPACT_EVERY))
        fresh = (rewritten < COMPACT_EVERY) | (F.col(BATCH_COLUMN) >= rewritten)
        return reader.parquet(*self._folders(batch_id)).where(buckets & fresh).drop(BATCH_COLUMN, BUCKET)

    def exchange(self, totals: DataFrame, batch_id: int) -> DataFrame | None:
        """Write the totals of one micro-batch; return earlier ones of the same buckets (``None`` for the first)."""
        spark, bucket = totals.sparkSession, F.pmod(F.hash(*self.keys), F.lit(self.buckets))
        schema, written = totals.schema, totals
        if batch_id >= COMPACT_EVERY:
            due = lambda column: column % COMPACT_EVERY == batch_id % COMPACT_EVERY
            earlier = self._parts(spark, batch_id, due(F.col(BUCKET)), schema)
            written = self.merge(earlier.unionByName(totals.where(due(bucket)))).unionByName(totals.where(~due(bucket)))
        folder = batch_folder(self.path, batch_id)
        written.withColumn(BUCKET, bucket).write.mode("overwrite").partitionBy(BUCKET).parquet(folder)
        if batch_id == 0:
            return None
        touched = [int(name.partition("=")[2]) for name in child_folders(spark, folder)]
        return self.merge(self._parts(spark, batch_id, F.col(BUCKET).isin(touched), schema))

    def read(self, spark: SparkSession) -> DataFrame | None:
        """One row per key over all micro-batches written so far; ``None`` if there are none."""
        prefix = f"{BATCH_COLUMN}="
        ids = sorted((int(name[len(prefix):]) for name in child_folders(spark, self.path) if name.startswith(prefix)), reverse=True)
        newest = next((n for n in ids if is_committed(spark, batch_folder(self.path, n))), None)
        if newest is None or not any(child_folders(spark, folder) for folder in self._folders(newest + 1)):
            return None
        return self.merge(self._parts(spark, newest + 1, F.lit(True)))


def keep_totals(stream: DataFrame, totals: Totals, checkpoint: str, summarise: Merge, trigger: dict | None = None) -> StreamingQuery:
    """Keep totals per key up to date: ``summarise`` gives those of a micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        totals.exchange(summarise(batch), batch_id)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
