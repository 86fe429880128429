"""Rolling aggregates over a stream, one micro-batch at a time, entirely on the JVM.

Each micro-batch is handed to ``foreachBatch``. There it is prepared (parsed, tokenised ...),
scanned with the same skew-safe running aggregate as the batch jobs, and seeded with each
key's totals from before the batch. Two things are written per batch ``N``:

* the output rows, to ``out/batch_id=N`` (overwrite);
* the totals of the batch's own keys, to ``state/batch_id=N`` (overwrite), in buckets by key
  (:mod:`tidewater.streaming.totals`); a later batch reads and merges the buckets of its own keys.

A batch replayed after a failure reads the same older state and rewrites the same
folders, so every output row is written once. Earlier totals are joined to the batch by key,
by broadcast when Spark's size estimate is small and by a shuffle otherwise.

No row crosses into Python, and a key that is hot within a micro-batch is still split across
tasks. Micro-batches must arrive in order (files or offsets in arrival order).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.rolling import Rolling
from tidewater.operators.scan import DEFAULT_HOT_KEY_ROWS, tasks_for
from tidewater.streaming import sinks
from tidewater.streaming.totals import BUCKETS, Totals


def rolling_stream(
    stream: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    spec_for: Callable[[DataFrame], Rolling],
    out_path: str,
    state_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    buckets: int = BUCKETS,
) -> StreamingQuery:
    """Run ``spec_for(prepare(batch))`` over every micro-batch, carrying per-key state.

    ``buckets`` is the number of buckets of the totals (see :class:`tidewater.streaming.totals.Totals`).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch).persist()
        try:
            spec = spec_for(rows)
            # No key of a small micro-batch can be hot, so its key sizes need no look.
            count = rows.count()
            may_be_hot = hot_key_rows is not None and count > hot_key_rows
            earlier = Totals(state_path, spec.keys, spec.merge, buckets).exchange(spec.state(rows), batch_id)
            out = spec.apply(rows, hot_key_rows if may_be_hot else None, initial=earlier, tasks=tasks_for(batch.sparkSession, count))
            out.write.mode("overwrite").parquet(sinks.batch_folder(out_path, batch_id))
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
