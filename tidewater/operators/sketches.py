"""Approximate word statistics in bounded memory.

* :func:`approx_distinct` estimates the number of distinct values with HyperLogLog sketches. Each
  task keeps one of fixed size. They merge in two steps, first in groups of tasks, so that no task
  merges the sketches of a whole large input.
* :func:`heavy_hitters` finds values with at least a ``threshold`` share of all rows with a
  Misra-Gries summary (Misra and Gries 1982; mergeable summaries, Agarwal et al. 2012). Every
  task keeps at most ``k = ceil(1/error)`` counters while it streams its Arrow batches
  (counted and merged with Arrow's C++ kernels, so words never become Python objects), and
  emits them. The summaries merge by adding counters in one small aggregation. Each
  estimate is at most the true count and at most ``error * N`` below it, so reporting
  estimates of at least ``(threshold - error) * N`` returns every value with share
  ``threshold`` and none below ``threshold - error``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_context_checkpoint

# Sketches have 2 ** 14 registers (16 KB) and a standard error of 0.8 %, so 5 % are 6 of them.
REGISTERS_LOG2 = 14
# So many tasks at most merge the sketches of all tasks, before a last one merges theirs.
MERGERS = 1000


def approx_distinct(df: DataFrame, column: str, name: str = "distinct_words") -> DataFrame:
    """One row: ``name`` = estimate of the number of distinct values of ``column`` (double); nulls don't count."""
    merger = F.pmod(F.spark_partition_id(), F.lit(MERGERS)).alias("merger")
    sketches = df.select(column, merger).groupBy("merger").agg(F.hll_sketch_agg(column, F.lit(REGISTERS_LOG2)).alias("sketch"))
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sketches.agg(F.coalesce(merged, F.lit(0)).cast("double").alias(name))


def _misra_gries(capacity: int):
    # Per task: keep at most ``capacity`` counters. Each Arrow batch is counted and merged
    # with Arrow's C++ kernels; when more than ``capacity`` counters remain, the
    # (capacity + 1)-th largest count is subtracted from all and non-positive ones dropped.
    import pyarrow as pa
    import pyarrow.compute as pc

    def merge(a, b):
        if a is None:
            return b
        both = pa.concat_tables([a, b]).group_by("value").aggregate([("cnt", "sum")])
        return pa.table({"value": both["value"], "cnt": both["cnt_sum"]})

    def summarise(batches: Iterator) -> Iterator:
        counters = None
        seen = 0
        for batch in batches:
            values = batch.column(0)
            seen += len(values) - values.null_count
            counted = pc.value_counts(values.drop_null())
            counters = merge(
                counters,
                pa.table({"value": counted.field("values"), "cnt": pc.cast(counted.field("counts"), pa.int64())}),
            )
            if counters.num_rows > capacity:
                top = pc.select_k_unstable(counters, k=capacity + 1, sort_keys=[("cnt", "descending")])
                cut = pc.min(pc.take(counters["cnt"], top)).as_py()
                counters = counters.filter(pc.greater(counters["cnt"], cut))
                counters = pa.table({"value": counters["value"], "cnt": pc.subtract(counters["cnt"], cut)})
        if counters is None:
            counters = pa.table({"value": pa.array([], type=pa.string()), "cnt": pa.array([], type=pa.int64())})
        value_type = counters.schema.field("value").type
        batch_type = pa.schema([("value", value_type), ("cnt", pa.int64()), ("seen", pa.int64())])
        n = counters.num_rows
        yield pa.RecordBatch.from_arrays(
            [
                pa.concat_arrays([counters["value"].combine_chunks(), pa.array([None], type=value_type)]),
                pa.concat_arrays([counters["cnt"].combine_chunks(), pa.array([0], type=pa.int64())]),
                pa.array([0] * n + [seen], type=pa.int64()),
            ],
            schema=batch_type,
        )

    return summarise


def heavy_hitters(
    df: DataFrame,
    column: str,
    threshold: float = 0.001,
    error: float = 0.0001,
) -> DataFrame:
    """Values of ``column`` with at least ``threshold`` of all rows: ``column``, ``est_cnt``.

    Needs ``spark.checkpoint.dir``: the merged summaries (at most ``ceil(1/error)`` rows per
    task) are checkpointed once so the total and the estimates come from one pass.
    """
    if not 0 < error < threshold:
        raise ValueError("need 0 < error < threshold")
    ensure_context_checkpoint(df.sparkSession)
    capacity = math.ceil(1.0 / error - 1e-9)
    value_type = df.schema[column].dataType.simpleString()
    summaries = df.select(column).mapInArrow(
        _misra_gries(capacity), f"value {value_type}, cnt bigint, seen bigint"
    )
    merged = (
        summaries.groupBy("value")
        .agg(F.sum("cnt").alias("cnt"), F.sum("seen").alias("seen"))
        .checkpoint(eager=True)
    )
    total = merged.agg(F.sum("seen")).first()[0] or 0
    cutoff = (threshold - error) * total
    return merged.where(F.col("value").isNotNull() & (F.col("cnt") >= F.lit(cutoff))).select(
        F.col("value").alias(column), F.col("cnt").cast("double").alias("est_cnt")
    )
