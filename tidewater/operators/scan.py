"""Per-key running aggregates that emit one row per input row, safe under key skew.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` puts every row of a key
into one task. With a hot key (one sensor or one word holding a large share of all rows),
that task sorts and scans a large share of the input alone. The aggregates used here
(sum, max, min over any orderable value, including structs) are associative, so a key can
be cut into ``seq`` ranges and scanned in parallel:

1. **Key sizes.** One aggregation gives each key's row count and ``seq`` range. Keys with more
   than ``hot_key_rows`` rows are hot; there are at most ``N / hot_key_rows`` of them, so the
   collected list is bounded by construction.
2. **Buckets.** A hot key's ``seq`` range is cut into buckets of equal width: at least
   ``OVERSPLIT * count / hot_key_rows`` of them, and never wider than ``hot_key_rows`` seq
   values. As ``seq`` is unique, no bucket can hold more than ``hot_key_rows`` rows, however
   the key's rows cluster in time; a dense key (a third of all rows) gets about
   ``OVERSPLIT * count / hot_key_rows`` buckets, a sparse one up to ``span / hot_key_rows``.
   Every other key is one bucket. The hot-key table joins by broadcast if it has at most
   ``broadcast_carry_rows`` rows.
3. **Carry.** For hot keys only, each bucket's total is aggregated and accumulated over the
   key's earlier buckets. That table has at most ``sum(buckets)`` rows, known exactly on
   the driver before it is built; it is broadcast when that is at most
   ``broadcast_carry_rows`` and shuffled otherwise.
4. **Scan.** One window over ``(key, bucket)`` ordered by the order columns computes the
   in-bucket running value, which is combined with the bucket's carry.

Without hot keys the plan is the plain window: one shuffle by key and one sort.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rows one task scans for one key before the key is cut into buckets.
DEFAULT_HOT_KEY_ROWS = 4_000_000
# Largest carry table (rows) joined by broadcast: a carry row is about 100 bytes, so about
# 20 MB to ship to every executor. Larger carry tables are joined by a shuffle.
BROADCAST_CARRY_ROWS = 200_000
# Hot keys are cut at least this many times finer than their row count alone requires.
OVERSPLIT = 4
# Rows that a task sorts for all its keys together, about.
TASK_ROWS = 2_000_000

_BUCKET = "__bucket"
_LO = "__lo"
_WIDTH = "__width"

_KINDS = ("sum", "max", "min")


@dataclass(frozen=True)
class RunningAgg:
    """A running aggregate: ``kind`` of ``expr`` over the key's rows so far.

    ``exclusive`` ends the frame at the previous row, so the first row of a key gets null.
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False

    def __post_init__(self):
        if self.kind not in _KINDS:
            raise ValueError(f"kind must be one of {_KINDS}, got {self.kind!r}")


def _agg(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "max": F.max, "min": F.min}[kind](c)


def _combine(kind: str, carry: Column, current: Column) -> Column:
    # Null is the identity on both sides.
    if kind == "sum":
        return F.when(carry.isNull(), current).when(current.isNull(), carry).otherwise(carry + current)
    if kind == "max":
        return F.greatest(carry, current)
    return F.least(carry, current)


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(renamed[f"__r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{c}" for c in cols])


def running(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: list[RunningAgg],
    hot_key_rows: int | None = DEFAULT_HOT_KEY_ROWS,
    broadcast_carry_rows: int = BROADCAST_CARRY_ROWS,
    key_sizes: DataFrame | None = None,
    initial: DataFrame | None = None,
    cut_within: str | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """``df`` with one column per aggregate in ``aggs``, computed per key in ``order``.

    ``order`` must identify a row within its key (for example a unique ``seq``); its first
    column must be integral and is the one hot keys are cut along. ``hot_key_rows=None``
    skips the key-size pass and always scans whole keys.

    ``key_sizes`` is an optional cheaper input for the key-size pass: any DataFrame with the
    key columns and the first order column that holds every row of ``df`` (it may hold more,
    such as unparsed lines, and may lack keys that are surely not hot). Bucket layout only affects
    speed, never results.

    ``cut_within`` names an integral first order column whose values keep buckets of their own, such
    as a topic's partition: hot keys are then cut along the second order column, the offset.

    ``tasks`` is the number of partitions that rows are sorted in (see :func:`tasks_for`); by default
    Spark chooses it from the compressed size, which says little about repetitive rows.

    ``initial`` optionally holds each key's aggregate over rows that came before ``df`` (the
    key columns plus one column per aggregate name, as :func:`totals` returns); it is
    combined into every row of its key. Streams use it to continue from earlier batches.
    """
    cols = df.columns
    # Evaluate the aggregate inputs once, as columns, so every stage sees plain attributes.
    inputs = {a.name: f"__in_{a.name}" for a in aggs}
    base = df.select(*cols, *[a.expr.alias(inputs[a.name]) for a in aggs])
    cut_col = order[0] if cut_within is None else order[1]
    if cut_within is not None and (key_sizes is not None or cut_within != order[0]):
        raise ValueError("cut_within must be the first order column and cannot be combined with key_sizes")

    sizes_from = base if key_sizes is None else key_sizes
    hot = _hot_keys(sizes_from, keys, cut_col, hot_key_rows, cut_within) if hot_key_rows else []
    if not hot:
        scanned = _window_scan(base, keys, order, aggs, inputs, tasks).select(*cols, *[a.name for a in aggs])
        return _with_initial(scanned, initial, keys, aggs, cols)

    spark = df.sparkSession
    key_fields = [f for f in base.schema.fields if f.name in keys]
    hot_df = spark.createDataFrame(
        [(*[h[k] for k in keys], h["lo"], h["width"]) for h in hot],
        schema=", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields)
        + f", {_LO} bigint, {_WIDTH} bigint",
    )
    if len(hot) <= broadcast_carry_rows:
        hot_df = F.broadcast(hot_df)
    bucket = F.expr(f"(`{cut_col}` - {_LO}) div {_WIDTH}")
    outer = F.lit(0) if cut_within is None else F.col(cut_within)
    bucketed = _null_safe_join(base, hot_df, keys, "left").withColumn(
        _BUCKET,
        F.struct(
            F.when(F.col(_WIDTH).isNull(), 0).otherwise(outer).cast("bigint").alias("outer"),
            F.when(F.col(_WIDTH).isNull(), 0).otherwise(bucket).cast("bigint").alias("inner"),
        ),
    )

    # Carry: per hot (key, bucket) total, accumulated over the key's earlier buckets. Only hot
    # rows are aggregated, partially before the shuffle, so this pass moves one row per
    # (key, bucket) and task; it re-reads the input rather than holding the scan's output.
    totals = (
        bucketed.where(F.col(_WIDTH).isNotNull())
        .groupBy(*keys, _BUCKET)
        .agg(*[_agg(a.kind, F.col(inputs[a.name])).alias(inputs[a.name]) for a in aggs])
    )
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        _BUCKET,
        *[_agg(a.kind, F.col(inputs[a.name])).over(earlier).alias(f"__carry_{a.name}") for a in aggs],
    )
    carry_rows = sum(h["buckets"] for h in hot)
    if carry_rows <= broadcast_carry_rows:
        carry = F.broadcast(carry)

    scanned = _window_scan(bucketed.drop(_LO, _WIDTH), [*keys, _BUCKET], order, aggs, inputs, tasks)
    joined = _null_safe_join(scanned, carry, [*keys, _BUCKET], "left")
    combined = joined.select(
        *cols,
        *[_combine(a.kind, F.col(f"__carry_{a.name}"), F.col(a.name)).alias(a.name) for a in aggs],
    )
    return _with_initial(combined, initial, keys, aggs, cols)


def _with_initial(scanned: DataFrame, initial: DataFrame | None, keys: list[str], aggs: list[RunningAgg], cols: list[str]) -> DataFrame:
    if initial is None:
        return scanned
    prior = initial.select(*keys, *[F.col(a.name).alias(f"__init_{a.name}") for a in aggs])
    joined = _null_safe_join(scanned, prior, keys, "left")
    return joined.select(
        *cols,
        *[_combine(a.kind, F.col(f"__init_{a.name}"), F.col(a.name)).alias(a.name) for a in aggs],
    )


def tasks_for(spark: SparkSession, rows: int) -> int | None:
    """Partitions that hold about ``TASK_ROWS`` rows each; None if the rows fit into one."""
    if rows <= TASK_ROWS:
        return None
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // TASK_ROWS))


def totals(df: DataFrame, keys: list[str], aggs: list[RunningAgg]) -> DataFrame:
    """Each key's aggregate over all rows of ``df``: the keys, then one column per aggregate.

    This is the value the running aggregate reaches at a key's last row.
    """
    return df.groupBy(*keys).agg(*[_agg(a.kind, a.expr).alias(a.name) for a in aggs])


def merge_totals(parts: DataFrame, keys: list[str], aggs: list[RunningAgg]) -> DataFrame:
    """One row per key from several results of :func:`totals`."""
    return parts.groupBy(*keys).agg(*[_agg(a.kind, F.col(a.name)).alias(a.name) for a in aggs])


def _window_scan(df: DataFrame, partition: list[str], order: list[str], aggs: list[RunningAgg], inputs: dict[str, str], tasks: int | None) -> DataFrame:
    if tasks:
        df = df.repartition(tasks, *partition)
    w = Window.partitionBy(*partition).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    return df.select(
        *df.columns,
        *[
            _agg(a.kind, F.col(inputs[a.name])).over(before if a.exclusive else upto).alias(a.name)
            for a in aggs
        ],
    )


def _hot_keys(df: DataFrame, keys: list[str], bucket_col: str, hot_key_rows: int, within: str | None = None) -> list[dict]:
    """Keys with more than ``hot_key_rows`` rows, with their bucket layout.

    At most ``rows / hot_key_rows`` keys qualify, so the collected list is bounded.
    """
    outer = F.lit(1) if within is None else F.max(within) - F.min(within) + 1
    stats = (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.min(bucket_col).alias("lo"), F.max(bucket_col).alias("hi"), outer.alias("outer"))
        .where(F.col("n") > F.lit(hot_key_rows))
        .collect()
    )
    hot = []
    for row in stats:
        span = int(row["hi"]) - int(row["lo"]) + 1
        buckets = max(1, math.ceil(OVERSPLIT * row["n"] / hot_key_rows))
        # A bucket never spans more than hot_key_rows cut values: with unique cut values it
        # then holds at most hot_key_rows rows, however bursty the key.
        width = max(1, min(hot_key_rows, math.ceil(span / buckets)))
        hot.append(
            {
                **{k: row[k] for k in keys},
                "lo": int(row["lo"]),
                "width": width,
                "buckets": math.ceil(span / width) * row["outer"],
            }
        )
    return hot
