"""The next row of each key in an order, without gathering a key's rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, keys: list[str], order: str, width: int, carry: tuple[str, ...] = (), name: str = "next") -> DataFrame:
    """``df`` with ``name``: a struct of ``order`` and the ``carry`` columns of the key's next row, null for its last.

    ``order`` is integral and unique within a key. Rows are cut into buckets of ``width`` values of it.
    A row finds the next one in its own bucket; the last row of a bucket takes the first of the next
    bucket that has any, from a table with one row per key and bucket.
    """
    row = F.struct(order, *carry)
    bucketed = df.withColumn("__bucket", F.floor(F.col(order) / width))
    firsts = bucketed.groupBy(*keys, "__bucket").agg(F.min(row).alias("__first"))
    later = Window.partitionBy(*keys).orderBy("__bucket")
    following = firsts.select(*keys, "__bucket", F.lead("__first").over(later).alias("__following"))
    within = Window.partitionBy(*keys, "__bucket").orderBy(order)
    found = bucketed.join(following, [*keys, "__bucket"])
    return found.select(*df.columns, F.coalesce(F.lead(row).over(within), F.col("__following")).alias(name))
