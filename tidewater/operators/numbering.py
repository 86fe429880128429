"""Number the rows of a DataFrame without gaps, in any number of tasks.

A number depends on how many rows come before, so it must not come from a second evaluation of the
input: a shuffle may deal its rows differently each time. The input is therefore written once, to
the shared folder. Every stored row has a fixed place, its file and its position there, and one
count per file turns places into numbers. There are as many counts as tasks that wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import work_path

FILE, PLACE = "__file", "__place"


def store_with_places(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back with each row's file (by its task's number) and position."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    file = F.col("_metadata.file_name")
    task = F.struct(F.split(file, "-")[1].cast("int").alias("task"), file.alias("name"))
    return stored.select(*df.columns, task.alias(FILE), F.col("_metadata.row_index").alias(PLACE))


def earlier_rows(counts: DataFrame, order: str | Column, count: str) -> Column:
    """The sum of ``count`` over all rows of a small table that come before a row in ``order``."""
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(count).over(before), F.lit(0))


def number_rows(df: DataFrame, name: str = "row_number") -> DataFrame:
    """``df`` with ``name``: 0, 1, 2 ... over all rows, in the order of the partitions of ``df``.

    So a sorted input is numbered in its sort order, and repeated rows get numbers of their own.
    """
    placed = store_with_places(df, "numbered-rows")
    counts = placed.groupBy(FILE).agg(F.count("*").alias("__rows"))
    starts = counts.select(FILE, earlier_rows(counts, FILE, "__rows").alias("__start"))
    numbered = placed.join(starts, FILE)
    return numbered.select(*df.columns, (F.col("__start") + F.col(PLACE)).alias(name))
