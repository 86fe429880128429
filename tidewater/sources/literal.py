"""Literal sources: rows given in code, in order.

``from_elements(spark, rows, schema)`` and ``from_collection`` return a DataFrame with a
``seq`` column holding each row's position, which stands for arrival order downstream.
These are for small, fixed inputs such as examples and tests; data that grows belongs in
a table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The readings the collection examples emit, in order: id, epoch seconds, degrees.
EXAMPLE_READINGS = [
    ("sensor_1", 1547718199, 35.8),
    ("sensor_6", 1547718201, 15.4),
    ("sensor_7", 1547718202, 6.7),
    ("sensor_10", 1547718205, 38.1),
]

# Labels under which the collection example prints its two sources.
ELEMENTS_LABEL = "元素数据"
COLLECTION_LABEL = "集合中的数据"


def from_collection(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType) -> DataFrame:
    """A DataFrame of ``rows`` with ``seq`` (their position) prepended."""
    seq_schema = T.StructType([T.StructField("seq", T.LongType(), False), *schema.fields])
    data = [(i, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(data, seq_schema)


def from_elements(spark: SparkSession, schema: T.StructType, *rows: Sequence) -> DataFrame:
    """Varargs form of :func:`from_collection`."""
    return from_collection(spark, rows, schema)
