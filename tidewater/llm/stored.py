"""Keep intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidewater.session import work_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the cluster's shared folder and read it from there.

    Later steps don't compute it again, a lost executor takes nothing with it, and Spark knows its
    size when it chooses between joins.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
