"""Sinks: tables, text files and labelled text outputs.

Writes go through Spark's file commit protocol, so a failed or retried task leaves no
partial output, and ``overwrite`` replaces an earlier result as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.render import labelled_line
from tidewater.operators.numbering import number_rows


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table, replacing any earlier result by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_text(df: DataFrame, line: Column | str, path: str, mode: str = "overwrite") -> None:
    """Write one text line per row (``line`` is a string expression)."""
    text = F.col(line) if isinstance(line, str) else line
    df.select(text.alias("value")).write.mode(mode).text(path)


def write_labelled_text(df: DataFrame, path: str, label: str = "label", line: str = "line", mode: str = "overwrite") -> None:
    """Write ``label> line`` text, one folder per label, from one pass over ``df``."""
    out = df.select(F.col(label).alias("label"), labelled_line(label, line).alias("value"))
    out.write.mode(mode).partitionBy("label").text(path)


def write_files(df: DataFrame, path: str, files: int, mode: str = "overwrite") -> None:
    """Write ``df`` as exactly ``files`` Parquet files (non-empty when there are enough rows).

    Rows are numbered without gaps and dealt to the files in turn. Needs ``spark.checkpoint.dir``.
    """
    numbered = number_rows(df, "__row").withColumn("__file", (F.col("__row") % files).cast("int"))
    numbered.repartitionById(files, "__file").select(df.columns).write.mode(mode).parquet(path)


def cut_into_files(df: DataFrame, files: int) -> DataFrame:
    """``df`` with ``file_no`` and ``line_no``, both from 1: its rows in order, cut into equally long files.

    The first files hold one row more where the rows don't divide evenly. Needs ``spark.checkpoint.dir``.
    """
    numbered = number_rows(df, "__row")
    rows = numbered.count()
    short, longer = divmod(rows, files)
    cut, row = longer * (short + 1), F.col("__row")
    # Without short files (fewer rows than files) every row lies before the cut.
    place = lambda first, length, start: F.struct(
        (first + F.call_function("div", row - start, F.lit(length)) + 1).cast("int").alias("file_no"),
        ((row - start) % length + 1).alias("line_no"),
    )
    at = F.when(row < cut, place(F.lit(0), short + 1, 0)).otherwise(place(F.lit(longer), max(1, short), cut))
    return numbered.withColumn("__at", at).select(*df.columns, "__at.file_no", "__at.line_no")


def write_cut_text(lines: DataFrame, path: str, files: int, line: str = "line", mode: str = "overwrite") -> None:
    """Write rows of :func:`cut_into_files` as exactly ``files`` text files, in the order of their names."""
    dealt = lines.repartitionById(files, F.col("file_no") - 1).sortWithinPartitions("line_no")
    dealt.select(F.col(line).alias("value")).write.mode(mode).text(path)
