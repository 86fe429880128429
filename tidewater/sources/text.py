"""Text files as line tables, in batch and as a stream.

A line's arrival position matters to the running aggregates, and Spark's text reader has
no line number. Files are therefore read in splits with the split's start offset, and
:func:`number_lines` stores and numbers them: the splits' running line counts place each line,
and no file has to fit in one task. :func:`read_numbered_lines` does this in batch, and ``land_text_files`` (in
:mod:`tidewater.streaming.jobs`) does it per micro-batch of :func:`read_text_split_stream`.

:func:`read_text_lines` gives a sortable position instead, without numbering:
``(file path, split start, monotonically increasing id)``.

Lines split only at ``\\n``, so a trailing CR stays in the line as the source wrote it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.numbering import FILE, PLACE, earlier_rows, store_with_places


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of text files: ``source_file``, ``order`` (sortable struct), ``value``."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.col("_metadata.file_name").alias("source_file"),
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row"),
        ).alias("order"),
        F.col("value"),
    )


def _split() -> Column:
    # Files of the same name may lie in several folders, so a split is known by its file's path.
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")).alias("block")


def read_text_split_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of arriving text files, one row per line, with the file split it came from.

    Columns: ``source_file``, ``block`` (file path and byte offset of the split), ``value``.
    Large files are read in parallel splits; lines keep their file order within a split.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(
        F.col("_metadata.file_name").alias("source_file"),
        _split(),
        "value",
    )


def read_text_split_lines(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of text files: ``source_file``, ``block`` (file path and start of the split), ``value``."""
    raw = spark.read.option("lineSep", "\n").text(path)
    return raw.select(
        F.col("_metadata.file_name").alias("source_file"),
        _split(),
        "value",
    )


def number_lines(lines: DataFrame, start: int = 0) -> DataFrame:
    """Give split-read lines their arrival position ``seq`` (file path order, then line order).

    ``lines`` has ``source_file``, ``block`` and ``value`` as read from text files (batch, or one
    micro-batch of a stream). They are stored once, in the order in which they were read. One count
    for each split then turns a line's place within its split into its position, so no file has to
    fit in one task. Output: ``seq``, ``source_file``, ``value``.

    Raises ``ValueError`` if the lines of a split no longer lie together, as after a shuffle: their
    order is lost then.
    """
    placed = store_with_places(lines.select("source_file", "block", "value"), "numbered-lines")
    splits = placed.groupBy("block").agg(
        F.count("*").alias("__lines"), F.min(PLACE).alias("__first"), F.max(PLACE).alias("__last"),
        F.min(FILE).alias("__from"), F.max(FILE).alias("__to"),
    )
    torn = splits.where("__from != __to or __last - __first + 1 != __lines").first()
    if torn is not None:
        raise ValueError(f"lines must come straight from their files, in order: {torn['block']}")
    starts = splits.select("block", "__first", (F.lit(start) + earlier_rows(splits, "block", "__lines")).alias("__start"))
    numbered = placed.join(starts, "block")
    seq = (F.col("__start") + F.col(PLACE) - F.col("__first")).cast("bigint")
    return numbered.select(seq.alias("seq"), "source_file", "value")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a lines table: ``seq``, ``source_file``, ``value``, each line once.

    The batch form of landing arriving files: the result has the columns the sensor and
    word jobs read, so they run directly on raw files.
    """
    return number_lines(read_text_split_lines(spark, path))
