"""The sensor and word jobs over raw text files instead of line tables.

Each function takes a path of text files (a file, a folder or a glob). The files are read
in parallel splits and numbered into a lines table (``seq``, ``source_file``, ``value``) by
:func:`tidewater.sources.text.read_numbered_lines`: files in name order, lines in file
order. The jobs then run unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import fields as field_ops
from tidewater.operators import readings as parse
from tidewater.operators import rolling
from tidewater.operators import words as word_ops
from tidewater.plans.sensor import split_merge_lines
from tidewater.sources.text import read_numbered_lines


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Occurrences of every word in the files: ``word``, ``cnt``."""
    return word_ops.word_counts(word_ops.tokenize(read_numbered_lines(spark, path), keep=()))


def running_word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """Each word occurrence with how often the word has occurred so far."""
    return word_ops.running_word_count(word_ops.tokenize(read_numbered_lines(spark, path)))


def sensor_readings_files(spark: SparkSession, path: str) -> DataFrame:
    """Valid readings of sensor text files: ``seq``, ``id``, ``timestamp``, ``temperature``."""
    return parse.parse_readings(read_numbered_lines(spark, path))


def invalid_lines_files(spark: SparkSession, path: str) -> DataFrame:
    """Invalid lines of sensor text files with the first rule they break."""
    return parse.invalid_lines(read_numbered_lines(spark, path))


def field_lengths_files(spark: SparkSession, path: str) -> DataFrame:
    """Upper-cased comma fields with doubled length 10 to 16."""
    return field_ops.field_lengths(read_numbered_lines(spark, path))


def rolling_max_by_files(spark: SparkSession, path: str) -> DataFrame:
    """Per sensor, after each reading, the sensor's hottest reading so far."""
    return rolling.rolling_max_by(sensor_readings_files(spark, path))


def rolling_reduce_files(spark: SparkSession, path: str) -> DataFrame:
    """Per sensor, after each reading, its own timestamp and the highest temperature so far."""
    return rolling.rolling_max(sensor_readings_files(spark, path))


def split_merge_files(spark: SparkSession, path: str) -> DataFrame:
    """The high, low, all and combine lines of every valid reading."""
    return split_merge_lines(sensor_readings_files(spark, path))
