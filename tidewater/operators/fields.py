"""Comma fields of lines: explode, measure, map and filter.

Fields split at every comma with trailing empty fields dropped (an empty line has one empty
field, a line of commas none), are trimmed of characters up to U+0020 and measured in UTF-16
units, as Java measures them. The map upper-cases with full case mapping and doubles the
length measured before upper-casing; the filter keeps doubled lengths in a closed range.
Every step is a projection, so batch and streaming share the code and nothing shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import full_upper, java_split, java_trim, utf16_length

FIELD_SEPARATOR = ","
# Kept doubled lengths, inclusive.
MIN_LENGTH = 10
MAX_LENGTH = 16


def explode_fields(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per field: ``keep`` columns, ``pos``, ``token`` (trimmed), ``len`` (UTF-16 units)."""
    exploded = lines.select(
        *keep, F.posexplode(java_split(F.col(value), FIELD_SEPARATOR)).alias("pos", "field")
    )
    token = java_trim(F.col("field"))
    return exploded.select(*keep, "pos", token.alias("token"), utf16_length(token).alias("len"))


def upper_double(fields: DataFrame) -> DataFrame:
    """``token`` upper-cased, ``len`` doubled (length measured before upper-casing)."""
    return fields.withColumn("token", full_upper("token")).withColumn("len", F.col("len") * 2)


def length_between(fields: DataFrame, low: int = MIN_LENGTH, high: int = MAX_LENGTH) -> DataFrame:
    """Fields with ``low <= len <= high``."""
    return fields.where(F.col("len").between(low, high))


def field_lengths(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Explode, upper-case with doubled length, keep doubled lengths 10 to 16."""
    return length_between(upper_double(explode_fields(lines, value, keep)))


def token_length_line(token: str = "token", length: str = "len"):
    """``(TOKEN,len)``, the text the field-length sink prints."""
    return F.concat(F.lit("("), F.col(token), F.lit(","), F.col(length).cast("string"), F.lit(")"))
