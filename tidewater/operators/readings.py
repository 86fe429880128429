"""Sensor lines to typed readings.

A line is ``id, timestamp, temperature``. It is split at every comma (trailing empty fields
dropped) and each field is trimmed of characters up to U+0020. A line is valid when

1. it has at least three fields (else ``too_few_fields``),
2. field 2 is an optional sign and decimal digits that fit a signed 64-bit integer
   (else ``bad_timestamp``), and
3. field 3 is a decimal number (optional sign, digits with an optional point, optional
   ``e``/``E`` exponent) or ``NaN``/``Infinity`` with an optional sign
   (else ``bad_temperature``).

Extra fields are ignored. The id is field 1 exactly as trimmed, case and quotes kept; the
timestamp keeps whatever unit it was written in; the temperature is the nearest double.

Validation is a set of column expressions (regular expressions plus ``try_cast``), so it
runs inside whole-stage code generation and does not depend on the ANSI setting; a pruned
column never skips validation because the reason feeds a filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import java_split, java_trim

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIMESTAMP = "bad_timestamp"
BAD_TEMPERATURE = "bad_temperature"
NULL_PAYLOAD = "null_payload"
REASONS = (TOO_FEW_FIELDS, BAD_TIMESTAMP, BAD_TEMPERATURE)

INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
DECIMAL_PATTERN = "^[+-]?(?:NaN|Infinity|(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\\z"

READING_COLUMNS = ("id", "timestamp", "temperature")


def classify_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq", "source_file", "value")) -> DataFrame:
    """Every line with ``reason`` (null when valid) and the parsed ``id``, ``timestamp``,
    ``temperature`` (null when invalid). ``keep`` columns are carried along.

    The split, the trims and the numeric checks are separate projections, each computed
    once per line; Catalyst keeps them apart because their results are used several times.
    """
    carried = [F.col(c) for c in keep]
    names = list(keep)
    split = lines.select(*carried, F.col(value).isNull().alias("__null"), java_split(F.col(value), ",").alias("__f"))
    trimmed = split.select(
        *names,
        "__null",
        F.size("__f").alias("__n"),
        java_trim(F.get(F.col("__f"), 0)).alias("__id"),
        java_trim(F.get(F.col("__f"), 1)).alias("__ts"),
        java_trim(F.get(F.col("__f"), 2)).alias("__t"),
    )
    typed = trimmed.select(
        *names,
        "__null",
        "__n",
        "__id",
        F.when(F.col("__ts").rlike(INTEGER_PATTERN), F.col("__ts").try_cast("bigint")).alias("__tsv"),
        F.when(F.col("__t").rlike(DECIMAL_PATTERN), F.col("__t").try_cast("double")).alias("__tv"),
    )
    reasoned = typed.select(
        *names,
        "__id",
        "__tsv",
        "__tv",
        F.when(F.col("__null"), F.lit(NULL_PAYLOAD))
        .when(F.col("__n") < 3, F.lit(TOO_FEW_FIELDS))
        .when(F.col("__tsv").isNull(), F.lit(BAD_TIMESTAMP))
        .when(F.col("__tv").isNull(), F.lit(BAD_TEMPERATURE))
        .alias("reason"),
    )
    valid = F.col("reason").isNull()
    return reasoned.select(
        *names,
        "reason",
        F.when(valid, F.col("__id")).alias("id"),
        F.when(valid, F.col("__tsv")).alias("timestamp"),
        F.when(valid, F.col("__tv")).alias("temperature"),
    )


def _rows_where(classified: DataFrame, condition, keep: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    # Emit 0 or 1 rows per line through a generator rather than a filter: a filter would be
    # pushed below the staged projections and inline the whole parse into its condition.
    carried = [c for c in keep if c not in columns]
    row = F.struct(*[F.col(c) for c in columns])
    empty = F.array().cast(f"array<{row_type(classified, columns)}>")
    picked = classified.select(*carried, F.inline(F.when(condition, F.array(row)).otherwise(empty)))
    return picked.select(*keep, *[c for c in columns if c not in keep])


def row_type(df: DataFrame, columns: tuple[str, ...]) -> str:
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return "struct<" + ",".join(f"`{c}`:{fields[c]}" for c in columns) + ">"


def parse_readings(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Valid lines as readings: ``keep`` columns then ``id``, ``timestamp``, ``temperature``.

    Invalid lines give no row.
    """
    classified = classify_lines(lines, value, keep)
    return _rows_where(classified, F.col("reason").isNull(), keep, READING_COLUMNS)


def invalid_lines(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ("seq", "source_file", "value")) -> DataFrame:
    """Invalid lines with the first rule they break: ``keep`` columns and ``reason``."""
    classified = classify_lines(lines, value, keep)
    return _rows_where(classified, F.col("reason").isNotNull(), keep, ("reason",))


def validity_counts(lines: DataFrame, by: str = "source_file", value: str = "value") -> DataFrame:
    """Per ``by`` value: line count, valid lines and invalid lines per reason."""
    classified = classify_lines(lines, value, keep=(by,))
    r = F.col("reason")
    return classified.groupBy(by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(r.isNull()).alias("valid"),
        *[F.count_if(r == F.lit(name)).alias(name) for name in REASONS],
    )


class InvalidLineError(ValueError):
    """A line that is not a valid reading reached a strict parse."""


def parse_readings_strict(lines: DataFrame, value: str = "value", order: str = "seq") -> DataFrame:
    """Readings of every line, or an error naming a bad line if any line is invalid.

    All lines are validated by one distributed job before the DataFrame is returned, so no
    output can be produced from a partly valid input. The returned plan also raises on an
    invalid line, for inputs that change after validation.
    """
    classified = classify_lines(lines, value, keep=(order, value))
    bad = classified.where(F.col("reason").isNotNull()).select(order, value, "reason").limit(1).collect()
    if bad:
        row = bad[0]
        raise InvalidLineError(
            f"invalid sensor line at {order}={row[order]}: {row[value]!r} ({row['reason']})"
        )
    # The guard sits in the generator rather than a filter, so the parse runs once per line
    # and column pruning cannot drop it: a valid line emits its reading, an invalid one fails.
    row = F.struct(*[F.col(c) for c in READING_COLUMNS])
    failure = F.raise_error(
        F.concat(F.lit(f"invalid sensor line at {order}="), F.col(order).cast("string"), F.lit(": "), F.col(value))
    )
    emitted = F.when(F.col("reason").isNull(), F.array(row)).otherwise(
        failure.cast(f"array<{row_type(classified, READING_COLUMNS)}>")
    )
    return classified.select(order, F.inline(emitted))
