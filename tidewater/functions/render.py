"""Text forms of readings and tuples, as the sensor jobs print them.

A reading prints as ``SensorReading{id='x', timestamp=1, temperature=2.0}``, a pair or
triple as ``(a,b)`` / ``(a,b,c)``, and a labelled record as ``label> line``.

Doubles print in Java's ``Double.toString`` form: the shortest decimal that reads back to
the same double (with one digit, the closest two-digit one), ``.0`` on whole numbers, plain notation for magnitudes in [1e-3, 1e7) and
computerised scientific notation (``1.0E7``, ``1.5E-4``) outside it, and ``NaN``,
``Infinity``, ``-Infinity``, ``-0.0``. Spark's own ``cast(double as string)`` uses the JVM's
``Double.toString``, which on Java 17 is not always shortest (``1e23`` prints as
``9.999999999999999E22``). Its text is kept when it has at most 15 significant digits (then
it is provably the shortest); longer ones take their digits from Python's shortest
round-trip ``repr`` in an Arrow-batched function. Special values and nulls are decided on
the JVM side.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.order import not_negative_zero


def java_double_text_of(value: float) -> str:
    """Java ``Double.toString`` of a finite or special double, using shortest digits."""
    if math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "Infinity" if value > 0 else "-Infinity"
    if value == 0.0:
        return "-0.0" if math.copysign(1.0, value) < 0 else "0.0"
    sign, digits, exponent = Decimal(repr(value)).as_tuple()
    text = "".join(map(str, digits)).rstrip("0")
    exponent += len(digits) - len(text)
    if len(text) == 1:
        # With one shortest digit, Java picks the two-digit decimal closest to the value
        # among those that read back to it (4.9E-324 rather than 5.0E-324).
        two = f"{abs(value):.1e}"
        if float(two) == abs(value):
            _, digits2, exponent2 = Decimal(two).as_tuple()
            text = "".join(map(str, digits2)).rstrip("0")
            exponent = exponent2 + len(digits2) - len(text)
    # value = 0.<text> * 10 ** (point) with point = position of the decimal point
    sci = len(text) + exponent - 1
    prefix = "-" if sign else ""
    magnitude = abs(value)
    if 1e-3 <= magnitude < 1e7:
        if sci >= 0:
            whole = text[: sci + 1].ljust(sci + 1, "0")
            frac = text[sci + 1 :] or "0"
            return f"{prefix}{whole}.{frac}"
        return f"{prefix}0.{'0' * (-sci - 1)}{text}"
    return f"{prefix}{text[0]}.{text[1:] or '0'}E{sci}"


@F.pandas_udf(T.StringType())
def _finite_double_text(values: pd.Series) -> pd.Series:
    # Only finite non-zero values (or null) reach here: unique() and dict keys treat -0.0 as 0.0.
    uniques = pd.unique(values.dropna().to_numpy())
    texts = {v: java_double_text_of(float(v)) for v in uniques if not math.isnan(v)}
    return pd.Series([texts.get(v) for v in values.to_numpy()], index=values.index, dtype=object)


# Smallest positive normal double; below it precision drops and the JVM text is not trusted.
MIN_NORMAL = 2.2250738585072014e-308


def _significant_digits(text: Column) -> Column:
    mantissa = F.substring_index(text, "E", 1)
    digits = F.regexp_replace(F.regexp_replace(mantissa, "[-.]", ""), "^0+", "")
    return F.length(F.regexp_replace(digits, "0+$", ""))


def java_double_text(value: Column | str) -> Column:
    """Java ``Double.toString`` text of a double column; null prints as ``null``.

    The JVM's own text is used when it has at most 15 significant digits and the value is a
    normal double: two different decimals of at most 15 digits never read back to the same
    normal double, so that text is already the shortest. Only longer texts (16 or 17
    digits) and subnormals go to the Python shortest-digits function; other rows pass it null.
    """
    v = F.col(value) if isinstance(value, str) else value
    jvm = v.cast("string")
    python_needed = (F.abs(v) < F.lit(MIN_NORMAL)) | (_significant_digits(jvm) > F.lit(15))
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(F.isnan(v), F.lit("NaN"))
        .when(v == F.lit(float("inf")), F.lit("Infinity"))
        .when(v == F.lit(float("-inf")), F.lit("-Infinity"))
        .when(v == F.lit(0.0), F.when(not_negative_zero(v), F.lit("0.0")).otherwise(F.lit("-0.0")))
        .when(python_needed, _finite_double_text(F.when(python_needed, v)))
        .otherwise(jvm)
    )


def _text_or_null(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def sensor_reading_line(
    id_col: Column | str = "id",
    timestamp_col: Column | str = "timestamp",
    temperature_col: Column | str = "temperature",
) -> Column:
    """``SensorReading{id='ID', timestamp=TS, temperature=T}``; nulls print as ``null``."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    ts = F.col(timestamp_col) if isinstance(timestamp_col, str) else timestamp_col
    return F.concat(
        F.lit("SensorReading{id='"),
        _text_or_null(i),
        F.lit("', timestamp="),
        _text_or_null(ts),
        F.lit(", temperature="),
        java_double_text(temperature_col),
        F.lit("}"),
    )


def tuple_line(*fields: Column) -> Column:
    """``(a,b,...)`` with no spaces, as a Java tuple prints; pass rendered text columns."""
    parts: list[Column] = [F.lit("(")]
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(_text_or_null(f))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def labelled_line(label: Column | str, line: Column | str) -> Column:
    """``label> line``, the prefix a labelled print sink adds."""
    lab = F.col(label) if isinstance(label, str) else label
    ln = F.col(line) if isinstance(line, str) else line
    return F.concat(lab, F.lit("> "), ln)
