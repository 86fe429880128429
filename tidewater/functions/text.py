"""String expressions with Java ``String`` semantics, built from Spark built-ins.

The jobs split, trim and measure text the way ``String.split``, ``String.trim`` and
``String.length`` do, which differ from Spark's defaults:

* ``split`` keeps trailing empty strings; Java drops them, and a string made only of
  separators gives no strings at all. An empty string still gives one empty string.
* ``trim`` removes only spaces; Java removes every character up to U+0020 (tabs, CR, NUL ...).
* ``length`` counts code points; Java counts UTF-16 units, so an emoji counts 2.

All of these stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Java's String.trim removes: U+0000 through U+0020.
JAVA_WHITESPACE = "".join(chr(code) for code in range(0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(text: Column | str, separator: str) -> Column:
    """Split at every occurrence of the literal ``separator`` like Java's ``String.split``.

    Trailing empty strings are dropped; leading and inner ones are kept. ``""`` gives
    ``[""]`` and a string of separators only gives ``[]``. Null stays null.
    """
    text = _col(text)
    sep = re.escape(separator)
    # The regular expressions only run on lines that start or end with the separator.
    only_separators = text.startswith(separator) & text.rlike(f"^(?:{sep})+\\z")
    stripped = F.when(
        text.endswith(separator), F.regexp_replace(text, F.lit(f"(?:{sep})+\\z"), F.lit(""))
    ).otherwise(text)
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(F.split(stripped, sep))


def java_trim(text: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020, like Java's ``String.trim``."""
    return F.btrim(_col(text), F.lit(JAVA_WHITESPACE))


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units (Java's ``String.length``) as ``bigint``."""
    return F.shiftright(F.octet_length(F.encode(_col(text), "UTF-16BE")), 1).cast("bigint")


def full_upper(text: Column | str) -> Column:
    """Upper case with full Unicode case mapping (``ß`` becomes ``SS``)."""
    return F.upper(_col(text))
