"""Ordering of temperatures as Java's ``Double.compareTo`` orders them.

NaN sorts above every number and ``0.0`` above ``-0.0``. Spark already puts NaN above
every number, but treats ``-0.0`` and ``0.0`` as equal, so the key carries a second field
that is false only for ``-0.0``. Comparing ``struct(value, not_negative_zero)`` with
``max``/``greatest`` then gives Java's order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def not_negative_zero(value: Column | str) -> Column:
    """False only for ``-0.0``. The text test runs only on zeros."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v == F.lit(0.0), ~v.cast("string").startswith("-")).otherwise(F.lit(True))


def java_double_key(value: Column | str) -> Column:
    """A struct ordering doubles like ``Double.compareTo``; fields ``v`` and ``pz``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.struct(v.alias("v"), not_negative_zero(v).alias("pz"))


def is_high(value: Column | str, threshold: float = 30.0) -> Column:
    """``value > threshold`` as Java evaluates it: NaN is never above; null counts as not."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce((v > F.lit(threshold)) & ~F.isnan(v), F.lit(False))
