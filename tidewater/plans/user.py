"""Jobs that run caller-supplied Python functions over the sensor and text lines.

Each job takes the function as a parameter; the defaults are the functions the sensor
examples use (parse a line, split a line into words, keep hot readings, fold with a running
maximum, tag by temperature, merge warnings and readings). The functions run on executors
in Arrow batches; the column-expression forms of the same jobs in
:mod:`tidewater.plans.sensor` and :mod:`tidewater.plans.words` are the fast path.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from tidewater.functions.order import is_high
from tidewater.operators import routing, udf
from tidewater.plans.sensor import readings
from tidewater.sources.tables import sensor_lines, text_lines

_INTEGER = re.compile(r"[+-]?[0-9]+\Z")
_DECIMAL = re.compile(r"[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\Z")


def _java_split(text: str, sep: str) -> list[str]:
    parts = text.split(sep)
    if text == "":
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _java_trim(text: str) -> str:
    start, end = 0, len(text)
    while start < end and text[start] <= " ":
        start += 1
    while end > start and text[end - 1] <= " ":
        end -= 1
    return text[start:end]


def parse_line(row: dict) -> tuple:
    """A sensor line as ``(seq, id, timestamp, temperature)``; nulls when it is not valid."""
    fields = [_java_trim(f) for f in _java_split(row["value"], ",")]
    if len(fields) < 3 or not _INTEGER.match(fields[1]) or not _DECIMAL.match(fields[2]):
        return (row["seq"], None, None, None)
    ts = int(fields[1])
    if not -(2**63) <= ts < 2**63:
        return (row["seq"], None, None, None)
    return (row["seq"], fields[0], ts, float(fields[2]))


def line_words(row: dict) -> Iterable[tuple]:
    """A text line's words as ``(seq, pos, word)``, split at single spaces."""
    return [(row["seq"], i, w) for i, w in enumerate(_java_split(row["value"], " "))]


def is_hot(row: dict) -> bool:
    """True for readings above 30 degrees (NaN is not above)."""
    t = row["temperature"]
    return t is not None and not math.isnan(t) and t > 30.0


def java_max(a: float, b: float) -> float:
    """``Math.max``: NaN wins, ``0.0`` beats ``-0.0``."""
    if math.isnan(a) or math.isnan(b):
        return math.nan
    if a == b == 0.0:
        return 0.0 if math.copysign(1.0, a) > 0 or math.copysign(1.0, b) > 0 else -0.0
    return a if a > b else b


def keep_max_temperature(acc: dict, row: dict) -> dict:
    """Fold step: the arriving reading's seq and timestamp with the highest temperature."""
    return {
        "seq": row["seq"],
        "id": row["id"],
        "timestamp": row["timestamp"],
        "temperature": java_max(acc["temperature"], row["temperature"]),
    }


def dead_band(last: dict, row: dict, width: float = 5.0) -> dict:
    """Fold step: keep the last reading until one differs from it by more than ``width`` degrees."""
    moved = abs(row["temperature"] - last["temperature"]) > width
    return dict(row) if moved else last | {"seq": row["seq"]}


def one_reading(row: dict) -> dict:
    """The rises within a single reading: itself. ``rise`` is the longest, ``start`` and ``end`` are those at the edges."""
    own = {"first_seq": row["seq"], "last_seq": row["seq"], "readings": 1}
    return {"id": row["id"], "first": row["temperature"], "last": row["temperature"], "readings": 1, "start": own, "end": own, "rise": own}


def join_rises(a: dict, b: dict) -> dict:
    """The longest rise over two neighbouring stretches of readings; it may run from one into the other."""
    rises = b["first"] > a["last"]
    across = {"first_seq": a["end"]["first_seq"], "last_seq": b["start"]["last_seq"], "readings": a["end"]["readings"] + b["start"]["readings"]}
    found = [a["rise"], *([across] if rises else []), b["rise"]]
    return {
        "id": a["id"],
        "first": a["first"],
        "last": b["last"],
        "readings": a["readings"] + b["readings"],
        "start": across if rises and a["start"]["readings"] == a["readings"] else a["start"],
        "end": across if rises and b["end"]["readings"] == b["readings"] else b["end"],
        "rise": max(found, key=lambda rise: (rise["readings"], -rise["first_seq"])),
    }


_RISE = "struct<first_seq: bigint, last_seq: bigint, readings: bigint>"
RISES_SCHEMA = f"id string, first double, last double, readings bigint, start {_RISE}, end {_RISE}, rise {_RISE}"


def temperature_band(row: dict) -> list[str]:
    """``["high"]`` above 30 degrees, else ``["low"]``."""
    return [routing.HIGH] if is_hot(row) else [routing.LOW]


READING_SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"
STATUS_SCHEMA = "seq bigint, id string, temperature double, status string"


def user_map_lines(spark: SparkSession, tables_dir: str, fn: Callable[[dict], tuple] = parse_line, schema: str = READING_SCHEMA) -> DataFrame:
    """One output row per sensor line from a one-to-one Python function."""
    return udf.map_rows(sensor_lines(spark, tables_dir).select("seq", "value"), fn, schema)


def user_flat_map_lines(
    spark: SparkSession, tables_dir: str, fn: Callable[[dict], Iterable] = line_words, schema: str = "seq bigint, pos int, word string"
) -> DataFrame:
    """Any number of rows per text line from a one-to-many Python function."""
    return udf.flat_map_rows(text_lines(spark, tables_dir).select("seq", "value"), fn, schema)


def user_filter_readings(spark: SparkSession, tables_dir: str, predicate: Callable[[dict], bool] = is_hot) -> DataFrame:
    """Readings for which a Python predicate is true."""
    return udf.filter_rows(readings(spark, tables_dir), predicate)


def user_fold_by_sensor(
    spark: SparkSession, tables_dir: str, fn: Callable[[dict, dict], dict] = keep_max_temperature, schema: str = READING_SCHEMA
) -> DataFrame:
    """Per sensor, a Python fold over readings in ``seq`` order, emitted after every reading."""
    return udf.fold_by_key(readings(spark, tables_dir), "id", "seq", fn, schema)


def user_aggregate_by_sensor(
    spark: SparkSession,
    tables_dir: str,
    single: Callable[[dict], dict] = one_reading,
    merge: Callable[[dict, dict], dict] = join_rises,
    schema: str = RISES_SCHEMA,
    result: str = "rise",
) -> DataFrame:
    """Per sensor, a Python aggregate whose results over neighbouring stretches can be merged: here the longest rise."""
    found = udf.aggregate_by_key(readings(spark, tables_dir), "id", "seq", single, merge, schema)
    return found.select("id", f"{result}.*")


def user_tag_readings(
    spark: SparkSession, tables_dir: str, tagger: Callable[[dict], Iterable[str]] = temperature_band, selected: tuple[str, ...] = (routing.HIGH,)
) -> DataFrame:
    """Readings tagged by a Python function, then selected by ``selected`` tags."""
    tagged = udf.tag_rows(readings(spark, tables_dir), tagger)
    return routing.select_tags(tagged, *selected, drop=False)


def warning_status(row: dict) -> tuple:
    return (row["seq"], row["id"], row["temperature"], routing.HIGH_STATUS)


def reading_status(row: dict) -> tuple:
    return (row["seq"], row["id"], row["temperature"], routing.LOW_STATUS)


def user_comap(
    spark: SparkSession,
    tables_dir: str,
    map_first: Callable[[dict], tuple] = warning_status,
    map_second: Callable[[dict], tuple] = reading_status,
    schema: str = STATUS_SCHEMA,
) -> DataFrame:
    """Two differently shaped inputs (warnings ``seq, id, temperature`` from high readings
    and whole low readings) mapped by one Python function each and merged."""
    r = readings(spark, tables_dir)
    high = is_high("temperature")
    warnings = r.where(high).select("seq", "id", "temperature")
    low = r.where(~high)
    return routing.co_map(
        warnings,
        low,
        lambda df: udf.map_rows(df, map_first, schema),
        lambda df: udf.map_rows(df, map_second, schema),
    )
