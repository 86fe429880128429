"""Batch jobs over sensor text lines (``sensor_lines``).

Every job parses the lines with :mod:`tidewater.operators.readings`; invalid lines are
skipped unless the job is about them. Arrival order is ``seq``; ids compare exactly.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.order import is_high, java_double_key, not_negative_zero
from tidewater.functions.render import java_double_text, sensor_reading_line, tuple_line
from tidewater.functions.text import java_trim
from tidewater.operators import fields as field_ops
from tidewater.operators import readings as parse
from tidewater.operators import rolling, routing
from tidewater.sinks import write_labelled_text, write_table, write_text
from tidewater.sources.tables import read_table, sensor_lines

READING_OUT = ("seq", "id", "timestamp", "temperature")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings of the sensor lines: ``seq``, ``id``, ``timestamp``, ``temperature``."""
    return parse.parse_readings(sensor_lines(spark, tables_dir))


def line_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq`` and the would-be ``id`` of every line, without validating the line.

    A cheap superset of the readings' keys for sizing keys before a running aggregate.
    """
    lines = read_table(spark, tables_dir, "sensor_lines")
    return lines.select("seq", java_trim(F.substring_index("value", ",", 1)).alias("id"))


# -- ingest and validation ------------------------------------------------------------------


def sensor_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines as typed readings."""
    return readings(spark, tables_dir)


def ingest_sensor_files(spark: SparkSession, tables_dir: str, readings_path: str, quarantine_path: str) -> None:
    """Write valid readings to one table and every invalid line with its reason to another.

    The lines are classified once and kept for both writes; every line lands in exactly one
    table.
    """
    classified = parse.classify_lines(sensor_lines(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(classified.where(F.col("reason").isNull()).select(*READING_OUT), readings_path)
        write_table(
            classified.where(F.col("reason").isNotNull()).select("seq", "source_file", "value", "reason"),
            quarantine_path,
        )
    finally:
        classified.unpersist()


def invalid_sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid line with the first rule it breaks."""
    return parse.invalid_lines(sensor_lines(spark, tables_dir))


def file_validity_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: lines, valid lines and invalid lines by reason."""
    return parse.validity_counts(sensor_lines(spark, tables_dir))


def parse_readings_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines as readings, or an error naming a bad line when any line is invalid."""
    return parse.parse_readings_strict(sensor_lines(spark, tables_dir))


# -- per-sensor summaries -------------------------------------------------------------------


def hottest_reading_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, its hottest reading; the earliest wins among equal temperatures.

    A grouped ``max`` over ``(temperature order, -seq, reading)`` with partial aggregation, so
    a hot sensor costs one partial row per task.
    """
    best = F.struct(
        java_double_key("temperature").alias("k"),
        (-F.col("seq")).alias("o"),
        F.struct("seq", "timestamp", "temperature").alias("r"),
    )
    return (
        readings(spark, tables_dir)
        .groupBy("id")
        .agg(F.max(best).alias("b"))
        .select("id", "b.r.seq", "b.r.timestamp", "b.r.temperature")
    )


def max_temperature_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor: last reading's seq and timestamp, highest temperature, reading count.

    Every aggregate has a fixed-width buffer, so Spark aggregates by hashing, without sorting
    a task's rows. ``max`` already puts NaN on top; when the maximum is a zero, it is ``0.0``
    if any reading is ``0.0`` and ``-0.0`` otherwise.
    """
    t = F.col("temperature")
    positive_zero = (t == F.lit(0.0)) & not_negative_zero(t)
    agg = readings(spark, tables_dir).groupBy("id").agg(
        F.max("seq").alias("seq"),
        F.max_by("timestamp", "seq").alias("timestamp"),
        F.max(t).alias("__max"),
        F.max(positive_zero.cast("int")).alias("__pz"),
        F.count(F.lit(1)).alias("readings"),
    )
    top = F.col("__max")
    # Signed zeros come from the column: Catalyst folds the literals 0.0 and -0.0 together.
    signed_zero = F.when(F.col("__pz") == 1, F.abs(top)).otherwise(-F.abs(top))
    temperature = F.when(top == F.lit(0.0), signed_zero).otherwise(top)
    return agg.select("id", "seq", "timestamp", temperature.alias("temperature"), "readings")


def readings_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings per sensor and each sensor's share of all valid readings.

    The total is a scalar subquery over the per-sensor counts, which reuses their shuffle.
    """
    counts = readings(spark, tables_dir).groupBy("id").agg(F.count(F.lit(1)).alias("readings"))
    total = counts.select(F.sum("readings")).scalar()
    return counts.select("id", "readings", (F.col("readings") / total).alias("share"))


def high_low_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor, how many readings are high (above 30) and how many are low."""
    high = is_high("temperature")
    return readings(spark, tables_dir).groupBy("id").agg(
        F.count_if(high).alias("high"), F.count_if(~high).alias("low")
    )


# -- rolling aggregates ---------------------------------------------------------------------


def rolling_max_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each reading, the sensor's hottest reading so far."""
    return rolling.rolling_max_by(readings(spark, tables_dir), key_sizes=line_keys(spark, tables_dir))


def rolling_reduce_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each reading: its own timestamp with the sensor's highest temperature so far."""
    r = readings(spark, tables_dir)
    return rolling.rolling_max(r, key_sizes=line_keys(spark, tables_dir)).select(*READING_OUT)


def running_high_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each reading, how many of the sensor's readings so far were high."""
    flagged = readings(spark, tables_dir).select("seq", "id", is_high("temperature").alias("high"))
    return rolling.running_count(
        flagged, "id", "seq", condition=F.col("high"), name="high_so_far", key_sizes=line_keys(spark, tables_dir)
    )


# -- routing --------------------------------------------------------------------------------


def split_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with a one-element tag list: high or low."""
    return routing.split_tags(readings(spark, tables_dir))


def select_high(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings tagged high."""
    return routing.select_tags(split_tags(spark, tables_dir), routing.HIGH)


def select_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings tagged low."""
    return routing.select_tags(split_tags(spark, tables_dir), routing.LOW)


def select_all_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings tagged high or low, each once."""
    return routing.select_tags(split_tags(spark, tables_dir), routing.HIGH, routing.LOW)


def project_warning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High readings as warnings: ``seq``, ``id``, ``temperature``."""
    return select_high(spark, tables_dir).select("seq", "id", "temperature")


def connect_comap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High warnings and low readings merged with a status text.

    Both sides come from one stream that high/low partitions, so the merge is one pass that
    picks the status per reading; :func:`tidewater.operators.routing.co_map` is the general
    two-input form.
    """
    return readings(spark, tables_dir).select(
        "seq", "id", "temperature", routing.status_text("temperature").alias("status")
    )


def union_high_low_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High readings once and low readings twice, as the union high + low + low.

    The three inputs are filters of one stream, so the union is one pass emitting one or two
    copies per reading instead of three scans.
    """
    r = readings(spark, tables_dir)
    return routing.with_copies(r, F.when(is_high("temperature"), F.lit(1)).otherwise(F.lit(2))).select(*READING_OUT)


# -- rendering ------------------------------------------------------------------------------


def render_reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid reading as ``SensorReading{...}`` text."""
    return readings(spark, tables_dir).select("seq", sensor_reading_line().alias("line"))


HIGH_LABEL = "highStream"
LOW_LABEL = "lowStream"
ALL_LABEL = "allStream"
COMBINE_LABEL = "combine"


def split_merge_lines(r: DataFrame, order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Per reading, its high-or-low, all and combine lines: ``label``, ``order``, ``line``.

    One pass: every reading is rendered once and exploded into its three labelled lines.
    """
    high = is_high("temperature")
    rendered = r.select(
        *order,
        high.alias("__high"),
        sensor_reading_line().alias("__reading"),
        tuple_line(F.col("id"), java_double_text("temperature"), routing.status_text("temperature")).alias("__combine"),
    )
    entries = F.array(
        F.struct(F.when(F.col("__high"), F.lit(HIGH_LABEL)).otherwise(F.lit(LOW_LABEL)).alias("label"), F.col("__reading").alias("line")),
        F.struct(F.lit(ALL_LABEL).alias("label"), F.col("__reading").alias("line")),
        F.struct(F.lit(COMBINE_LABEL).alias("label"), F.col("__combine").alias("line")),
    )
    return rendered.select(*order, F.explode(entries).alias("e")).select("e.label", *order, "e.line")


def split_merge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The high, low, all and combine lines of every valid reading, from one read."""
    return split_merge_lines(readings(spark, tables_dir))


def write_split_merge(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write ``label> line`` text, one folder per label."""
    write_labelled_text(split_merge_job(spark, tables_dir), path)


def write_reading_lines(df: DataFrame, path: str) -> None:
    """Write readings (``id``, ``timestamp``, ``temperature``) as ``SensorReading{...}`` lines."""
    write_text(df, sensor_reading_line(), path)


# -- fields ---------------------------------------------------------------------------------


def explode_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comma field of every line, trimmed, with its UTF-16 length."""
    return field_ops.explode_fields(sensor_lines(spark, tables_dir))


def upper_double_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field upper-cased with twice its length."""
    return field_ops.upper_double(explode_fields(spark, tables_dir))


def field_length_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upper-cased fields whose doubled length is 10 to 16."""
    return field_ops.field_lengths(sensor_lines(spark, tables_dir))


def write_field_lengths(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Write kept fields as ``(TOKEN,len)`` lines."""
    write_text(field_length_job(spark, tables_dir), field_ops.token_length_line(), path)


# -- reference SQL (DuckDB) ------------------------------------------------------------------
# Independent statements of what the jobs above return, over views named like the tables.
# Text is split, trimmed and validated with the same rules, written with DuckDB built-ins.

SENSOR_LINES_CTE = r"""
WITH sl_split AS (
  SELECT seq, source_file, value,
    CASE WHEN value = '' THEN ['']
         WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM sensor_lines),
sl_fields AS (
  SELECT seq, source_file, value, len(f) AS n,
    regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
    regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
    regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3
  FROM sl_split),
classified AS (
  SELECT seq, source_file, value,
    CASE WHEN n < 3 THEN 'too_few_fields'
         WHEN NOT (regexp_full_match(f2, '[+-]?[0-9]+') AND try_cast(f2 AS BIGINT) IS NOT NULL) THEN 'bad_timestamp'
         WHEN NOT regexp_full_match(f3, '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)') THEN 'bad_temperature'
    END AS reason,
    f1 AS id, try_cast(f2 AS BIGINT) AS "timestamp", try_cast(f3 AS DOUBLE) AS temperature
  FROM sl_fields),
readings AS (
  SELECT seq, id, "timestamp", temperature,
    (temperature > 30 AND NOT isnan(temperature)) AS high,
    {'t': temperature, 'pz': NOT (temperature = 0 AND signbit(temperature))} AS tkey
  FROM classified WHERE reason IS NULL)
"""

SENSOR_FILE_INGEST_SQL = SENSOR_LINES_CTE + """
SELECT seq, id, "timestamp", temperature FROM readings"""

INVALID_SENSOR_LINES_SQL = SENSOR_LINES_CTE + """
SELECT seq, source_file, value, reason FROM classified WHERE reason IS NOT NULL"""

FILE_VALIDITY_COUNTS_SQL = SENSOR_LINES_CTE + """
SELECT source_file, count(*)::BIGINT AS lines,
  count_if(reason IS NULL)::BIGINT AS valid,
  count_if(coalesce(reason = 'too_few_fields', false))::BIGINT AS too_few_fields,
  count_if(coalesce(reason = 'bad_timestamp', false))::BIGINT AS bad_timestamp,
  count_if(coalesce(reason = 'bad_temperature', false))::BIGINT AS bad_temperature
FROM classified GROUP BY source_file"""

# DuckDB's max over a struct reads -0.0 back as 0.0, so winners are joined back by seq.
HOTTEST_READING_PER_SENSOR_SQL = SENSOR_LINES_CTE + """
SELECT r.id, r.seq, r."timestamp", r.temperature FROM (
  SELECT id, max({'k': tkey, 'o': -seq}).o AS best FROM readings GROUP BY id) b
JOIN readings r ON r.seq = -b.best"""

MAX_TEMPERATURE_PER_SENSOR_SQL = SENSOR_LINES_CTE + """
SELECT b.id, b.seq, b."timestamp", r.temperature, b.readings FROM (
  SELECT id, max(seq) AS seq, arg_max("timestamp", seq) AS "timestamp",
    max({'k': tkey, 'o': -seq}).o AS best, count(*)::BIGINT AS readings
  FROM readings GROUP BY id) b
JOIN readings r ON r.seq = -b.best"""

READINGS_PER_SENSOR_SQL = SENSOR_LINES_CTE + """
SELECT id, count(*)::BIGINT AS readings,
  count(*) / (SELECT count(*) FROM readings)::DOUBLE AS share
FROM readings GROUP BY id"""

HIGH_LOW_COUNTS_SQL = SENSOR_LINES_CTE + """
SELECT id, count_if(high)::BIGINT AS high, count_if(NOT high)::BIGINT AS low
FROM readings GROUP BY id"""

ROLLING_MAX_BY_SQL = SENSOR_LINES_CTE + """
SELECT a.seq, a.id, r."timestamp", r.temperature FROM (
  SELECT seq, id, max({'k': tkey, 'o': -seq}) OVER (
    PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW).o AS best
  FROM readings) a
JOIN readings r ON r.seq = -a.best"""

ROLLING_REDUCE_SQL = SENSOR_LINES_CTE + """
SELECT a.seq, a.id, a."timestamp", r.temperature FROM (
  SELECT seq, id, "timestamp", max({'k': tkey, 'o': -seq}) OVER (
    PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW).o AS best
  FROM readings) a
JOIN readings r ON r.seq = -a.best"""

RUNNING_HIGH_COUNT_SQL = SENSOR_LINES_CTE + """
SELECT seq, id, high, sum(high::BIGINT) OVER (
  PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS high_so_far
FROM readings"""

SPLIT_TAGS_SQL = SENSOR_LINES_CTE + """
SELECT seq, id, "timestamp", temperature, [CASE WHEN high THEN 'high' ELSE 'low' END] AS tags
FROM readings"""

SELECT_HIGH_SQL = SENSOR_LINES_CTE + """
SELECT seq, id, "timestamp", temperature FROM readings WHERE high"""

SELECT_LOW_SQL = SENSOR_LINES_CTE + """
SELECT seq, id, "timestamp", temperature FROM readings WHERE NOT high"""

SELECT_ALL_TAGS_SQL = SENSOR_FILE_INGEST_SQL

PROJECT_WARNING_SQL = SENSOR_LINES_CTE + """
SELECT seq, id, temperature FROM readings WHERE high"""

CONNECT_COMAP_SQL = SENSOR_LINES_CTE + """
SELECT seq, id, temperature, '高温！' AS status FROM readings WHERE high
UNION ALL
SELECT seq, id, temperature, '低温！' AS status FROM readings WHERE NOT high"""

UNION_HIGH_LOW_LOW_SQL = SENSOR_LINES_CTE + """
SELECT seq, id, "timestamp", temperature FROM readings WHERE high
UNION ALL
SELECT seq, id, "timestamp", temperature FROM readings WHERE NOT high
UNION ALL
SELECT seq, id, "timestamp", temperature FROM readings WHERE NOT high"""

SENSOR_FIELDS_CTE = SENSOR_LINES_CTE + r""",
fl_raw AS (SELECT seq, unnest(f) AS field, generate_subscripts(f, 1) - 1 AS pos FROM sl_split),
fl AS (
  SELECT seq, pos, regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS token FROM fl_raw),
fields AS (
  SELECT seq, pos::INTEGER AS pos, token,
    (length(token) + length(regexp_replace(token, '[^\x{10000}-\x{10FFFF}]', '', 'g')))::BIGINT AS len
  FROM fl)
"""

EXPLODE_FIELDS_SQL = SENSOR_FIELDS_CTE + """
SELECT seq, pos, token, len FROM fields"""

UPPER_DOUBLE_FIELDS_SQL = SENSOR_FIELDS_CTE + """
SELECT seq, pos, upper(replace(token, 'ß', 'SS')) AS token, 2 * len AS len FROM fields"""

FIELD_LENGTH_SQL = SENSOR_FIELDS_CTE + """
SELECT seq, pos, upper(replace(token, 'ß', 'SS')) AS token, 2 * len AS len
FROM fields WHERE 2 * len BETWEEN 10 AND 16"""
