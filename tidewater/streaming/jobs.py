"""Streaming forms of the sensor, word and topic jobs.

Each function takes a streaming DataFrame and returns a streaming DataFrame (or starts a
query into a sink), so the same code runs over files, a topic or a socket:

* lines streams have ``seq``, ``source_file``, ``value`` (for example a landed lines table
  read with ``readStream``); ``seq`` is the arrival position;
* topic streams have the Kafka source's columns;
* step streams have the simulator's ``seq``, ``id``, ``timestamp``, ``start``, ``step``.

Stateless jobs reuse the batch operators unchanged. Rolling jobs (``*_batches``) run each
micro-batch through the batch running scan, continued from the totals of earlier batches
(:mod:`tidewater.streaming.batched`). Caller-supplied folds and the socket count keep their
state in Spark's state store (:mod:`tidewater.streaming.state`).

Sinks are exactly-once (see :mod:`tidewater.streaming.sinks`). Raw text files are landed with
:func:`land_text_files` and the landed table is streamed into the other jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.order import java_double_key
from tidewater.operators import fields as field_ops
from tidewater.operators import readings as parse
from tidewater.operators import rolling as rolling_ops
from tidewater.operators import routing
from tidewater.operators import words as word_ops
from tidewater.plans.history import start_of
from tidewater.plans.quality import epoch_seconds
from tidewater.plans.retries import PRODUCER_STAMP, mark_retries
from tidewater.plans.sensor import split_merge_lines
from tidewater.plans.topic import parse_records
from tidewater.sources.socket import read_socket_lines
from tidewater.sources.tables import LINES_SCHEMA, STEP_SCHEMA
from tidewater.sources.text import number_lines, read_text_split_stream
from tidewater.sources.topic import decode_records
from tidewater.streaming import batched, sinks, state
from tidewater.streaming.totals import Totals, keep_totals

TOPIC_ORDER = ["partition", "offset"]


# -- sources --------------------------------------------------------------------------------


def read_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed line files (Parquet with ``seq``, ``source_file``, ``value``)."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_steps_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of recorded simulator steps stored as Parquet files."""
    reader = spark.readStream.schema(STEP_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


# -- stateless jobs -------------------------------------------------------------------------


def field_lengths(lines: DataFrame) -> DataFrame:
    """Upper-cased fields with doubled length 10 to 16: ``seq``, ``pos``, ``token``, ``len``."""
    return field_ops.field_lengths(lines)


def readings(lines: DataFrame) -> DataFrame:
    """Valid readings of a lines stream."""
    return parse.parse_readings(lines)


def split_merge(lines: DataFrame) -> DataFrame:
    """Labelled high/low, all and combine lines of every valid reading, from one read."""
    return split_merge_lines(readings(lines))


def topic_classified(records: DataFrame) -> DataFrame:
    """Decoded, parsed topic records with ``reason`` (null when valid)."""
    return parse_records(decode_records(records))


def topic_readings(records: DataFrame) -> DataFrame:
    """Valid topic records: ``partition``, ``offset``, ``id``, ``timestamp``, ``temperature``."""
    return parse.parse_readings(decode_records(records), "value", keep=("partition", "offset"))


def topic_split_merge(records: DataFrame) -> DataFrame:
    """Labelled lines of every valid topic record: ``label``, ``partition``, ``offset``, ``line``."""
    return split_merge_lines(topic_readings(records), order=tuple(TOPIC_ORDER))


def connect_feeds(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Readings of the sensor files and of the topic as one stream: ``origin``, ``id``, ``temperature``, ``status``."""
    mapped = lambda rows, origin: rows.select(
        F.lit(origin).alias("origin"), "id", "temperature", routing.status_text().alias("status")
    )
    return routing.co_map(
        lines, records, lambda rows: mapped(readings(rows), "file"), lambda rows: mapped(topic_readings(rows), "topic")
    )


def usual_ranges(history: DataFrame, least: int = 20) -> DataFrame:
    """Per sensor ``usual``, the median of its finite temperatures, and ``spread``, the median distance from it.

    Sensors with fewer than ``least`` such readings, or without any spread, have no range.
    """
    finite = history.where(~F.isnan("temperature") & (F.abs("temperature") < float("inf"))).select("id", "temperature")
    middle = finite.groupBy("id").agg(F.median("temperature").alias("usual"), F.count("*").alias("readings"))
    away = finite.join(middle.where(F.col("readings") >= least), "id")
    spread = away.groupBy("id", "usual").agg(F.median(F.abs(F.col("temperature") - F.col("usual"))).alias("spread"))
    return spread.where("spread > 0")


def unusual_readings(records: DataFrame, ranges: DataFrame, most: float = 6.0) -> DataFrame:
    """Topic readings more than ``most`` spreads away from what is usual for their sensor.

    ``ranges`` comes from :func:`usual_ranges`. Store it first: every micro-batch reads it.
    """
    deviation = F.abs(F.col("temperature") - F.col("usual")) / F.col("spread")
    judged = topic_readings(records).where(~F.isnan("temperature")).join(ranges, "id").withColumn("deviation", deviation)
    return judged.where(F.round("deviation", 6) > most).select(*TOPIC_ORDER, "id", "timestamp", "temperature", "usual", "deviation")


# -- stateful jobs --------------------------------------------------------------------------


def socket_word_count(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Running word count over lines from a socket: ``word``, ``cnt`` per occurrence.

    A socket has one reader and no positions, so rows keep their arrival order within a
    micro-batch and the count follows it.
    """
    lines = read_socket_lines(spark, host, port)
    words = lines.select(F.posexplode(word_ops.java_split(F.col("value"), " ")).alias("pos", "word"))
    return state.running_count_state(words, "word", [])


def fold_readings(lines: DataFrame, fn, schema: str = "seq bigint, id string, timestamp bigint, temperature double") -> DataFrame:
    """Per sensor, a caller-supplied fold over readings in ``seq`` order, emitted per reading."""
    return state.fold_state(readings(lines), "id", ["seq"], fn, schema)


# -- stateful jobs on the JVM, one micro-batch at a time -------------------------------------
# Output goes to batch folders of ``out_path`` (read with ``sinks.read_batches``).


def rolling_max_by_batches(lines: DataFrame, out_path: str, state_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per sensor, after each reading, its hottest reading so far."""
    return batched.rolling_stream(lines, readings, lambda r: rolling_ops.max_by_spec(), out_path, state_path, checkpoint, trigger)


def rolling_reduce_batches(lines: DataFrame, out_path: str, state_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per sensor, after each reading, its own timestamp and the highest temperature so far."""
    return batched.rolling_stream(lines, readings, lambda r: rolling_ops.max_spec(r.columns), out_path, state_path, checkpoint, trigger)


def topic_rolling_max_by_batches(records: DataFrame, out_path: str, state_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per sensor of the topic, after each valid record, the hottest reading so far."""
    spec = rolling_ops.max_by_spec("id", TOPIC_ORDER)
    return batched.rolling_stream(records, topic_readings, lambda r: spec, out_path, state_path, checkpoint, trigger)


def topic_rolling_reduce_batches(records: DataFrame, out_path: str, state_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per sensor of the topic, the record's own timestamp and the highest temperature so far."""
    return batched.rolling_stream(
        records, topic_readings, lambda r: rolling_ops.max_spec(r.columns, "id", TOPIC_ORDER), out_path, state_path, checkpoint, trigger
    )


def running_word_count_batches(lines: DataFrame, out_path: str, state_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Each word occurrence with how often the word has arrived so far."""
    return batched.rolling_stream(
        lines,
        lambda b: word_ops.tokenize(b),
        lambda r: rolling_ops.count_spec(["seq", "pos", "word", "cnt"], "word", ["seq", "pos"]),
        out_path,
        state_path,
        checkpoint,
        trigger,
    )


def simulated_walk_batches(steps: DataFrame, out_path: str, state_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Per simulated sensor, the level emitted before each step."""
    return batched.rolling_stream(
        steps, lambda b: b, lambda r: rolling_ops.level_spec(["seq", "id", "timestamp"]), out_path, state_path, checkpoint, trigger
    )


# -- queries with table sinks ---------------------------------------------------------------


def decode_topic(
    records: DataFrame, out_path: str, checkpoint: str, topic: str = "sensor", trigger: dict | None = None
) -> StreamingQuery:
    """Append the decoded records of ``topic`` (topic, partition, offset, key, value).

    ``records`` is a live topic (:func:`tidewater.sources.topic.read_topic_stream`) or recorded
    ones. Their consumed offsets are kept in ``checkpoint``, and the file sink commits each
    micro-batch once, so a restart neither skips nor repeats records.
    """
    return sinks.append_files(decode_records(records, topic), out_path, checkpoint, trigger)


def ingest_sensor_lines(lines: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append valid readings to one table and invalid lines (with reason) to another.

    One read per micro-batch feeds both tables; every line lands in exactly one of them,
    once, across restarts.
    """
    # Each micro-batch is cached for its two writes, with the texts of invalid lines only.
    text = {name: F.when(F.col("reason").isNotNull(), F.col(name)) for name in ("source_file", "value")}
    return sinks.write_batches(
        parse.classify_lines(lines).withColumns(text),
        {
            readings_path: lambda b: b.where(F.col("reason").isNull()).select("seq", "id", "timestamp", "temperature"),
            quarantine_path: lambda b: b.where(F.col("reason").isNotNull()).select("seq", "source_file", "value", "reason"),
        },
        checkpoint,
        trigger,
    )


def ingest_topic(records: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append valid topic records as readings and rejected ones (partition, offset, reason)."""
    return sinks.write_batches(
        topic_classified(records),
        {
            readings_path: lambda b: b.where(F.col("reason").isNull()).select(
                "partition", "offset", "id", "timestamp", "temperature"
            ),
            quarantine_path: lambda b: b.where(F.col("reason").isNotNull()).select("partition", "offset", "reason"),
        },
        checkpoint,
        trigger,
    )


def ingest_sent_once(
    records: DataFrame, readings_path: str, quarantine_path: str, stamps_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """As :func:`ingest_topic` for records with producer stamps, without producer retries.

    The stamps seen so far are kept at ``stamps_path``, so a retry is recognised however late it
    comes. Records of a partition must arrive in offset order.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        stamps = batch.select(PRODUCER_STAMP).dropna().distinct()
        sent = Totals(stamps_path, PRODUCER_STAMP[:-1], DataFrame.distinct).exchange(stamps, batch_id)
        first = mark_retries(batch).where("NOT retry")
        fresh = first if sent is None else first.join(sent, PRODUCER_STAMP, "left_anti")
        classified = topic_classified(fresh).persist()
        try:
            valid = classified.where("reason IS NULL").select(*TOPIC_ORDER, "id", "timestamp", "temperature")
            valid.write.mode("overwrite").parquet(sinks.batch_folder(readings_path, batch_id))
            rejected = classified.where("reason IS NOT NULL").select(*TOPIC_ORDER, "reason")
            rejected.write.mode("overwrite").parquet(sinks.batch_folder(quarantine_path, batch_id))
        finally:
            classified.unpersist()

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("word").agg(F.sum("cnt").alias("cnt"))


def _word_totals(path: str) -> Totals:
    return Totals(path, ["word"], _sum_counts)


def upsert_word_totals(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``word``, ``cnt`` totals up to date; read them with :func:`read_word_totals`."""
    counts = lambda batch: word_ops.word_counts(word_ops.tokenize(batch, keep=()))
    return keep_totals(lines, _word_totals(table_path), checkpoint, counts, trigger)


def read_word_totals(spark: SparkSession, table_path: str) -> DataFrame | None:
    return _word_totals(table_path).read(spark)


def _hottest(rows: DataFrame) -> DataFrame:
    """Each sensor's hottest reading; the earliest of equally hot ones."""
    key = F.struct(java_double_key("temperature").alias("k"), (-F.col("seq")).alias("o"))
    best = F.max(F.struct(key.alias("key"), F.struct("seq", "timestamp", "temperature").alias("row")))
    return rows.groupBy("id").agg(best.alias("b")).select("id", "b.row.seq", "b.row.timestamp", "b.row.temperature")


def _hottest_totals(path: str) -> Totals:
    return Totals(path, ["id"], _hottest)


def upsert_hottest(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each sensor's hottest reading; it changes only when a strictly hotter one arrives."""
    return keep_totals(lines, _hottest_totals(table_path), checkpoint, lambda batch: _hottest(readings(batch)), trigger)


def read_hottest(spark: SparkSession, table_path: str) -> DataFrame | None:
    return _hottest_totals(table_path).read(spark)


def _by_hour(rows: DataFrame) -> DataFrame:
    hour = start_of(epoch_seconds(F.col("timestamp")), 3600)
    return rows.groupBy("id", hour.alias("hour_start")).agg(
        F.count("*").alias("readings"),
        F.min("temperature").alias("min_temp"),
        F.sum("temperature").alias("total"),
        F.max("temperature").alias("max_temp"),
    )


def _merge_hours(hours: DataFrame) -> DataFrame:
    return hours.groupBy("id", "hour_start").agg(
        F.sum("readings").alias("readings"),
        F.min("min_temp").alias("min_temp"),
        F.sum("total").alias("total"),
        F.max("max_temp").alias("max_temp"),
    )


def _hourly_totals(path: str) -> Totals:
    return Totals(path, ["id", "hour_start"], _merge_hours)


def upsert_hourly_summary(lines: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep temperatures per sensor and UTC hour of the readings' own time, however late they arrive."""
    return keep_totals(lines, _hourly_totals(table_path), checkpoint, lambda batch: _by_hour(readings(batch)), trigger)


def read_hourly_summary(spark: SparkSession, table_path: str) -> DataFrame | None:
    """``id``, ``hour_start`` in epoch seconds, ``readings``, ``min_temp``, ``mean_temp``, ``max_temp``."""
    hours = _hourly_totals(table_path).read(spark)
    mean = (F.col("total") / F.col("readings")).alias("mean_temp")
    return None if hours is None else hours.select("id", "hour_start", "readings", "min_temp", mean, "max_temp")


# -- landing raw text files -----------------------------------------------------------------

TOTALS = "_totals"


def land_text_files(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Land arriving text files as ``seq``, ``source_file``, ``value`` rows, each line once.

    Lines keep their text exactly (no trimming; a CR before the LF stays). ``seq`` is the
    arrival position: the lines of all earlier files, then the line's place in its file;
    files of one micro-batch arrive in name order. Files are read in splits and numbered by
    :func:`tidewater.sources.text.number_lines`, continuing from the running total of earlier
    micro-batches, so no file has to fit in one task. Each micro-batch's lines go to their own
    ``batch_id`` folder and the running line total to ``_totals``, so a replay after a
    restart rewrites the same rows.
    """
    stream = read_text_split_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        totals = f"{table_path.rstrip('/')}/{TOTALS}"
        before = 0
        if batch_id > 0:
            before = s.read.parquet(sinks.batch_folder(totals, batch_id - 1)).first()["lines"]
        landed = sinks.batch_folder(table_path, batch_id)
        number_lines(batch, before).write.mode("overwrite").parquet(landed)
        running = before + s.read.parquet(landed).count()
        s.createDataFrame([(running,)], "lines bigint").coalesce(1).write.mode("overwrite").parquet(
            sinks.batch_folder(totals, batch_id)
        )

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
