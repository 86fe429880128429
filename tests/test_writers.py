"""The batch jobs' write steps: tables, text lines and labelled outputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidewater.plans import sensor, words


def test_ingest_writes_every_line_to_exactly_one_table(spark, sf0001, scratch):
    good, bad = f"{scratch}/readings", f"{scratch}/quarantine"
    sensor.ingest_sensor_files(spark, sf0001, good, bad)
    lines = spark.read.parquet(f"{sf0001}/sensor_lines.parquet")
    g, b = spark.read.parquet(good), spark.read.parquet(bad)
    assert g.columns == ["seq", "id", "timestamp", "temperature"]
    assert b.columns == ["seq", "source_file", "value", "reason"]
    assert g.count() + b.count() == lines.count()
    assert g.select("seq").union(b.select("seq")).distinct().count() == lines.count()


def test_word_counts_replace_earlier_result_and_render(spark, sf0001, scratch):
    table, text = f"{scratch}/counts", f"{scratch}/counts_text"
    words.write_word_counts(spark, sf0001, table, text)
    words.write_word_counts(spark, sf0001, table, text)
    counts = spark.read.parquet(table)
    assert counts.count() == words.word_count_job(spark, sf0001).count()
    lines = spark.read.option("lineSep", "\n").text(text)
    assert lines.count() == counts.count()
    assert lines.where(~F.col("value").rlike("(?s)^\\(.*,[0-9]+\\)$")).count() == 0


def test_field_length_and_reading_lines(spark, sf0001, scratch):
    sensor.write_field_lengths(spark, sf0001, f"{scratch}/fields")
    fields = spark.read.text(f"{scratch}/fields")
    assert fields.count() == sensor.field_length_job(spark, sf0001).count()
    assert fields.where(~F.col("value").rlike(",(1[0246]|[0-9]*[02468])\\)$")).count() == 0
    sensor.write_reading_lines(sensor.rolling_max_by_job(spark, sf0001), f"{scratch}/rolling")
    rendered = spark.read.text(f"{scratch}/rolling")
    assert rendered.where(~F.col("value").startswith("SensorReading{id='")).count() == 0


def test_split_merge_labelled_output(spark, sf0001, scratch):
    sensor.write_split_merge(spark, sf0001, f"{scratch}/split")
    out = spark.read.text(f"{scratch}/split")
    readings = sensor.readings(spark, sf0001).count()
    assert out.count() == 3 * readings
    labels = out.select(F.substring_index("value", "> ", 1).alias("label")).groupBy("label").count()
    got = {r["label"]: r["count"] for r in labels.collect()}
    assert got["allStream"] == got["combine"] == readings
    assert got.get("highStream", 0) + got.get("lowStream", 0) == readings


def test_max_temperature_zero_signs_and_nan(spark, scratch):
    from tidewater.sources.tables import LINES_SCHEMA

    # Made-up sensor lines: one sensor with both zeros, one with only -0.0, one with NaN.
    values = ["a, 1, -0.0", "a, 2, 0.0", "a, 3, -0.0", "b, 4, -0.0", "c, 5, 1.5", "c, 6, NaN", "c, 7, 2.5"]
    rows = [(i, "f.txt", v) for i, v in enumerate(values)]
    spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(f"{scratch}/sensor_lines.parquet")
    got = {r["id"]: r for r in sensor.max_temperature_per_sensor(spark, scratch).collect()}
    import math

    assert got["a"]["temperature"] == 0.0 and math.copysign(1, got["a"]["temperature"]) > 0
    assert math.copysign(1, got["b"]["temperature"]) < 0
    assert math.isnan(got["c"]["temperature"])
    assert (got["a"]["seq"], got["a"]["timestamp"], got["a"]["readings"]) == (2, 3, 3)
    hottest = {r["id"]: r for r in sensor.hottest_reading_per_sensor(spark, scratch).collect()}
    assert hottest["a"]["seq"] == 1 and hottest["b"]["seq"] == 3 and hottest["c"]["seq"] == 5
