"""Jobs without reference SQL against plain-Python versions and round trips."""

from __future__ import annotations

import math
import re
from collections import Counter

from tidewater.functions.render import java_double_text_of
from tidewater.plans import collection, sensor, topic, user

LINE = re.compile(r"SensorReading\{id='(.*)', timestamp=(-?\d+|null), temperature=(.+)\}\Z", re.S)


def same_float(a: float, b: float) -> bool:
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b and math.copysign(1, a) == math.copysign(1, b)


def per_byte(data: bytes | None) -> str | None:
    if data is None:
        return None
    out, i = [], 0
    while i < len(data):
        try:
            out.append(data[i:].decode("utf-8"))
            break
        except UnicodeDecodeError as e:
            out.append(data[i:i + e.start].decode("utf-8"))
            out.append("�" * (e.end - e.start))
            i += e.end
    return "".join(out)


def py_text(v):
    return "null" if v is None else java_double_text_of(v)


def render(id_, ts, t):
    return f"SensorReading{{id='{'null' if id_ is None else id_}', timestamp={'null' if ts is None else ts}, temperature={py_text(t)}}}"


def test_rendered_readings_parse_back(spark, sf001):
    readings = {r["seq"]: r for r in sensor.readings(spark, sf001).collect()}
    for row in sensor.render_reading_lines(spark, sf001).collect():
        m = LINE.match(row["line"])
        assert m, row["line"]
        want = readings[row["seq"]]
        assert m.group(1) == want["id"] and int(m.group(2)) == want["timestamp"]
        assert same_float(float(m.group(3)), want["temperature"])


def test_topic_decode_matches_per_byte_decoding(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/sensor_messages.parquet").collect()
    want = Counter((r["topic"], r["partition"], r["offset"], per_byte(r["key"]), per_byte(r["value"])) for r in raw if r["topic"] == "sensor")
    got = Counter(tuple(r) for r in topic.topic_decode_job(spark, sf001).collect())
    assert got == want


def test_topic_readings_match_python_parse(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/sensor_messages.parquet").collect()
    want = {}
    for r in raw:
        if r["topic"] != "sensor" or r["value"] is None:
            continue
        _, id_, ts, t = user.parse_line({"seq": 0, "value": per_byte(r["value"])})
        if id_ is not None:
            want[(r["partition"], r["offset"])] = (id_, ts, t)
    got = {(r["partition"], r["offset"]): (r["id"], r["timestamp"], r["temperature"]) for r in topic.topic_readings_job(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (i, ts, t) in want.items():
        assert got[k][0] == i and got[k][1] == ts and same_float(got[k][2], t)


def test_split_merge_matches_python_rendering(spark, sf001):
    want = Counter()
    for r in sensor.readings(spark, sf001).collect():
        high = r["temperature"] > 30 and not math.isnan(r["temperature"])
        line = render(r["id"], r["timestamp"], r["temperature"])
        want[("highStream" if high else "lowStream", r["seq"], line)] += 1
        want[("allStream", r["seq"], line)] += 1
        status = "高温！" if high else "低温！"
        want[("combine", r["seq"], f"({r['id']},{py_text(r['temperature'])},{status})")] += 1
    got = Counter(tuple(r) for r in sensor.split_merge_job(spark, sf001).collect())
    assert got == want


def test_collection_print_matches_python_rendering(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/sensor_readings.parquet").collect()
    want = Counter()
    for r in rows:
        line = render(r["id"], r["timestamp"], r["temperature"])
        want[("元素数据", line)] += 1
        want[("集合中的数据", line)] += 1
    got = Counter(tuple(r) for r in collection.collection_print_job(spark, sf001).collect())
    assert got == want


def test_all_readings_union_counts(spark, sf001):
    out = collection.all_readings_union(spark, sf001)
    n_collection = spark.read.parquet(f"{sf001}/sensor_readings.parquet").count()
    n_file = sensor.readings(spark, sf001).count()
    counts = {r["origin"]: r["count"] for r in out.groupBy("origin").count().collect()}
    assert counts == {"collection": n_collection, "file": n_file}
