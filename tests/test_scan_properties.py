"""The skew-safe running scan equals the plain window for any hot-key threshold."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators import rolling

SCHEMA = "seq bigint, id string, timestamp bigint, temperature double"

values = st.one_of(
    st.sampled_from([0.0, -0.0, 30.0, float("nan"), float("inf"), float("-inf")]),
    st.floats(min_value=-50, max_value=80, allow_nan=False),
)
rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), values, st.integers(0, 50)), min_size=1, max_size=40)


def norm(row):
    out = []
    for v in row:
        if isinstance(v, float) and math.isnan(v):
            out.append("NaN")
        elif isinstance(v, float) and v == 0.0:
            out.append("-0.0" if math.copysign(1, v) < 0 else "0.0")
        else:
            out.append(v)
    return tuple(out)


def bag(df):
    return sorted(map(norm, df.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows_strategy, st.integers(1, 6))
def test_hot_key_split_equals_plain_window(spark, rows, threshold):
    data = [(i * 3 + 7, key, ts, v) for i, (key, v, ts) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    assert bag(rolling.rolling_max_by(df, hot_key_rows=threshold)) == bag(rolling.rolling_max_by(df, hot_key_rows=None))
    assert bag(rolling.rolling_max(df, hot_key_rows=threshold)) == bag(rolling.rolling_max(df, hot_key_rows=None))
    assert bag(rolling.running_count(df, "id", hot_key_rows=threshold)) == bag(rolling.running_count(df, "id", hot_key_rows=None))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["s", "t"]), st.floats(-3, 3, allow_nan=False)), min_size=1, max_size=40), st.integers(1, 6))
def test_running_level_split_equals_plain(spark, steps, threshold):
    data = [(i, key, i, 60.0 if key == "s" else 10.0, step) for i, (key, step) in enumerate(steps)]
    df = spark.createDataFrame(data, "seq bigint, id string, timestamp bigint, start double, step double")
    plain = {r["seq"]: r["temperature"] for r in rolling.running_level(df, hot_key_rows=None).collect()}
    split = {r["seq"]: r["temperature"] for r in rolling.running_level(df, hot_key_rows=threshold).collect()}
    assert set(plain) == set(split)
    assert all(math.isclose(plain[k], split[k], rel_tol=1e-9, abs_tol=1e-9) for k in plain)
