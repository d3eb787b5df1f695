"""Property tests: the status rule and JSON decoding against plain-Python statements."""

from __future__ import annotations

import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.functions.messages import decode_messages
from tarmac.functions.status import status_expr
from tarmac.schemas import SCHEDULE_FIELDS, SCHEDULE_SCHEMA

DELAYS = st.one_of(st.none(), st.just(float("nan")),
                   st.floats(min_value=-200, max_value=200, allow_nan=False),
                   st.sampled_from([-60.0, -15.0, 15.0, 60.0, -59.999, 14.999]))
FLAGS = st.one_of(st.none(), st.sampled_from([0, 1, 2]))


def python_status(arr, dep, cancelled, diverted, sign):
    def meets(d, t):
        if d is None or math.isnan(d):
            return False
        return d <= -t if sign < 0 else d >= t
    if cancelled == 1 or diverted == 1:
        return 3
    if meets(arr, 60) or meets(dep, 60):
        return 2
    if meets(arr, 15) or meets(dep, 15):
        return 1
    return 0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(DELAYS, DELAYS, FLAGS, FLAGS), min_size=1, max_size=200))
def test_status_rule(spark, rows):
    df = spark.createDataFrame(rows, "arrdelay double, depdelay double, cancelled int, diverted int")
    got = df.select("*", status_expr(-1).alias("r"), status_expr(1).alias("p")).collect()
    for r in got:
        assert r.r == python_status(r.arrdelay, r.depdelay, r.cancelled, r.diverted, -1)
        assert r.p == python_status(r.arrdelay, r.depdelay, r.cancelled, r.diverted, 1)


INT_VALUES = st.one_of(st.none(), st.integers(-3000, 3000), st.floats(-3000, 3000, allow_nan=False),
                       st.integers(-3000, 3000).map(float), st.text(max_size=3), st.booleans())
STR_VALUES = st.one_of(st.none(), st.text(max_size=5))


def python_field(value, kind):
    if kind == "string":
        return value if isinstance(value, str) else None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    return int(value) if float(value).is_integer() and -2**31 <= value < 2**31 else None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.fixed_dictionaries(
    {}, optional={f.name: (STR_VALUES if f.dataType.simpleString() == "string" else INT_VALUES)
                  for f in SCHEDULE_SCHEMA.fields}), min_size=1, max_size=100))
def test_json_decoding(spark, bodies):
    texts = [(str(i), json.dumps(b)) for i, b in enumerate(bodies)]
    df = spark.createDataFrame(texts, "key string, value string").selectExpr(
        "cast(key as binary) key", "cast(value as binary) value")
    got = {r.key: r for r in decode_messages(df, SCHEDULE_SCHEMA, key="key").collect()}
    for i, body in enumerate(bodies):
        row = got[str(i)]
        for f in SCHEDULE_SCHEMA.fields:
            kind = "string" if f.dataType.simpleString() == "string" else "int"
            want = python_field(body.get(f.name), kind)
            assert row[f.name] == want, (f.name, body.get(f.name), row[f.name])
    assert set(SCHEDULE_FIELDS) <= set(next(iter(got.values())).asDict())
