"""JSON decoding and encoding of topic messages."""

from __future__ import annotations

import json

from pyspark.sql import types as T

from tarmac.functions.messages import decode_messages, encode_messages, is_json_object
from tarmac.schemas import SCHEDULE_FIELDS, SCHEDULE_SCHEMA

# A made-up schedule message body for the test.
FULL = {"year": 2022, "month": 4, "dayofmonth": 9, "crsdeptime": 919, "crsarrtime": 1130,
        "uniquecarrier": "LI ", "origin": "XTH", "dest": "ＥＦＣ", "distance": 887}


def _decode(spark, values):
    df = spark.createDataFrame([(str(i), v) for i, v in enumerate(values)], "key string, value string")
    out = decode_messages(df.selectExpr("cast(key as binary) key", "cast(value as binary) value"),
                          SCHEDULE_SCHEMA, key="key")
    return {r.key: r for r in out.collect()}


def test_decode_rules(spark):
    values = [
        json.dumps(FULL, ensure_ascii=False),
        json.dumps({**FULL, "distance": 887.0, "year": 2.022e3}),
        json.dumps({**FULL, "distance": 887.5}),
        json.dumps({**FULL, "distance": "887"}),
        '{"year":2022,"month":4,"dayofmonth":9,"crsdeptime":919,"crsarrt',
        "not json: {year:2022}",
        None,
        json.dumps({**{k.capitalize(): v for k, v in FULL.items()}}),
        json.dumps({**FULL, "origin": None}),
        "[1, 2]",
        "{'year': 2022}",
    ]
    got = _decode(spark, values)
    assert [got["0"][c] for c in SCHEDULE_FIELDS] == [FULL[c] for c in SCHEDULE_FIELDS]
    assert got["1"].distance == 887 and got["1"].year == 2022
    assert got["2"].distance is None and got["2"].year == 2022
    assert got["3"].distance is None and got["3"].month == 4
    for k in ("4", "5", "6", "7", "9", "10"):
        assert all(got[k][c] is None for c in SCHEDULE_FIELDS), k
    assert got["8"].origin is None and got["8"].dest == "ＥＦＣ"


def test_is_json_object(spark):
    df = spark.createDataFrame([('{"a":1}',), ("[1]",), ("x",), (None,), ("{}",), ('{"a":',)], "v string")
    got = [r[0] for r in df.select(is_json_object(df.v)).collect()]
    assert got == [True, False, False, False, True, False]


def test_encode_round_trip_keeps_or_omits_nulls(spark):
    df = spark.createDataFrame([(7, 2022, None, "AA")], "source_row long, year int, month int, uniquecarrier string")
    kept = encode_messages(df, ["year", "month", "uniquecarrier"], key="source_row", keep_nulls=True).first()
    dropped = encode_messages(df, ["year", "month", "uniquecarrier"], keep_nulls=False).first()
    assert kept.key == "7" and json.loads(kept.value) == {"year": 2022, "month": None, "uniquecarrier": "AA"}
    assert dropped.key is None and json.loads(dropped.value) == {"year": 2022, "uniquecarrier": "AA"}


def test_row_digest_tells_null_positions_apart(spark):
    from tarmac.functions.messages import row_digest

    df = spark.createDataFrame([(None, "x"), ("x", None), ("x", None), (None, None)], "a string, b string")
    digests = [r.d for r in df.select(row_digest("a", "b").alias("d")).collect()]
    assert digests[1] == digests[2]
    assert len({digests[0], digests[1], digests[3]}) == 3


def test_only_whole_objects_and_text_fields_decode(spark):
    # Made-up messages, most of them deliberately broken.
    good = '{"origin":"A\\"B","n":3.0}'
    values = [good, good + " x", good + "," + good, '{"origin":12,"n":1}', '{"origin":true}', '{"origin":{"a":1},"n":2}',
              '{"origin":"A","n":NaN}', '{"x":{"origin":5},"origin":"C"}', "[" + good + "]", "", None,
              good + "] x", good + "],[" + good, good + "}, {}", '{"x":[{"y":1} ],"origin":"D"} ', '{"origin":"A","origin":12}', '{"origin":12,"origin":"E"}']
    schema = T.StructType([T.StructField("origin", T.StringType()), T.StructField("n", T.IntegerType())])
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = [(r.origin, r.n) for r in decode_messages(df, schema, keep=["i"]).orderBy("i").collect()]
    none = (None, None)
    assert got == [('A"B', 3), none, none, (None, 1), none, (None, 2), none, ("C", None), none, none, none,
                   none, none, none, ("D", None), none, ("E", None)]
