"""Column preparation steps, the preview and the console sink."""

from __future__ import annotations

import os

from tarmac.operators.prepare import drop_incomplete, drop_leading_column, lowercase_columns, select_schedule
from tarmac.schemas import SCHEDULE_FIELDS
from tarmac.sources.topics import FileTopic, read_topic_stream, write_console


def test_drop_leading_and_lowercase(spark):
    df = spark.createDataFrame([(1, 2022, "AA")], "`_c0` int, Year int, UniqueCarrier string")
    out = lowercase_columns(drop_leading_column(df))
    assert out.columns == ["year", "uniquecarrier"] and out.first() == (2022, "AA")


def test_select_schedule_and_drop_incomplete(spark):
    cols = ", ".join(f"{c} {'string' if c in ('uniquecarrier', 'origin', 'dest') else 'int'}" for c in SCHEDULE_FIELDS)
    df = spark.createDataFrame([
        (9, 2022, 1, 1, 900, 1100, "AA", "X", "Y", 100, float("nan")),
        (8, 2022, 1, 1, 900, 1100, "AA", "X", "Y", 100, 1.0),
        (7, 2022, 1, 1, 900, 1100, "AA", None, "Y", 100, 1.0),
    ], f"source_row long, {cols}, delay double")
    assert select_schedule(df, keep=["source_row"]).columns == ["source_row"] + SCHEDULE_FIELDS
    assert [r.source_row for r in drop_incomplete(df).collect()] == [8]
    assert [r.source_row for r in drop_incomplete(df, SCHEDULE_FIELDS).collect()] == [9, 8]


def test_console_sink_prints_a_stream(spark, scratch_dir):
    src = os.path.join(scratch_dir, "topic")
    spark.createDataFrame([("k", "v")], "key string, value string").selectExpr(
        "cast(key as binary) key", "cast(value as binary) value").write.parquet(src)
    q = write_console(read_topic_stream(spark, FileTopic(src)), mode="append",
                      checkpoint=os.path.join(scratch_dir, "ck"))
    q.processAllAvailable()
    assert q.lastProgress["numInputRows"] == 1
    q.stop()
