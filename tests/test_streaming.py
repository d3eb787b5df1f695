"""Running route counts and stream scoring, including restarts from a checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tarmac.sources.topics import FileTopic, read_topic


def _publish(spark, values, path):
    (spark.createDataFrame([(v,) for v in values], "value string")
     .select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
             F.lit("flight-prediction").alias("topic"), F.lit(0).alias("partition"),
             F.monotonically_increasing_id().alias("offset"))
     .coalesce(1).write.mode("append").parquet(path))


def test_stream_scoring_keys_rejects_and_restart(spark, scratch_dir):
    import json

    from test_model import COLS, _rows
    from tarmac.operators import model as M
    from tarmac.schemas import PREDICTION_SCHEMA, SCHEDULE_FIELDS
    from tarmac.functions.messages import decode_messages
    from tarmac.streaming.scoring import start_stream_scoring

    table = spark.createDataFrame(_rows(200), COLS)
    model = M.fit_status_model(table, M.LIGHT_L2)
    rows = table.collect()
    good = [(str(r.source_row), json.dumps({c: r[c] for c in SCHEDULE_FIELDS})) for r in rows[:30]]
    # Made-up broken messages: truncated, not JSON, incomplete, NULL.
    bad = [("b1", good[0][1][:25]), ("b2", "not json"), ("b3", json.dumps({"year": 2022})), ("b4", None)]
    source = os.path.join(scratch_dir, "flight")
    spark.createDataFrame(good + bad, "key string, value string").selectExpr(
        "cast(key as binary) key", "cast(value as binary) value", "0 as partition",
        "monotonically_increasing_id() as offset").write.parquet(source)
    sink = FileTopic(os.path.join(scratch_dir, "predictions"))
    rejects = os.path.join(scratch_dir, "rejects")
    ckpt = os.path.join(scratch_dir, "ck")
    start_stream_scoring(spark, model, FileTopic(source), sink, rejects, ckpt).awaitTermination()
    out = decode_messages(read_topic(spark, sink), PREDICTION_SCHEMA, key="key")
    streamed = {r.key: r.predict for r in out.collect()}
    expected = {str(r.source_row): r.predict for r in M.score(model, table.limit(30), keep=["source_row"]).collect()}
    assert streamed == expected
    got_rejects = {r.key: r.value for r in spark.read.option("recursiveFileLookup", "true").parquet(rejects).collect()}
    assert got_rejects == dict(bad)
    # A restart on the same checkpoint finds nothing new and writes nothing more.
    start_stream_scoring(spark, model, FileTopic(source), sink, rejects, ckpt).awaitTermination()
    assert read_topic(spark, sink).count() == len(good)
