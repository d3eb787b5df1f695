"""Topic addressing: Kafka options, command-line topic specs, file-topic writes."""

from __future__ import annotations

import os
import shutil
import time
from pathlib import Path

import os

from tarmac.__main__ import _parser, parse_topic
from tarmac.sources.topics import (
    FileTopic, KafkaTopic, as_text, read_topic, read_topic_stream, stream_to_topic, write_topic, write_topic_batch)


def test_kafka_options():
    t = KafkaTopic("h1:9092,h2:9092", "flight", {"kafka.security.protocol": "SSL"})
    assert t.reader_options() == {"kafka.bootstrap.servers": "h1:9092,h2:9092", "subscribe": "flight",
                                  "startingOffsets": "earliest", "kafka.security.protocol": "SSL"}
    assert t.writer_options()["topic"] == "flight"


def test_topic_specs_and_commands():
    assert parse_topic("kafka://h:9092/flight-prediction") == KafkaTopic("h:9092", "flight-prediction")
    assert parse_topic("/data/topics/flight") == FileTopic("/data/topics/flight")
    args = _parser().parse_args(["monitor", "--source", "a", "--sink", "b", "--checkpoint", "c"])
    assert args.command == "monitor" and not args.continuous
    parquet = _parser().parse_args(["ingest", "--root", "/landing", "--table", "/t"])
    assert parquet.url is None and parquet.name == "flight delays (2).csv"
    scored = _parser().parse_args(["score-table", "/data", "--out", "/o"])
    assert scored.command == "score-table" and scored.out == "/o"


def test_file_topic_batches_are_idempotent(spark, scratch_dir):
    topic = FileTopic(os.path.join(scratch_dir, "t"), "flight")
    df = spark.createDataFrame([("1", "a"), (None, "b")], "key string, value string")
    write_topic(df, topic)
    write_topic_batch(df, topic, 7, "/made-up/checkpoint")
    write_topic_batch(df, topic, 7, "/made-up/checkpoint")  # a replayed batch is not written again
    rows = as_text(read_topic(spark, topic)).collect()
    assert len(rows) == 4 and {r.topic for r in rows} == {"flight"}
    assert sorted((r.key or "", r.value) for r in rows) == [("", "b"), ("", "b"), ("1", "a"), ("1", "a")]


def test_two_streams_write_to_one_topic_and_old_files_are_read(spark, scratch_dir):
    source, sink = FileTopic(f"{scratch_dir}/in", "t"), FileTopic(f"{scratch_dir}/out", "t")
    for n in range(2):
        write_topic(spark.createDataFrame([(str(n), "v")], "key string, value string"), source)
    old = next(str(f) for f in Path(source.path).glob("*.parquet"))
    os.utime(old, (time.time() - 30 * 86400,) * 2)
    for n in range(2):
        stream_to_topic(read_topic_stream(spark, source, max_per_trigger=1), sink, f"{scratch_dir}/c{n}").awaitTermination()
    assert sorted(r.key for r in as_text(read_topic(spark, sink)).collect()) == ["0", "0", "1", "1"]


def test_offsets_go_on_from_write_to_write(spark, scratch_dir):
    topic = FileTopic(f"{scratch_dir}/t", "t")
    for n in range(3):
        rows = spark.range(10).selectExpr(f"'{n}' AS key", "CAST(id AS STRING) AS value").repartition(3)
        write_topic(rows, topic) if n % 2 else write_topic_batch(rows, topic, 0, f"/made-up/{n}")
    got = sorted((r.partition, r.offset, r.key) for r in as_text(read_topic(spark, topic)).collect())
    assert len({r[:2] for r in got}) == 30
    for partition in range(3):
        keys = [key for p, _, key in got if p == partition]
        assert keys == sorted(keys) and set(keys) == {"0", "1", "2"}


def test_appended_rows_are_published_once(spark, scratch_dir):
    from tarmac.plans.streams import publish_appended
    from tarmac.schemas import FLIGHT_TABLE_SCHEMA

    topic, table = FileTopic(f"{scratch_dir}/t", "t"), f"{scratch_dir}/flights"
    for numbers in ([5, 5], [1, 5], []):
        rows = [(n, *[None] * (len(FLIGHT_TABLE_SCHEMA) - 1)) for n in numbers]
        spark.createDataFrame(rows, FLIGHT_TABLE_SCHEMA).write.mode("append").parquet(table)
        publish_appended(spark, table, topic, f"{scratch_dir}/c")
        publish_appended(spark, table, topic, f"{scratch_dir}/c")
    assert sorted(r.key for r in as_text(read_topic(spark, topic)).collect()) == ["1", "5", "5", "5"]
