"""Per-route counts of predicted status for each hour, late messages included.

Messages count towards the hour in which they were produced. The state holds
the counts of hours that are still open: an hour closes, and its state goes,
once the watermark has passed its end. Spark would discard messages that are
later than that. Here they open their hour anew for a moment, and what is
counted then comes on top of what was counted before. So each update names the
count it belongs to, by the message that opened it (``since``). Within one count
numbers only grow; the total of an hour is the sum of its counts' last numbers.

Tasks add up their own messages before the shuffle, so a route with a large part
of all messages arrives at its state as a few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from tarmac.functions.messages import decode_messages, encode_json
from tarmac.schemas import ROUTE_COUNT_COLUMNS, ROUTE_KEYS, STATUS_COUNT_COLUMNS
from tarmac.sources.topics import Topic, read_topic, read_topic_stream, stream_to_topic
from tarmac.streaming.route_counts import ROUTE_MESSAGE_SCHEMA, STATE_PARTITIONS

#: How long an hour stays open after the newest message's time has passed it.
WATERMARK_DELAY = "6 hours"

_KEYS = ["hour", *ROUTE_KEYS]
_COUNTS = ROUTE_COUNT_COLUMNS[2:]
_LONG = T.LongType()
#: An update: the hour's start in seconds since 1970 (UTC), the route, and one count so far.
UPDATE_SCHEMA = T.StructType([T.StructField("hour", _LONG), *(T.StructField(k, T.StringType()) for k in ROUTE_KEYS), *(T.StructField(c, _LONG) for c in ["since", *_COUNTS])])


#: The counts of an open hour's routes, as one Arrow stream: a task reads and writes its state once per hour, not per route.
_STATE_SCHEMA = T.StructType([T.StructField("routes", T.BinaryType())])


def _sums(rows: pa.Table, keys: list[str], since: str) -> pa.Table:
    """One row per key; ``since`` says which of its rows names the count."""
    sums = rows.group_by(keys, use_threads=False).aggregate([("since", since), *((c, "sum") for c in _COUNTS)])
    return sums.select([*keys, f"since_{since}", *(f"{c}_sum" for c in _COUNTS)]).rename_columns([*keys, "since", *_COUNTS])


class _OpenHour(StatefulProcessor):
    """The counts of all routes in one hour, kept until the watermark passes the hour's end."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.routes = handle.getValueState("routes", _STATE_SCHEMA)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        schema = pa.schema([*((k, pa.string()) for k in ROUTE_KEYS), *((c, pa.int64()) for c in ["since", *_COUNTS])])
        new = _sums(pa.concat_tables(_sums(pa.Table.from_pandas(r[schema.names], schema, preserve_index=False), ROUTE_KEYS, "min") for r in rows),
                    ROUTE_KEYS, "min")
        counts = new
        if self.routes.exists():
            old = pa.ipc.open_stream(self.routes.get()[0]).read_all()
            counts = _sums(pa.concat_tables([old, new]), ROUTE_KEYS, "first")
        elif key[0] is not None:
            self.handle.registerTimer((key[0] + 3600) * 1000)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, counts.schema) as stream:
            stream.write_table(counts)
        self.routes.update((sink.getvalue().to_pybytes(),))
        changed = set(zip(*(new[k].to_pylist() for k in ROUTE_KEYS)))
        routes = zip(*(counts[k].to_pylist() for k in ROUTE_KEYS))
        out = counts.filter(pa.array([route in changed for route in routes])).to_pandas()
        out.insert(0, "hour", key[0])
        yield out

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.routes.clear()
        yield from ()

    def close(self) -> None:
        pass


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per hour and route for each Arrow batch."""
    for batch in batches:
        yield from _sums(pa.Table.from_batches([batch]), _KEYS, "min").to_batches()


def hourly_updates(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """The counts that each micro-batch of prediction messages changes, as rows of :data:`UPDATE_SCHEMA`."""
    decoded = decode_messages(messages.withWatermark("timestamp", delay), ROUTE_MESSAGE_SCHEMA, keep=["timestamp", "partition", "offset"])
    hour = (F.floor(F.unix_seconds("timestamp") / 3600) * 3600).cast("bigint")
    counts = [F.col("origin").isNotNull(), *(F.coalesce(F.col("predict") == text, F.lit(False)) for _, text in STATUS_COUNT_COLUMNS)]
    since = F.shiftrightunsigned(F.xxhash64("partition", "offset"), 12)  # 52 bits: JSON numbers hold them exactly
    # The event time itself is left behind here, so that Spark does not discard late rows.
    rows = decoded.select(hour.alias("hour"), *ROUTE_KEYS, since.alias("since"),
                          *(c.cast("bigint").alias(name) for c, name in zip(counts, _COUNTS)))
    return (rows.mapInArrow(_add_up, UPDATE_SCHEMA).groupBy("hour")
            .transformWithStateInPandas(_OpenHour(), UPDATE_SCHEMA, outputMode="Update", timeMode="EventTime"))


def start_hourly_monitor(spark: SparkSession, source: Topic, sink: Topic, checkpoint: str, delay: str = WATERMARK_DELAY,
                         max_per_trigger: int | None = None, available_now: bool = True, processing_time: str | None = None,
                         state_partitions: int = STATE_PARTITIONS) -> StreamingQuery:
    """Start counting ``source`` by hour into ``sink``; state and progress are kept in ``checkpoint``.

    ``delay`` only decides how long state is kept, not what is counted.
    """
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    own.conf.set("spark.sql.streaming.stateStore.providerClass", "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    updates = hourly_updates(read_topic_stream(own, source, max_per_trigger), delay)
    messages = updates.select(F.to_json(F.struct(*_KEYS)).alias("key"), encode_json(UPDATE_SCHEMA.names).alias("value"))
    return stream_to_topic(messages, sink, checkpoint, mode="update", available_now=available_now, processing_time=processing_time)


def latest_hourly_counts(spark: SparkSession, sink: Topic) -> DataFrame:
    """Current totals per hour and route from the update topic, whatever the order of its messages."""
    updates = decode_messages(read_topic(spark, sink), UPDATE_SCHEMA)
    last = updates.groupBy(*_KEYS, "since").agg(*(F.max(c).alias(c) for c in _COUNTS))
    return last.groupBy(*_KEYS).agg(*(F.sum(c).alias(c) for c in _COUNTS)).withColumn("hour", F.timestamp_seconds("hour"))
