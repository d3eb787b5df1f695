"""Message topics with two interchangeable backends.

* :class:`KafkaTopic` - a Kafka topic through Spark's Kafka connector
  (``spark-sql-kafka``; the connector jar must be on the classpath).
* :class:`FileTopic` - a folder of Parquet files with Kafka's columns
  (``key``, ``value``, ``topic``, ``partition``, ``offset``, ``timestamp``, ...):
  a replayable archive of a topic, and a topic where no broker exists.

Readers return Kafka's column layout for both, so every operator downstream
is backend-agnostic. Stream writers go through ``foreachBatch`` for file
topics: each micro-batch lands in its own ``stream=<id>/batch=<id>`` folder,
where the stream is named after its checkpoint, so several streams can write to
one topic. A batch replayed after a failure finds its committed attempt and is
not written again. The Kafka sink is at-least-once. (partition, offset) is unique
in a file topic, and later writes to a partition have higher offsets.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.schemas import TOPIC_SCHEMA
from tarmac.storage import is_committed


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` pass through to the connector (security,
    ``failOnDataLoss``, ...); ``starting_offsets`` applies to new queries only,
    since a restarted query resumes from its checkpoint."""

    servers: str
    name: str
    options: dict = field(default_factory=dict)
    starting_offsets: str = "earliest"

    def reader_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.servers, "subscribe": self.name,
                "startingOffsets": self.starting_offsets, **self.options}

    def writer_options(self) -> dict:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name, **self.options}


@dataclass(frozen=True)
class FileTopic:
    """A topic kept as Parquet files under ``path`` (a folder, or one file)."""

    path: str
    name: str = ""


Topic = KafkaTopic | FileTopic


def _binary(c: str) -> Column:
    return F.col(c).cast("binary")


# ------------------------------------------------------------------- reading

def read_topic(spark: SparkSession, topic: Topic) -> DataFrame:
    """Everything on the topic, earliest to latest offset, as a batch."""
    if isinstance(topic, KafkaTopic):
        return (spark.read.format("kafka").options(**topic.reader_options())
                .option("endingOffsets", "latest").load())
    return spark.read.option("recursiveFileLookup", "true").parquet(topic.path)


# Default micro-batch bounds. Starting from the earliest offset of a long
# topic would otherwise put the whole backlog into the first micro-batch; with
# a bound the backlog is worked off in batches of this size (all of it, also
# under availableNow), and a failed batch repeats only its own share.
DEFAULT_MAX_OFFSETS_PER_TRIGGER = 10_000_000
DEFAULT_MAX_FILES_PER_TRIGGER = 1_000

# Spark skips files dated long before the newest one it has seen; an archive
# must deliver them too, however late they are added.
MAX_FILE_AGE = "365000d"


def read_topic_stream(spark: SparkSession, topic: Topic, max_per_trigger: int | None = None,
                      schema=None) -> DataFrame:
    """Subscribe from the earliest offset (or a Kafka topic's ``starting_offsets``).

    ``max_per_trigger`` bounds a micro-batch: offsets for Kafka, files for a
    file topic (defaults above). A file topic's schema is taken from its
    files unless given.
    """
    if isinstance(topic, KafkaTopic):
        limit = max_per_trigger or DEFAULT_MAX_OFFSETS_PER_TRIGGER
        return (spark.readStream.format("kafka").options(**topic.reader_options())
                .option("maxOffsetsPerTrigger", str(limit)).load())
    if schema is None:
        schema = read_topic(spark, topic).schema
    limit = max_per_trigger or DEFAULT_MAX_FILES_PER_TRIGGER
    return (spark.readStream.schema(schema).option("recursiveFileLookup", "true")
            .option("maxFileAge", MAX_FILE_AGE)
            .option("maxFilesPerTrigger", str(limit)).parquet(topic.path))


def as_text(df: DataFrame) -> DataFrame:
    """Key and value decoded from UTF-8 bytes to text; other columns kept."""
    return df.withColumn("key", F.col("key").cast("string")).withColumn("value", F.col("value").cast("string"))


# ------------------------------------------------------------------- writing

#: Bits of an offset that count the messages of one write to a partition; the others number the write.
_WRITE_BITS = 33


def _claim_write(spark: SparkSession, topic: FileTopic) -> int:
    """The number of a new write to the topic, above those of all writes before it.

    A number belongs to the writer that creates its empty file, so writers side by
    side get different ones. Writes that fail leave a gap in the offsets.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(f"{topic.path.rstrip('/')}/_writes")
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(folder)
    number = max((int(f.getPath().getName()) for f in fs.listStatus(folder)), default=-1) + 1
    while not fs.createNewFile(hadoop.Path(folder, str(number))):
        number += 1
    return number


def _file_rows(df: DataFrame, topic: FileTopic) -> DataFrame:
    """Messages in the file layout: Kafka's columns. Within a partition, offsets are
    above those of all earlier writes."""
    first = _claim_write(df.sparkSession, topic) << _WRITE_BITS
    return df.select(
        _binary("key").alias("key"), _binary("value").alias("value"),
        F.lit(topic.name).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _WRITE_BITS) - 1)) + F.lit(first)).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_topic(df: DataFrame, topic: Topic) -> None:
    """Publish ``key`` (text or bytes, may be NULL) and ``value`` rows as a batch.

    No pacing: every partition sends its rows as fast as the sink takes them.
    """
    if isinstance(topic, KafkaTopic):
        df.select(_binary("key").alias("key"), _binary("value").alias("value")) \
            .write.format("kafka").options(**topic.writer_options()).save()
        return
    _file_rows(df, topic).write.mode("append").parquet(topic.path)


def write_batch_once(df: DataFrame, folder: str) -> None:
    """Write ``df`` into ``folder`` unless an earlier attempt already committed it.

    A micro-batch replayed after a failure or restart finds the ``_SUCCESS``
    marker of its committed attempt and stores nothing, but still runs, so that
    a stateful stream commits its state. An attempt that failed before
    committing left no visible files, so the retry appends normally. Nothing is
    ever deleted.
    """
    if is_committed(df.sparkSession, folder):
        df.write.format("noop").mode("overwrite").save()
        return
    df.write.mode("append").parquet(folder)


def batch_folder(path: str, checkpoint: str, batch_id: int) -> str:
    """Where the stream with this checkpoint puts a micro-batch under ``path``."""
    stream = hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{path.rstrip('/')}/stream={stream}/batch={batch_id}"


def write_topic_batch(df: DataFrame, topic: Topic, batch_id: int, checkpoint: str) -> None:
    """One micro-batch of the stream with this ``checkpoint``: written once for file topics."""
    if isinstance(topic, KafkaTopic):
        write_topic(df, topic)
        return
    write_batch_once(_file_rows(df, topic).withColumn("batch", F.lit(batch_id).cast("long")),
                     batch_folder(topic.path, checkpoint, batch_id))


def stream_to_topic(df: DataFrame, topic: Topic, checkpoint: str, mode: str = "append",
                    available_now: bool = True, processing_time: str | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Start a stream writing ``key``/``value`` rows to ``topic``.

    ``mode`` is ``append`` for stateless streams or ``update`` for running
    aggregates. Progress (and any state) is kept under ``checkpoint``; a
    restart with the same checkpoint resumes where the last run stopped.
    """
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=available_now)
    if isinstance(topic, KafkaTopic):
        return w.format("kafka").options(**topic.writer_options()).start()
    return w.foreachBatch(lambda batch, batch_id: write_topic_batch(batch, topic, batch_id, checkpoint)).start()


def write_console(df: DataFrame, mode: str = "update", checkpoint: str | None = None) -> StreamingQuery:
    """Print each micro-batch's changed rows (for watching a stream by eye)."""
    w = df.writeStream.outputMode(mode).format("console").option("truncate", "false")
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()


__all__ = [
    "KafkaTopic", "FileTopic", "Topic", "TOPIC_SCHEMA", "read_topic", "read_topic_stream", "as_text",
    "write_topic", "write_topic_batch", "write_batch_once", "stream_to_topic", "write_console",
]
