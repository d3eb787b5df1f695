"""Scoring flight-schedule messages as they arrive.

The saved pipeline is loaded once when the query starts; each micro-batch is
decoded, split into accepted messages (all nine schedule fields present) and
rejects, and the accepted ones are scored with the same pipeline that scores
tables, so a message gets the class its row would get in a batch. Predictions
go to the prediction topic under the input message's key; rejects keep their
key and raw value for inspection, so one bad message never stops the stream.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.messages import decode_messages, encode_json
from tarmac.operators.model import score
from tarmac.operators.prepare import schedule_complete
from tarmac.schemas import SCHEDULE_FIELDS, SCHEDULE_SCHEMA
from tarmac.sources.topics import Topic, batch_folder, read_topic_stream, write_batch_once, write_topic_batch

_TOPIC_COLUMNS = ("partition", "offset")


def decode_schedule_messages(messages: DataFrame) -> DataFrame:
    """Topic position, key as text, raw value as text and the nine decoded fields."""
    keep = [c for c in _TOPIC_COLUMNS if c in messages.columns]
    with_raw = messages.withColumn("raw_value", F.col("value").cast("string"))
    return decode_messages(with_raw, SCHEDULE_SCHEMA, keep=keep + ["raw_value"], key="key")


def accepted_flag():
    """A decoded message can be scored when all nine schedule fields are present."""
    return schedule_complete()


def split_messages(decoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted (complete) messages and rejects (NULL, not JSON, or incomplete)."""
    flagged = decoded.withColumn("_ok", accepted_flag())
    return flagged.filter("_ok").drop("_ok"), flagged.filter(~F.col("_ok")).drop("_ok")


def score_messages(model: PipelineModel, accepted: DataFrame) -> DataFrame:
    """Key, the nine fields and the predicted status text of accepted messages."""
    return score(model, accepted, keep=["key"]).drop("prediction")


def prediction_messages(scored: DataFrame) -> DataFrame:
    """Predictions as messages keyed like their input; NULL fields omitted."""
    return scored.select("key", encode_json(SCHEDULE_FIELDS + ["predict"]).alias("value"))


def score_batch(model: PipelineModel, batch: DataFrame, batch_id: int, sink: Topic, rejects: str, checkpoint: str) -> None:
    """One micro-batch: write predictions and rejects.

    Each of the two writes decodes the messages as it reads them. Decoded messages are
    several times larger than stored ones, so tasks do not hold them between the writes.
    """
    accepted, rejected = split_messages(decode_schedule_messages(batch))
    write_topic_batch(prediction_messages(score_messages(model, accepted)), sink, batch_id, checkpoint)
    write_batch_once(rejected.select(*[c for c in _TOPIC_COLUMNS if c in rejected.columns], "key",
                                     F.col("raw_value").alias("value")),
                     batch_folder(rejects, checkpoint, batch_id))


def start_stream_scoring(spark: SparkSession, model: PipelineModel, source: Topic, sink: Topic,
                         rejects: str, checkpoint: str, max_per_trigger: int | None = None,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start scoring ``source`` into ``sink``; progress is kept in ``checkpoint``."""
    messages = read_topic_stream(spark, source, max_per_trigger)
    w = messages.writeStream.option("checkpointLocation", checkpoint)
    w = w.trigger(processingTime=processing_time) if processing_time else w.trigger(availableNow=available_now)
    return w.foreachBatch(lambda b, i: score_batch(model, b, i, sink, rejects, checkpoint)).start()
