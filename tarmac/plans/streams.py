"""Streaming jobs: score flight messages, monitor route counts, run the chain.

Each job starts a Structured Streaming query with its own checkpoint under the
shared folder, drives it to the end of its input (``availableNow``) and
returns what it published, read back from the output topic. On a live topic
the same functions run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tarmac.functions.messages import decode_messages
from tarmac.operators.evaluate import monthly_outcomes
from tarmac.plans.messaging import _decode_ctes, publish, schedule_messages
from tarmac.plans.modeling import obtain_status_model
from tarmac.schemas import PREDICTION_SCHEMA, SCHEDULE_FIELDS
from tarmac.sources.tables import FLIGHT_TOPIC, PREDICTION_ARRIVALS, PREDICTION_TOPIC, flights, table_path
from tarmac.sources.topics import DEFAULT_MAX_FILES_PER_TRIGGER, MAX_FILE_AGE, FileTopic, Topic, read_topic, stream_to_topic
from tarmac.storage import work_dir
from tarmac.streaming import hourly_counts as HC
from tarmac.streaming import route_counts as RC
from tarmac.streaming.route_counts import ROUTE_MESSAGE_SCHEMA
from tarmac.streaming.scoring import start_stream_scoring


def run_route_monitor(spark: SparkSession, source: Topic, sink: Topic, checkpoint: str,
                      max_per_trigger: int | None = None) -> None:
    """Run the route monitor until ``source`` is exhausted."""
    q = RC.start_route_monitor(spark, source, sink, checkpoint, max_per_trigger)
    q.awaitTermination()


def run_stream_scoring(spark: SparkSession, model: PipelineModel, source: Topic, sink: Topic,
                       rejects: str, checkpoint: str, max_per_trigger: int | None = None) -> None:
    """Score ``source`` into ``sink`` until the source is exhausted."""
    q = start_stream_scoring(spark, model, source, sink, rejects, checkpoint, max_per_trigger)
    q.awaitTermination()


def decode_predictions(spark: SparkSession, topic: Topic) -> DataFrame:
    """Published predictions: key as text, the nine fields and ``predict``."""
    return decode_messages(read_topic(spark, topic), PREDICTION_SCHEMA, key="key")


# ---------------------------------------------------------------- publish

def publish_appended(spark: SparkSession, table: str, topic: Topic, checkpoint: str) -> None:
    """Publish the schedules of all flights that were appended to the Parquet folder
    ``table`` since the last run with this ``checkpoint``; what a row holds does not matter.

    The table's files are read as a stream, so progress is kept with the topic's
    batches: a run repeated after a failure skips no row.
    """
    appended = (spark.readStream.schema(spark.read.parquet(table).schema).option("maxFileAge", MAX_FILE_AGE)
                .option("maxFilesPerTrigger", str(DEFAULT_MAX_FILES_PER_TRIGGER)).parquet(table))
    stream_to_topic(schedule_messages(appended), topic, checkpoint).awaitTermination()


# ---------------------------------------------------------------- monitor

def _monitor(spark: SparkSession, root: str, max_per_trigger: int | None = None) -> FileTopic:
    base = work_dir(spark, "route-monitor")
    sink = FileTopic(f"{base}/route-counts", "origin_dest_count")
    run_route_monitor(spark, FileTopic(table_path(root, PREDICTION_TOPIC)), sink, f"{base}/checkpoint",
                      max_per_trigger)
    return sink


def monitor_route_counts(spark: SparkSession, root: str) -> DataFrame:
    """Final per-route totals of the running route counts over the prediction topic."""
    return RC.latest_route_counts(spark, _monitor(spark, root))


def latest_route_counts_from_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Current per-route totals rebuilt from the route-count update topic alone,
    whatever the order of its updates."""
    return RC.latest_route_counts(spark, _monitor(spark, root))


def route_update_log(spark: SparkSession, root: str) -> DataFrame:
    """Every cumulative update the route monitor published, by micro-batch."""
    return RC.route_update_log(spark, _monitor(spark, root))


ROUTE_COUNTS_BY_HOUR_SQL = "WITH" + _decode_ctes("prediction_arrivals", ROUTE_MESSAGE_SCHEMA) + """
SELECT date_trunc('hour', timestamp) AS hour, origin, dest, count(origin) AS flight_count,
       count(*) FILTER (WHERE predict = 'On Time') AS ontime_count,
       count(*) FILTER (WHERE predict = 'Delayed > 60 Mins') AS delayed_60_count,
       count(*) FILTER (WHERE predict = 'Delayed > 15 Mins') AS delayed_15_count,
       count(*) FILTER (WHERE predict = 'Cancel or Diverted') AS cancel_diverted_count
FROM dec GROUP BY ALL
"""


def route_counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Final per-route totals for each hour in which predictions were produced, late ones included."""
    base = work_dir(spark, "hourly-monitor")
    sink = FileTopic(f"{base}/hourly-counts", "hourly_route_count")
    HC.start_hourly_monitor(spark, FileTopic(table_path(root, PREDICTION_ARRIVALS)), sink, f"{base}/checkpoint").awaitTermination()
    return HC.latest_hourly_counts(spark, sink)


# ---------------------------------------------------------------- scoring

def score_topic(spark: SparkSession, model: PipelineModel, source: Topic, base: str,
                max_per_trigger: int | None = None) -> FileTopic:
    sink = FileTopic(f"{base}/predictions", "flight-prediction")
    run_stream_scoring(spark, model, source, sink, f"{base}/rejects", f"{base}/checkpoint",
                       max_per_trigger)
    return sink


def score_flight_stream(spark: SparkSession, root: str) -> DataFrame:
    """Predictions published for the flight-schedule topic, under the input keys."""
    model = obtain_status_model(spark, root)
    sink = score_topic(spark, model, FileTopic(table_path(root, FLIGHT_TOPIC)),
                       work_dir(spark, "stream-scoring"))
    return decode_predictions(spark, sink).select("key", *SCHEDULE_FIELDS, "predict")


def track_outcomes(spark: SparkSession, predictions: Topic, flights_df: DataFrame) -> DataFrame:
    """Per month, how often the predictions published so far were right, by the flights known so far."""
    return monthly_outcomes(decode_predictions(spark, predictions), flights_df)


# ------------------------------------------------------------------ chain

def chain_publish_score_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Publish the flight table, score the messages as a stream, count the
    predictions per route as a stream, and return the monitor's final state.

    Each stage reads the previous stage's topic as a stream and keeps its own
    checkpoint, so any stage can be restarted on its own.
    """
    base = work_dir(spark, "chain")
    schedule = FileTopic(f"{base}/flight", "flight")
    publish(flights(spark, root), schedule)
    model = obtain_status_model(spark, root)
    predictions = score_topic(spark, model, schedule, f"{base}/scoring")
    counts = FileTopic(f"{base}/route-counts", "origin_dest_count")
    run_route_monitor(spark, predictions, counts, f"{base}/monitor-checkpoint")
    return RC.latest_route_counts(spark, counts)


__all__ = [
    "monitor_route_counts", "latest_route_counts_from_changelog", "route_update_log",
    "score_flight_stream", "chain_publish_score_monitor", "score_topic", "run_route_monitor",
    "run_stream_scoring", "decode_predictions", "track_outcomes",
]
