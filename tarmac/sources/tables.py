"""Named Parquet tables in a folder: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLIGHT_RECORDS = "flight_records"
FLIGHT_CSV_LINES = "flight_csv_lines"
FLIGHT_TOPIC = "flight_topic"
PREDICTION_TOPIC = "prediction_topic"
PREDICTION_ARRIVALS = "prediction_arrivals"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(root, name))


def flights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLIGHT_RECORDS)
