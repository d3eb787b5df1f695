"""Schemas, column orders and the status vocabulary shared by every module.

Column names are lower case throughout; the CSV export uses the mixed-case
names of ``CSV_COLUMN_NAMES`` and a leading, unnamed row-number column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 29 columns of a flight record, in export order, as (name, Spark type).
FLIGHT_COLUMNS: list[tuple[str, T.DataType]] = [
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("dayofmonth", T.IntegerType()),
    ("dayofweek", T.IntegerType()),
    ("deptime", T.DoubleType()),
    ("crsdeptime", T.IntegerType()),
    ("arrtime", T.DoubleType()),
    ("crsarrtime", T.IntegerType()),
    ("uniquecarrier", T.StringType()),
    ("flightnum", T.IntegerType()),
    ("tailnum", T.StringType()),
    ("actualelapsedtime", T.DoubleType()),
    ("crselapsedtime", T.DoubleType()),
    ("airtime", T.DoubleType()),
    ("arrdelay", T.DoubleType()),
    ("depdelay", T.DoubleType()),
    ("origin", T.StringType()),
    ("dest", T.StringType()),
    ("distance", T.IntegerType()),
    ("taxiin", T.DoubleType()),
    ("taxiout", T.DoubleType()),
    ("cancelled", T.IntegerType()),
    ("cancellationcode", T.StringType()),
    ("diverted", T.IntegerType()),
    ("carrierdelay", T.DoubleType()),
    ("weatherdelay", T.DoubleType()),
    ("nasdelay", T.DoubleType()),
    ("securitydelay", T.DoubleType()),
    ("lateaircraftdelay", T.DoubleType()),
]

# Header names of the CSV export, in the same order as FLIGHT_COLUMNS.
CSV_COLUMN_NAMES: list[str] = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime", "ArrTime",
    "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum", "ActualElapsedTime",
    "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay", "Origin", "Dest", "Distance",
    "TaxiIn", "TaxiOut", "Cancelled", "CancellationCode", "Diverted", "CarrierDelay",
    "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]

FLIGHT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FLIGHT_COLUMNS])

# The stored flight table keeps the export's row number as ``source_row``.
SOURCE_ROW = "source_row"
FLIGHT_TABLE_SCHEMA = T.StructType(
    [T.StructField(SOURCE_ROW, T.LongType(), True)] + list(FLIGHT_SCHEMA.fields)
)

# The nine fields known before departure: the model's inputs and the message body.
SCHEDULE_FIELDS: list[str] = [
    "year", "month", "dayofmonth", "crsdeptime", "crsarrtime",
    "uniquecarrier", "origin", "dest", "distance",
]
SCHEDULE_SCHEMA = T.StructType([FLIGHT_SCHEMA[n] for n in SCHEDULE_FIELDS])

# Category columns indexed by the model, and the features in model order.
CATEGORY_COLUMNS: list[str] = ["uniquecarrier", "origin", "dest"]
FEATURE_COLUMNS: list[str] = [
    "year", "month", "dayofmonth", "crsdeptime", "crsarrtime",
    "uniquecarrier_index", "origin_index", "dest_index", "distance",
]

# Display text of each status class 0..3, as published on the prediction topic.
STATUS_TEXTS: list[str] = ["On Time", "Delayed > 15 Mins", "Delayed > 60 Mins", "Cancel or Diverted"]

# Per-group count columns and the status text each one counts, in output order.
STATUS_COUNT_COLUMNS: list[tuple[str, str]] = [
    ("ontime_count", "On Time"),
    ("delayed_60_count", "Delayed > 60 Mins"),
    ("delayed_15_count", "Delayed > 15 Mins"),
    ("cancel_diverted_count", "Cancel or Diverted"),
]

# A prediction message: the schedule plus the status text.
PREDICTION_SCHEMA = T.StructType(
    list(SCHEDULE_SCHEMA.fields) + [T.StructField("predict", T.StringType(), True)]
)

# Columns a topic carries, as a Kafka source delivers them.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

ROUTE_KEYS: list[str] = ["origin", "dest"]
ROUTE_COUNT_COLUMNS: list[str] = ["origin", "dest", "flight_count"] + [c for c, _ in STATUS_COUNT_COLUMNS]
