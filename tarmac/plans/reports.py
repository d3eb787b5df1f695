"""Reports over the flight table: inspection, labels, splits and status counts.

Each report takes ``(spark, root)``, where ``root`` is the folder holding
``flight_records.parquet``, and returns a lazy DataFrame. The ``*_SQL``
constants state the same results as SQL over a ``flight_records`` view; the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.messages import row_digest
from tarmac.functions.split import keyed_split_expr
from tarmac.functions.status import LATE_POSITIVE_SIGN, NEGATIVE_DELAY_SIGN, status_expr
from tarmac.operators import counts as C
from tarmac.operators import evaluate as E
from tarmac.operators import profile as P
from tarmac.operators import sketches as S
from tarmac.operators.history import HISTORY_COLUMNS, with_delay_history
from tarmac.operators.prepare import label_status, training_table, with_split
from tarmac.schemas import FLIGHT_TABLE_SCHEMA, SCHEDULE_FIELDS, SOURCE_ROW
from tarmac.sources.tables import flights

# --------------------------------------------------------------------------
# SQL statement of the labels, shared by the result SQL below: both rules,
# with NaN delays turned into NULL so that they meet no condition.
LABELLED_FLIGHTS_SQL = """
WITH f AS (
  SELECT *,
         CASE WHEN isnan(arrdelay) THEN NULL ELSE arrdelay END AS ad_,
         CASE WHEN isnan(depdelay) THEN NULL ELSE depdelay END AS dd_
  FROM flight_records
), l AS (
  SELECT *,
         CAST(CASE WHEN cancelled = 1 OR diverted = 1 THEN 3
                   WHEN ad_ <= -60 OR dd_ <= -60 THEN 2
                   WHEN ad_ <= -15 OR dd_ <= -15 THEN 1 ELSE 0 END AS INTEGER) AS ref_status,
         CAST(CASE WHEN cancelled = 1 OR diverted = 1 THEN 3
                   WHEN ad_ >= 60 OR dd_ >= 60 THEN 2
                   WHEN ad_ >= 15 OR dd_ >= 15 THEN 1 ELSE 0 END AS INTEGER) AS late_status
  FROM f
), cleaned AS (
  SELECT *, substr(md5('42:' || CAST(source_row AS VARCHAR)), 1, 4) < 'cccd' AS is_train
  FROM l
  WHERE year IS NOT NULL AND month IS NOT NULL AND dayofmonth IS NOT NULL
    AND crsdeptime IS NOT NULL AND crsarrtime IS NOT NULL AND uniquecarrier IS NOT NULL
    AND origin IS NOT NULL AND dest IS NOT NULL AND distance IS NOT NULL
)
"""

_COUNT_COLUMNS_SQL = """
       count(*) FILTER (WHERE late_status = 0) AS ontime_count,
       count(*) FILTER (WHERE late_status = 2) AS delayed_60_count,
       count(*) FILTER (WHERE late_status = 1) AS delayed_15_count,
       count(*) FILTER (WHERE late_status = 3) AS cancel_diverted_count
"""


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return flights(spark, root)


# ---------------------------------------------------------------- inspection

FLIGHT_ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM flight_records"


def flight_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the flight table, repeats and NULL-laden rows included."""
    return P.row_count(_flights(spark, root))


FLIGHT_PREVIEW_SQL = "SELECT * FROM flight_records ORDER BY source_row LIMIT 20"


def flight_preview(spark: SparkSession, root: str) -> DataFrame:
    """The twenty rows with the smallest source row number, in that order."""
    return P.preview(_flights(spark, root), 20, order_by=[SOURCE_ROW])


FLIGHT_SCHEMA_REPORT_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, lower(column_name) AS column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
                      ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'flight_records'
"""


def flight_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns of the flight table with their SQL type names."""
    return P.schema_report(_flights(spark, root), spark)


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE \"{f.name}\" IS NULL) AS missing_values "
    f"FROM flight_records"
    for f in FLIGHT_TABLE_SCHEMA.fields
)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL count of every column of the raw table, before any cleaning."""
    return P.null_profile(_flights(spark, root))


# -------------------------------------------------------------------- labels

LABEL_STATUS_SQL = LABELLED_FLIGHTS_SQL + """
SELECT source_row, arrdelay, depdelay, cancelled, diverted, ref_status AS status FROM l
"""

LABEL_STATUS_LATE_POSITIVE_SQL = LABELLED_FLIGHTS_SQL + """
SELECT source_row, arrdelay, depdelay, cancelled, diverted, late_status AS status FROM l
"""


def _labels(spark: SparkSession, root: str, sign: int) -> DataFrame:
    cols = [SOURCE_ROW, "arrdelay", "depdelay", "cancelled", "diverted"]
    return label_status(_flights(spark, root).select(*cols), sign)


def label_status_report(spark: SparkSession, root: str) -> DataFrame:
    """Status per flight with the default rule: negative delays count as delayed."""
    return _labels(spark, root, NEGATIVE_DELAY_SIGN)


def label_status_late_positive(spark: SparkSession, root: str) -> DataFrame:
    """Status per flight with positive delays meaning late."""
    return _labels(spark, root, LATE_POSITIVE_SIGN)


TRAINING_TABLE_SQL = LABELLED_FLIGHTS_SQL + """
SELECT year, month, dayofmonth, crsdeptime, crsarrtime, uniquecarrier, origin, dest, distance,
       ref_status AS status
FROM cleaned
"""


def training_table_report(spark: SparkSession, root: str) -> DataFrame:
    """The model's training table: label, keep schedule and label, drop incomplete rows."""
    return training_table(_flights(spark, root), NEGATIVE_DELAY_SIGN)


STATUS_DISTRIBUTION_SQL = LABELLED_FLIGHTS_SQL + """
SELECT CAST(k.s AS INTEGER) AS status,
       (SELECT count(*) FROM l WHERE ref_status = k.s) AS reference_rows,
       (SELECT count(*) FROM l WHERE late_status = k.s) AS late_positive_rows
FROM (SELECT CAST(range AS INTEGER) AS s FROM range(4)) k
"""


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per status class under both delay conventions, all four classes present.

    One scan with eight conditional counts, unpivoted to four rows.
    """
    f = _flights(spark, root)
    ref, late = status_expr(NEGATIVE_DELAY_SIGN), status_expr(LATE_POSITIVE_SIGN)
    labelled = f.select(ref.alias("r"), late.alias("p"))
    aggs = []
    for k in range(4):
        aggs += [F.count_if(F.col("r") == k).cast("long").alias(f"r{k}"),
                 F.count_if(F.col("p") == k).cast("long").alias(f"p{k}")]
    wide = labelled.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(k).alias("status"), F.col(f"r{k}").alias("reference_rows"),
                 F.col(f"p{k}").alias("late_positive_rows")) for k in range(4)
    ])
    return wide.select(F.inline(rows))


DELAY_SIGN_CROSSTAB_SQL = LABELLED_FLIGHTS_SQL + """
SELECT ref_status AS reference_status, late_status AS late_positive_status, count(*) AS rows
FROM l GROUP BY 1, 2
"""


def delay_sign_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (reference status, late-positive status) pair that occurs."""
    f = _flights(spark, root)
    pairs = f.select(status_expr(NEGATIVE_DELAY_SIGN).alias("reference_status"),
                     status_expr(LATE_POSITIVE_SIGN).alias("late_positive_status"))
    return pairs.groupBy("reference_status", "late_positive_status").agg(
        F.count(F.lit(1)).cast("long").alias("rows"))


# -------------------------------------------------------------------- splits

KEYED_SPLIT_ASSIGNMENT_SQL = """
SELECT DISTINCT source_row, substr(md5('42:' || CAST(source_row AS VARCHAR)), 1, 4) < 'cccd' AS is_train
FROM flight_records
"""


def keyed_split_assignment(spark: SparkSession, root: str) -> DataFrame:
    """Training flag per distinct source row, a pure function of the row number."""
    rows = _flights(spark, root).select(SOURCE_ROW).distinct()
    return rows.withColumn("is_train", keyed_split_expr(SOURCE_ROW))


def cleaned_flights(spark: SparkSession, root: str, delay_sign: int = NEGATIVE_DELAY_SIGN) -> DataFrame:
    """Labelled complete rows with ``source_row`` and the ``is_train`` flag."""
    return with_split(training_table(_flights(spark, root), delay_sign, keep=[SOURCE_ROW]))


SPLIT_SUMMARY_SQL = LABELLED_FLIGHTS_SQL + """
SELECT count(*) FILTER (WHERE is_train) AS train_rows,
       count(*) FILTER (WHERE NOT is_train) AS test_rows,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE is_train))::DOUBLE / count(*) END AS train_ratio
FROM cleaned
"""


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of the training and test splits of the cleaned rows, and the training share."""
    return E.split_summary(cleaned_flights(spark, root))


TRAIN_TEST_CLASS_BALANCE_SQL = LABELLED_FLIGHTS_SQL + """
, t AS (SELECT count(*) FILTER (WHERE is_train) AS tr, count(*) FILTER (WHERE NOT is_train) AS te
        FROM cleaned)
SELECT CAST(k.s AS INTEGER) AS status,
       (SELECT count(*) FROM cleaned WHERE ref_status = k.s AND is_train) AS train_rows,
       (SELECT count(*) FROM cleaned WHERE ref_status = k.s AND NOT is_train) AS test_rows,
       CASE WHEN t.tr = 0 THEN NULL ELSE
         (SELECT count(*) FROM cleaned WHERE ref_status = k.s AND is_train)::DOUBLE / t.tr END
         AS train_share,
       CASE WHEN t.te = 0 THEN NULL ELSE
         (SELECT count(*) FROM cleaned WHERE ref_status = k.s AND NOT is_train)::DOUBLE / t.te END
         AS test_share
FROM (SELECT CAST(range AS INTEGER) AS s FROM range(4)) k, t
"""


def train_test_class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Status distribution of the training and test splits side by side."""
    return E.class_balance(cleaned_flights(spark, root))


TEST_SLICE_STATUS_1_SQL = LABELLED_FLIGHTS_SQL + """
SELECT source_row, year, month, dayofmonth, crsdeptime, crsarrtime, uniquecarrier, origin, dest,
       distance, ref_status AS status
FROM cleaned WHERE NOT is_train AND ref_status = 1
"""


def test_slice_status_1(spark: SparkSession, root: str) -> DataFrame:
    """Test-split rows labelled 1 (delayed more than 15 minutes)."""
    test = cleaned_flights(spark, root).filter(~F.col("is_train"))
    return E.with_status(test, 1).select(SOURCE_ROW, *SCHEDULE_FIELDS, "status")


REPEATED_FLIGHT_ROWS_SQL = f"""
SELECT source_row, count(*) AS copies,
       count(DISTINCT ({", ".join(f.name for f in FLIGHT_TABLE_SCHEMA.fields[1:])})) AS versions
FROM flight_records GROUP BY source_row HAVING count(*) > 1
"""


def repeated_flight_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row numbers stored more than once (appends are not de-duplicated), with
    the number of copies and of distinct versions among them (1 = exact repeats).

    Each row is reduced to a 96-bit digest of its 29 values and moved once, to
    its row number; copies and versions are both counted there.
    """
    f = _flights(spark, root)
    values = [c for c in f.columns if c != SOURCE_ROW]
    digests = f.select(SOURCE_ROW, row_digest(*values).alias("_d")).repartition(SOURCE_ROW)
    per_row = digests.groupBy(SOURCE_ROW, "_d").agg(F.count("*").alias("n")).groupBy(SOURCE_ROW).agg(
        F.sum("n").cast("long").alias("copies"), F.count("*").cast("long").alias("versions"))
    return per_row.filter(F.col("copies") > 1)


# ------------------------------------------------------------- status counts

ROUTE_STATUS_COUNTS_SQL = LABELLED_FLIGHTS_SQL + f"""
SELECT origin, dest, count(origin) AS flight_count, {_COUNT_COLUMNS_SQL}
FROM l GROUP BY origin, dest
"""

CARRIER_STATUS_COUNTS_SQL = LABELLED_FLIGHTS_SQL + f"""
SELECT uniquecarrier, count(uniquecarrier) AS flight_count, {_COUNT_COLUMNS_SQL}
FROM l GROUP BY uniquecarrier
"""

ORIGIN_STATUS_COUNTS_SQL = LABELLED_FLIGHTS_SQL + f"""
SELECT origin, count(origin) AS flight_count, {_COUNT_COLUMNS_SQL}
FROM l GROUP BY origin
"""

MONTHLY_STATUS_COUNTS_SQL = LABELLED_FLIGHTS_SQL + f"""
SELECT year, month, count(year) AS flight_count, {_COUNT_COLUMNS_SQL}
FROM l GROUP BY year, month
"""

DEPARTURE_HOUR_STATUS_COUNTS_SQL = LABELLED_FLIGHTS_SQL + f"""
, h AS (SELECT *, CAST(floor(crsdeptime / 100) AS INTEGER) AS hour FROM l)
SELECT hour, count(hour) AS flight_count, {_COUNT_COLUMNS_SQL}
FROM h GROUP BY hour
"""


def route_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per directed route: flights, and flights on time, late, very late, cancelled or diverted."""
    return C.flight_status_counts(_flights(spark, root), ["origin", "dest"])


def carrier_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Status counts per carrier code (exact strings)."""
    return C.flight_status_counts(_flights(spark, root), ["uniquecarrier"])


def origin_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Status counts per departure airport."""
    return C.flight_status_counts(_flights(spark, root), ["origin"])


def monthly_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Status counts per flight month."""
    return C.flight_status_counts(_flights(spark, root), ["year", "month"])


def departure_hour_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Status counts per scheduled departure hour (``crsdeptime`` div 100)."""
    f = _flights(spark, root).withColumn("hour", F.floor(F.col("crsdeptime") / 100).cast("int"))
    return C.flight_status_counts(f, ["hour"])


ROUTE_STATUS_SHARES_SQL = LABELLED_FLIGHTS_SQL + """
SELECT origin, dest, count(*) AS rows,
       (count(*) FILTER (WHERE late_status = 0))::DOUBLE / count(*) AS ontime_share,
       (count(*) FILTER (WHERE late_status = 1))::DOUBLE / count(*) AS delayed_15_share,
       (count(*) FILTER (WHERE late_status = 2))::DOUBLE / count(*) AS delayed_60_share,
       (count(*) FILTER (WHERE late_status = 3))::DOUBLE / count(*) AS cancel_diverted_share
FROM l WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
"""


def _known_routes(spark: SparkSession, root: str) -> DataFrame:
    # The filter reaches the Parquet scan as pushed IsNotNull predicates.
    return _flights(spark, root).filter(F.col("origin").isNotNull() & F.col("dest").isNotNull())


def route_status_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each status class per route with both airports known."""
    counts = C.flight_status_counts(_known_routes(spark, root), ["origin", "dest"])
    return C.status_shares(counts, ["origin", "dest"])


BUSIEST_ROUTES_SQL = LABELLED_FLIGHTS_SQL + f"""
, r AS (
  SELECT origin, dest, count(origin) AS flight_count, {_COUNT_COLUMNS_SQL}
  FROM l WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
)
SELECT CAST(row_number() OVER (ORDER BY flight_count DESC, origin, dest) AS INTEGER) AS rank, *
FROM r ORDER BY rank LIMIT 20
"""


def busiest_routes(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` routes with the most flights, with their status counts and rank."""
    counts = C.flight_status_counts(_known_routes(spark, root), ["origin", "dest"])
    return C.top_groups(counts, n, "flight_count", ["origin", "dest"])


# ----------------------------------------------------------- approximations

DISTINCT_TAILS_PER_ROUTE_SQL = """
SELECT origin, dest, count(*) AS rows, count(DISTINCT tailnum) AS tails
FROM flight_records WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest
"""

DISTINCT_ROUTES_PER_CARRIER_SQL = """
SELECT uniquecarrier, count(*) AS rows,
       count(DISTINCT CASE WHEN origin IS NOT NULL AND dest IS NOT NULL THEN (origin, dest) END) AS routes
FROM flight_records WHERE uniquecarrier IS NOT NULL GROUP BY uniquecarrier
"""


def approx_distinct_tails_per_route(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct aircraft per route with both airports known (exact;
    see :mod:`tarmac.operators.sketches` for why no sketch is needed here)."""
    f = _known_routes(spark, root)
    return S.distinct_per_group(f, ["origin", "dest"], "tailnum", distinct_name="tails")


def approx_distinct_routes_per_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct routes (both airports known) per carrier code, exact."""
    f = _flights(spark, root).filter(F.col("uniquecarrier").isNotNull())
    route = F.when(F.col("origin").isNotNull() & F.col("dest").isNotNull(), F.struct("origin", "dest"))
    return S.distinct_per_group(f, ["uniquecarrier"], route, distinct_name="routes")


def approx_arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of arrival delay per carrier."""
    f = _flights(spark, root).filter(F.col("uniquecarrier").isNotNull())
    return S.approx_quantiles_per_group(f, ["uniquecarrier"], "arrdelay",
                                        {"p50": 0.5, "p90": 0.9, "p99": 0.99})


# --------------------------------------------------------------- delay causes

DELAY_CAUSES = ["carrierdelay", "weatherdelay", "nasdelay", "securitydelay", "lateaircraftdelay"]

DELAY_CAUSE_MINUTES_SQL = "WITH c AS (" + " UNION ALL ".join(
    f"SELECT uniquecarrier, '{c}' AS cause, count(*) FILTER (WHERE {c} > 0 AND NOT isnan({c})) AS flights, "
    f"coalesce(sum({c}) FILTER (WHERE NOT isnan({c})), 0) AS minutes FROM flight_records GROUP BY uniquecarrier"
    for c in DELAY_CAUSES) + """)
SELECT uniquecarrier, cause, flights, minutes,
       minutes / nullif(sum(minutes) OVER (PARTITION BY uniquecarrier), 0) AS share
FROM c
"""


def delay_cause_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Flights and minutes of delay per carrier and cause, with the cause's share
    of the carrier's minutes. One aggregation with a row per carrier, then unpivoted."""
    f = _flights(spark, root).select("uniquecarrier", *[F.nanvl(c, F.lit(None).cast("double")).alias(c) for c in DELAY_CAUSES])
    wide = f.groupBy("uniquecarrier").agg(*[
        F.struct(F.lit(c).alias("cause"), F.count_if(F.col(c) > 0).alias("flights"),
                 F.coalesce(F.sum(c), F.lit(0.0)).alias("minutes")).alias(c) for c in DELAY_CAUSES])
    total = sum((F.col(f"{c}.minutes") for c in DELAY_CAUSES), F.lit(0.0))
    return (wide.select("uniquecarrier", total.alias("total"), F.inline(F.array(*DELAY_CAUSES)))
            .select("uniquecarrier", "cause", "flights", "minutes",
                    F.try_divide("minutes", F.when(F.col("total") != 0, F.col("total"))).alias("share")))


# ------------------------------------------------------------------ history

FLIGHT_DELAY_HISTORY_SQL = LABELLED_FLIGHTS_SQL + """
, d AS (
  SELECT *, TRY_CAST(concat(year, '-', month, '-', dayofmonth) AS DATE) AS day FROM l
  WHERE year IS NOT NULL AND month IS NOT NULL AND dayofmonth IS NOT NULL
), days AS (SELECT DISTINCT day FROM d WHERE day IS NOT NULL)
""" + "".join(f"""
, {group} AS (
  SELECT days.day, {keys}, sum(n) AS flights, sum(late) / sum(n) AS share
  FROM (SELECT day, {keys}, count(*) AS n, count(*) FILTER (WHERE late_status <> 0) AS late FROM d GROUP BY ALL) AS past
  JOIN days ON past.day BETWEEN days.day - 28 AND days.day - 1
  GROUP BY days.day, {keys}
)""" for group, keys in (("carrier", "uniquecarrier"), ("airport", "origin"), ("route", "origin, dest"))) + """
SELECT f.source_row,
       CAST(coalesce(c.flights, 0) AS BIGINT) AS carrier_flights, c.share AS carrier_disrupted_share,
       CAST(coalesce(a.flights, 0) AS BIGINT) AS origin_flights, a.share AS origin_disrupted_share,
       CAST(coalesce(r.flights, 0) AS BIGINT) AS route_flights, r.share AS route_disrupted_share
FROM (SELECT *, CASE WHEN year IS NOT NULL AND month IS NOT NULL AND dayofmonth IS NOT NULL
                     THEN TRY_CAST(concat(year, '-', month, '-', dayofmonth) AS DATE) END AS day FROM flight_records) f
LEFT JOIN carrier c ON c.day = f.day AND c.uniquecarrier = f.uniquecarrier
LEFT JOIN airport a ON a.day = f.day AND a.origin = f.origin
LEFT JOIN route r ON r.day = f.day AND r.origin = f.origin AND r.dest = f.dest
"""


def flight_delay_history(spark: SparkSession, root: str) -> DataFrame:
    """What was known before each flight's day about delays of its carrier, origin and route."""
    return with_delay_history(_flights(spark, root)).select(SOURCE_ROW, *HISTORY_COLUMNS)
