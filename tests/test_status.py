"""Status labels, their texts, and the decoding of predictions."""

from __future__ import annotations

from tarmac.functions.status import LATE_POSITIVE_SIGN, NEGATIVE_DELAY_SIGN, status_expr, status_label_text_expr
from tarmac.operators.model import decode_prediction
from tarmac.operators.prepare import training_table
from tarmac.schemas import STATUS_TEXTS

NAN = float("nan")

# (arrdelay, depdelay, cancelled, diverted, status with sign -1, status with sign +1)
EDGE_ROWS = [
    (0.0, 0.0, 0, 0, 0, 0),
    (-14.0, 14.0, 0, 0, 0, 0),
    (-15.0, 0.0, 0, 0, 1, 0),
    (0.0, -59.0, 0, 0, 1, 0),
    (-20.0, -60.0, 0, 0, 2, 0),
    (15.0, 0.0, 0, 0, 0, 1),
    (10.0, 60.0, 0, 0, 0, 2),
    (-20.0, 70.0, 0, 0, 1, 2),
    (-70.0, 0.0, 0, 1, 3, 3),
    (None, None, 1, 0, 3, 3),
    (None, -20.0, 0, 0, 1, 0),
    (None, None, None, None, 0, 0),
    (NAN, NAN, 0, 0, 0, 0),
    (NAN, 61.0, 0, 0, 0, 2),
    (-61.0, NAN, 0, 0, 2, 0),
]


def _edges(spark):
    return spark.createDataFrame(
        EDGE_ROWS, "arrdelay double, depdelay double, cancelled int, diverted int, ref int, late int")


def test_status_rules_both_signs(spark):
    rows = _edges(spark).select(
        "ref", "late", status_expr(NEGATIVE_DELAY_SIGN).alias("r"), status_expr(LATE_POSITIVE_SIGN).alias("p"),
    ).collect()
    for r in rows:
        assert r.r == r.ref
        assert r.p == r.late


def test_status_text_matches_code(spark):
    rows = _edges(spark).select(
        status_expr(LATE_POSITIVE_SIGN).alias("p"), status_label_text_expr(LATE_POSITIVE_SIGN).alias("t"),
    ).collect()
    for r in rows:
        assert r.t == STATUS_TEXTS[r.p]


def test_decode_prediction_outside_range_is_null(spark):
    df = spark.createDataFrame(
        [(2022, 1, 1, 900, 1100, "AA", "X", "Y", 100, p) for p in (0.0, 1.0, 2.0, 3.0, 4.0, -1.0, None)],
        "year int, month int, dayofmonth int, crsdeptime int, crsarrtime int, uniquecarrier string, "
        "origin string, dest string, distance int, prediction double")
    got = [r.predict for r in decode_prediction(df).collect()]
    assert got == STATUS_TEXTS + [None, None, None]


def test_training_table_labels_before_dropping(spark):
    # A cancelled flight with NULL delays keeps its row; a row missing a schedule field is dropped.
    cols = ("year int, month int, dayofmonth int, crsdeptime int, crsarrtime int, uniquecarrier string, "
            "origin string, dest string, distance int, arrdelay double, depdelay double, cancelled int, "
            "diverted int")
    df = spark.createDataFrame([
        (2022, 1, 1, 900, 1100, "AA", "X", "Y", 100, None, None, 1, 0),
        (2022, 1, 1, 900, 1100, "AA", "X", None, 100, 5.0, 5.0, 0, 0),
    ], cols)
    rows = training_table(df).collect()
    assert len(rows) == 1 and rows[0].status == 3
    assert training_table(df).columns[-1] == "status"
