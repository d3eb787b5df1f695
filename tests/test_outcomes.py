"""Follow-up of published predictions, on small rows made up for the test."""

from __future__ import annotations

from tarmac.operators.evaluate import monthly_outcomes

PREDICTIONS = "key string, year int, month int, predict string"
FLIGHTS = "source_row long, arrdelay double, depdelay double, cancelled int, diverted int"


def test_each_prediction_meets_its_flight(spark):
    flights = [(1, 0.0, 0.0, 0, 0), (2, -20.0, 0.0, 0, 0), (2, -21.0, None, 0, 0), (3, 0.0, 0.0, 0, 0), (3, 0.0, 0.0, 1, 0), (4, None, None, None, 1)]
    sent = [("1", 2023, 1, "On Time"), ("1", 2023, 1, "On Time"), ("1", 2023, 1, "Delayed > 15 Mins"), ("2", 2023, 1, "Delayed > 15 Mins"),
            ("3", 2023, 1, "On Time"), ("4", 2023, 2, "Cancel or Diverted"), ("4", 2023, 2, None), ("3", 2023, 3, "On Time"), ("9", 2023, 3, "On Time"),
            (None, None, None, None)]
    got = monthly_outcomes(spark.createDataFrame(sent, PREDICTIONS), spark.createDataFrame(flights, FLIGHTS))
    assert got.columns == ["year", "month", "predictions", "unclear", "on_time", "correct", "accuracy"]
    assert {tuple(r) for r in got.collect()} == {
        (2023, 1, 5, 1, 3, 3, 0.75), (2023, 2, 2, 0, 0, 1, 0.5), (2023, 3, 2, 2, 0, 0, None), (None, None, 1, 1, 0, 0, None)}


def test_nothing_published(spark):
    assert monthly_outcomes(spark.createDataFrame([], PREDICTIONS), spark.createDataFrame([], FLIGHTS)).count() == 0
