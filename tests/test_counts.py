"""Route counts, status shares, top groups and the changelog rebuild."""

from __future__ import annotations

import json

from tarmac.operators.counts import latest_counts, route_counts, status_shares, top_groups

# Made-up prediction messages of two micro-batches; the last of batch 1 is deliberately malformed.
BATCH_0 = [
    '{"origin":"A00","dest":"A01","predict":"On Time"}',
    '{"origin":"A00","dest":"A01","predict":"Delayed > 15 Mins"}',
    '{"origin":"A01","dest":"A00","predict":"Cancel or Diverted"}',
]
BATCH_1 = [
    '{"origin":"A00","dest":"A01","predict":"Delayed > 60 Mins"}',
    '{"origin":"A00","dest":"A01"}',
    '{"dest":"A01","predict":"On Time"}',
    "not json",
]
# (origin, dest, flight, ontime, delayed_60, delayed_15, cancel_diverted) after both batches.
FINAL = {
    ("A00", "A01"): (4, 1, 1, 1, 0),
    ("A01", "A00"): (1, 0, 0, 0, 1),
    (None, "A01"): (0, 1, 0, 0, 0),
    (None, None): (0, 0, 0, 0, 0),
}


def _messages(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string").selectExpr("cast(value as binary) value")


def _as_dict(df):
    return {(r.origin, r.dest): tuple(r[2:]) for r in df.collect()}


def test_latest_counts_ignores_order_and_repeats(spark):
    cols = "origin string, dest string, flight_count long, ontime_count long, delayed_60_count long, " \
           "delayed_15_count long, cancel_diverted_count long"
    updates = [("A00", "A01", 4, 1, 1, 1, 0), ("A00", "A01", 2, 1, 0, 1, 0), ("A00", "A01", 4, 1, 1, 1, 0),
               (None, None, 0, 0, 0, 0, 0)]
    got = _as_dict(latest_counts(spark.createDataFrame(updates, cols)))
    assert got == {("A00", "A01"): (4, 1, 1, 1, 0), (None, None): (0, 0, 0, 0, 0)}


def test_shares_and_top_groups(spark):
    rows = [("A", "B", "On Time")] * 3 + [("A", "B", "Delayed > 15 Mins")] + [("B", "A", "On Time")] * 4 \
        + [("C", "A", "Cancel or Diverted")]
    df = spark.createDataFrame(rows, "origin string, dest string, predict string")
    counts = route_counts(df)
    shares = {(r.origin, r.dest): r for r in status_shares(counts, ["origin", "dest"]).collect()}
    assert shares[("A", "B")].ontime_share == 0.75 and shares[("A", "B")].delayed_15_share == 0.25
    top = top_groups(counts, 2, "flight_count", ["origin", "dest"]).collect()
    assert [(r["rank"], r.origin, r.dest) for r in top] == [(1, "A", "B"), (2, "B", "A")]
