"""Delay history, against plain counting over every pair of flights."""

from __future__ import annotations

import datetime
import random

import pytest

from tarmac.operators.history import HISTORY_COLUMNS, with_delay_history

SCHEMA = ("source_row long, year int, month int, dayofmonth int, uniquecarrier string, origin string, dest string, "
          "arrdelay double, depdelay double, cancelled int, diverted int")


def made_up_flights(rng: random.Random, n: int) -> list[tuple]:
    codes = ["AA", "aa", "AA ", None]
    return [(i, rng.choice([2023, 2023, 2024, None]), rng.choice([1, 2, 3]), rng.choice([1, 5, 28, 29, 30, 31]), rng.choice(codes), rng.choice(codes),
             rng.choice(codes), rng.choice([0.0, 15.0, -90.0, float("nan"), None]), rng.choice([0.0, 70.0, None]), rng.choice([0, 0, 1, None]), 0)
            for i in range(n)]


def day_of(row: tuple) -> datetime.date | None:
    try:
        return datetime.date(*row[1:4])
    except (TypeError, ValueError):
        return None


def disrupted(row: tuple) -> bool:
    return row[9] == 1 or row[10] == 1 or any(d is not None and d >= 15 for d in row[7:9])


def plain_history(row: tuple, rows: list[tuple]) -> list:
    found = []
    for keys in ([4], [5], [5, 6]):
        past = [r for r in rows if day_of(r) and day_of(row) and 1 <= (day_of(row) - day_of(r)).days <= 28
                and all(r[k] is not None and r[k] == row[k] for k in keys)]
        found += [len(past), pytest.approx(sum(map(disrupted, past)) / len(past)) if past else None]
    return found


def test_history_equals_plain_counting(spark):
    rows = made_up_flights(random.Random(3), 400)
    rows += rows[:40]
    got = with_delay_history(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(r.source_row for r in got) == sorted(r[0] for r in rows)
    expected = {r[0]: plain_history(r, rows) for r in rows}
    assert any(e[4] for e in expected.values())
    for r in got:
        assert [r[c] for c in HISTORY_COLUMNS] == expected[r.source_row]


def test_delays_of_a_day_change_only_later_days(spark):
    flights = spark.createDataFrame([(i, 2023, 3, i, "AA", "X", "Y", 0.0, 0.0, 0, 0) for i in range(1, 31)], SCHEMA)
    late = flights.selectExpr("* except (arrdelay)", "IF(source_row = 10, 99.0D, arrdelay) AS arrdelay")
    before, after = ({r.source_row: r[HISTORY_COLUMNS[1]] for r in with_delay_history(f).collect()} for f in (flights, late))
    assert sorted(row for row in before if before[row] != after[row]) == list(range(11, 31))


def test_an_empty_table_and_existing_history_columns(spark):
    empty = with_delay_history(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and empty.columns[-6:] == HISTORY_COLUMNS
    assert with_delay_history(empty).columns == empty.columns
