"""Drift between two tables, against plain counting."""

from __future__ import annotations

import random

import pytest

from tarmac.operators.drift import distribution_drift

SCHEMA = "number int, day int, code string"


def plain_drift(before: list, after: list, text: bool) -> float | None:
    if not before or not after:
        return None
    values = set(before) | set(after)
    if text:
        return sum(abs(before.count(v) / len(before) - after.count(v) / len(after)) for v in values) / 2
    return max(abs(sum(x <= v for x in before) / len(before) - sum(x <= v for x in after) / len(after)) for v in values)


@pytest.mark.parametrize("sizes", [(300, 200), (0, 5), (5, 0), (0, 0), (4, 4)])
def test_drift_equals_plain_counting(spark, sizes):
    rng = random.Random(str(sizes))
    sides = [[(rng.choice([rng.randint(-2**31, 2**31 - 1), rng.randint(-70_000, 70_000 * side), 5]), rng.randint(1, 3), rng.choice(["AA", "aa", "AA ", "B", ""]))
              for _ in range(size)] for side, size in enumerate(sizes, 1)]
    got = {r.column_name: r for r in distribution_drift(*(spark.createDataFrame(rows, SCHEMA) for rows in sides), ["number", "day"], ["code"]).collect()}
    assert set(got) == {"number", "day", "code"}
    for i, name in enumerate(["number", "day", "code"]):
        assert (got[name].before, got[name].after) == sizes
        expected = plain_drift(*([row[i] for row in rows] for rows in sides), text=name == "code")
        assert got[name].drift == (expected if expected is None else pytest.approx(expected, abs=1e-12))


def test_equal_tables_do_not_drift_and_disjoint_ones_do(spark):
    a, b = (spark.createDataFrame([(n, 1, c)] * 3, SCHEMA) for n, c in ((1, "x"), (2, "y")))
    assert [r.drift for r in distribution_drift(a, a, ["number"], ["code"]).collect()] == [0.0, 0.0]
    assert [r.drift for r in distribution_drift(a, b, ["number"], ["code"]).collect()] == [1.0, 1.0]
