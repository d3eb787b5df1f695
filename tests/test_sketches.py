"""Approximate per-group statistics stay within their error budgets."""

from __future__ import annotations

import math
import os

import pytest

from data_folder import data_root
from tarmac.plans import reports as R
from oracle import duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_tails_within_ten_percent(spark, folder):
    root = os.path.join(data_root(), folder)
    exact = {(o, d): (n, t) for o, d, n, t in duck(root).sql(
        "SELECT origin, dest, count(*), count(DISTINCT tailnum) FROM flight_records "
        "WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1, 2").fetchall()}
    got = R.approx_distinct_tails_per_route(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        n, t = exact[(r.origin, r.dest)]
        assert r.rows == n
        assert (r.tails == 0) if t == 0 else abs(r.tails - t) <= 0.1 * t


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_routes_within_ten_percent(spark, folder):
    root = os.path.join(data_root(), folder)
    exact = {c: (n, k) for c, n, k in duck(root).sql(
        "SELECT uniquecarrier, count(*), count(DISTINCT CASE WHEN origin IS NOT NULL AND dest IS NOT NULL "
        "THEN (origin, dest) END) FROM flight_records WHERE uniquecarrier IS NOT NULL GROUP BY 1").fetchall()}
    for r in R.approx_distinct_routes_per_carrier(spark, root).collect():
        n, k = exact[r.uniquecarrier]
        assert r.rows == n
        assert (r.routes == 0) if k == 0 else abs(r.routes - k) <= 0.1 * k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, folder):
    root = os.path.join(data_root(), folder)
    values = {}
    for c, v in duck(root).sql("SELECT uniquecarrier, arrdelay FROM flight_records "
                               "WHERE uniquecarrier IS NOT NULL").fetchall():
        values.setdefault(c, [])
        if v is not None and not math.isnan(v):
            values[c].append(v)
    for r in R.approx_arrival_delay_quantiles(spark, root).collect():
        xs = sorted(values[r.uniquecarrier])
        assert r.n == len(xs)
        if not xs:
            assert r.p50 is None and r.p99 is None
            continue
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < got)
            hi = sum(1 for x in xs if x <= got)
            target = q * len(xs)
            assert lo - 0.01 * len(xs) - 1 <= target <= hi + 0.01 * len(xs) + 1
