"""Physical-plan properties the jobs rely on to scale: pruning, pushdown,
one shuffle per aggregate, one JSON parse per message, top-k without a sort."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from data_folder import data_root
from tarmac.plans import reports


def explained(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def plan_of(df) -> str:
    return explained(df, "simple")


def formatted(df) -> str:
    return explained(df, "formatted")


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_route_counts_prune_columns_and_shuffle_once(spark, root):
    df = reports.route_status_counts(spark, root)
    text = formatted(df)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {
        "arrdelay", "depdelay", "origin", "dest", "cancelled", "diverted"}
    assert plan_of(df).count("Exchange") == 1
    assert "partial_count" in text


def test_complete_rows_push_not_null_filters(spark, root):
    text = formatted(reports.training_table_report(spark, root))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    for c in ("year", "uniquecarrier", "distance"):
        assert f"IsNotNull({c})" in pushed


def test_top_k_is_not_a_full_sort(spark, root):
    plan = plan_of(reports.busiest_routes(spark, root))
    assert "TakeOrderedAndProject" in plan


def test_status_text_is_one_case(spark, root):
    # One status CASE plus one NaN guard per delay column and threshold (4);
    # a text CASE wrapped around the status CASE would repeat all of them.
    text = formatted(reports.route_status_counts(spark, root))
    assert text.count("CASE WHEN") <= 5


def test_preview_pushes_the_key_bound(spark, root):
    text = formatted(reports.flight_preview(spark, root))
    pushed = " ".join(re.findall(r"PushedFilters: \[([^\]]*)\]", text))
    assert "LessThanOrEqual(source_row" in pushed
