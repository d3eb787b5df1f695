"""The keyed split: threshold, exact rule and independence of partitioning."""

from __future__ import annotations

import hashlib

from tarmac.functions.split import keyed_split_expr, split_threshold
from tarmac.operators.prepare import split


def test_threshold():
    assert split_threshold(0.8) == "cccd"
    assert split_threshold(0.0) == "0000"
    assert split_threshold(1.0) == "g"


def test_rule_matches_python_md5(spark):
    keys = list(range(-5, 500)) + [2**40]
    df = spark.createDataFrame([(k,) for k in keys], "source_row long")
    got = {r.source_row: r.t for r in df.select("source_row", keyed_split_expr("source_row").alias("t")).collect()}
    for k in keys:
        assert got[k] == (hashlib.md5(f"42:{k}".encode()).hexdigest()[:4] < "cccd")


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "source_row")
    a, _ = split(df.repartition(3), key="source_row")
    b, _ = split(df.repartition(11).orderBy("source_row", ascending=False), key="source_row")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    share = a.count() / 5000
    assert 0.77 < share < 0.83
