"""Hourly route counts: late messages count, and closed hours leave the state."""

from __future__ import annotations

import json
import os
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from tarmac.plans.streams import ROUTE_COUNTS_BY_HOUR_SQL, route_counts_by_hour
from tarmac.sources.topics import FileTopic
from tarmac.streaming.hourly_counts import latest_hourly_counts, start_hourly_monitor

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def made_up_messages(rng: random.Random) -> list[tuple]:
    """Predictions over 40 hours on few routes; some malformed, some exactly on the hour."""
    rows = []
    for i in range(300):
        at = START + timedelta(minutes=rng.choice([60 * rng.randint(0, 39), rng.randint(0, 2399)]))
        body = {"origin": rng.choice(["AAA", "BBB", None]), "dest": rng.choice(["CCC", 5]), "predict": rng.choice(["On Time", "Delayed > 60 Mins", "late"])}
        value = rng.choice([json.dumps(body)] * 9 + ["{broken"])
        rows.append((None, value.encode(), "p", i % 3, i, at))
    return rows


def expected(rows):
    counts = Counter()
    for _, value, _, _, _, at in rows:
        try:
            body = json.loads(value)
        except ValueError:
            body = {}
        origin, dest = (body.get(k) if isinstance(body.get(k), str) else None for k in ("origin", "dest"))
        key = (at.replace(minute=0, tzinfo=None), origin, dest)
        counts[key, "n"] += origin is not None
        counts[key, "on time"] += body.get("predict") == "On Time"
    return {key: (counts[key, "n"], counts[key, "on time"]) for key, _ in counts}


@pytest.mark.parametrize("order", ["by time", "shuffled"])
def test_any_order_of_arrival_gives_the_same_totals(spark, scratch_dir, order):
    rng = random.Random(order)
    rows = made_up_messages(rng)
    arrived = sorted(rows, key=lambda r: r[5]) if order == "by time" else rng.sample(rows, len(rows))
    source, sink, checkpoint = (os.path.join(scratch_dir, name) for name in ("source", "sink", "checkpoint"))
    for i in range(0, 300, 60):
        spark.createDataFrame(arrived[i:i + 60], SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if i == 120:  # a restart in between neither loses nor recounts messages
            start_hourly_monitor(spark, FileTopic(source), FileTopic(sink), checkpoint, "1 hour", 1, state_partitions=2).awaitTermination()
    query = start_hourly_monitor(spark, FileTopic(source), FileTopic(sink), checkpoint, "1 hour", 1, state_partitions=2)
    query.awaitTermination()
    got = {(r.hour.replace(tzinfo=None), r.origin, r.dest): (r.flight_count, r.ontime_count) for r in latest_hourly_counts(spark, FileTopic(sink)).collect()}
    assert got == expected(rows)
    kept = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert kept < len(got) / 2


def test_state_has_a_row_per_hour_however_many_routes(spark, scratch_dir):
    source, sink, checkpoint = (os.path.join(scratch_dir, name) for name in ("source", "sink", "checkpoint"))
    rows = [(None, json.dumps({"origin": f"A{i % 20}", "dest": f"B{i % 7}"}).encode(), "p", 0, i, START + timedelta(minutes=i)) for i in range(280)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(source)
    query = start_hourly_monitor(spark, FileTopic(source), FileTopic(sink), checkpoint, "9 hours", state_partitions=2)
    query.awaitTermination()
    assert latest_hourly_counts(spark, FileTopic(sink)).count() == 280
    states = max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"])
    assert states <= 5 * 3  # each hour has its counts and its timer, which is stored twice


def test_one_batch_equals_the_sql_statement(spark, sf0001):
    from oracle import assert_same

    assert_same(route_counts_by_hour(spark, sf0001), sf0001, ROUTE_COUNTS_BY_HOUR_SQL)
