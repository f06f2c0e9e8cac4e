"""Consecutive rows per key against a plain in-memory walk over built rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetcert.operators.sequences import with_last_event, with_previous

START = dt.datetime(2026, 1, 1)


def built_rows(seed: int):
    """Rows ``(k, ts, id, v)``: one hot key with most rows, spread over hours with gaps."""
    rng = random.Random(seed)
    rows = []
    next_id = 0
    for key, count in [(1, 600), (2, 40), (3, 1), (None, 5)]:
        for _ in range(count):
            # Hours 0-47 with every third hour left empty, so carries skip buckets.
            hour = rng.choice([h for h in range(48) if h % 3 != 1])
            ts = START + dt.timedelta(hours=hour, minutes=rng.randrange(60))
            rows.append((key, ts, next_id, rng.randrange(5)))
            next_id += 1
    rng.shuffle(rows)
    return rows


def expected_previous(rows):
    by_key = {}
    for key, ts, row_id, value in rows:
        by_key.setdefault(key, []).append((ts, row_id, value))
    expected = {}
    for series in by_key.values():
        series.sort()
        previous = None
        for ts, row_id, value in series:
            expected[row_id] = previous
            previous = value
    return expected


def test_previous_matches_walk_across_hour_buckets(spark):
    rows = built_rows(7)
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, id bigint, v int")
    paired = with_previous(df, "k", ["ts", "id"], "v", F.date_trunc("hour", F.col("ts")))
    got = {r.id: r.previous_v for r in paired.select("id", "previous_v").collect()}
    assert len(got) == len(rows)
    assert got == expected_previous(rows)


def test_previous_with_one_bucket_per_key(spark):
    rows = built_rows(11)
    df = spark.createDataFrame(rows, "k bigint, ts timestamp, id bigint, v int")
    paired = with_previous(df, "k", ["ts", "id"], "v", F.lit(0))
    got = {r.id: r.previous_v for r in paired.select("id", "previous_v").collect()}
    assert got == expected_previous(rows)


def test_last_event_matches_walk(spark):
    events, points = built_rows(3), [(k, START + dt.timedelta(minutes=m), m) for k in (1, 2, 3, 4) for m in range(0, 2900, 173)]
    asked = spark.createDataFrame(points, "k bigint, at timestamp, m int")
    seen = spark.createDataFrame([e for e in events if e[0]], "k bigint, ts timestamp, id bigint, v int")
    got = {(r.k, r.m): r.v for r in with_last_event(asked, seen, "k", "at", ["ts", "id"], "v").collect()}
    assert got == {
        (k, m): max(((ts, i, v) for own, ts, i, v in events if own == k and ts <= at), default=(None,) * 3)[2] for k, at, m in points
    }


def test_last_event_sends_events_once(spark):
    """Events without a value count, keys or times that are missing match nothing, and both readers share one exchange."""
    at = [START + dt.timedelta(hours=h) for h in range(6)]
    asked = spark.createDataFrame([(1, at[0]), (1, at[3]), (1, at[3]), (2, at[5]), (None, at[5]), (1, None)], "k bigint, at timestamp")
    seen = spark.createDataFrame(
        [(1, at[1], 1, "a"), (1, at[2], 2, None), (2, at[5], 3, "b"), (2, at[5], 4, "c"), (None, at[0], 5, "d")],
        "k bigint, ts timestamp, id bigint, v string",
    )
    found = with_last_event(asked, seen, "k", "at", ["ts", "id"], "v")
    assert sorted(found.collect(), key=str) == sorted([(1, at[0], None), (1, at[3], None), (1, at[3], None), (2, at[5], "c")], key=str)
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert "ReusedExchange" in plan
