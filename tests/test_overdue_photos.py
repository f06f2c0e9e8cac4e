"""Overdue photos on a few made-up rows, landed in different cuts."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetcert.sources.schemas import SCHEMAS
from fleetcert.streaming.jobs import StreamPaths
from fleetcert.streaming.overdue import run_overdue_photos

START = dt.datetime(2026, 1, 1)


def at(hours, micros=0):
    return START + dt.timedelta(hours=hours, microseconds=micros)


PHOTOS = [(i, i if i != 4 else None, at(0), None, at(hour)) for i, hour in enumerate([0, 1, 2, 3, 4, 5, 6, 7, 90, 200])]
READINGS = [
    (5, at(-50)),  # long before its photo
    (0, at(1)), (0, at(2)),  # twice in time
    (77, at(3)),  # of no photo
    (6, at(5.5)),  # just before its photo
    (1, at(25)),  # at the very deadline
    (2, at(26, 1)),  # a microsecond late
    (3, at(40)), (3, at(41)),  # late, twice
    (8, at(91)), (99, at(300)),
]
OVERDUE = [(2, 2), (3, 3), (4, None), (7, 7)]


@pytest.fixture(autouse=True)
def few_partitions(spark):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", usual)


@pytest.mark.parametrize(("photo_files", "reading_files"), [(1, 1), (3, 1), (2, 5)])
def test_cuts_do_not_matter(spark, tmp_path, photo_files, reading_files):
    def land(name, rows, files):
        size = -(-len(rows) // files)
        for first in range(0, len(rows), size):
            part = spark.createDataFrame(rows[first : first + size], SCHEMAS[name])
            part.coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        return str(tmp_path / name)

    photos, readings = land("photo_metadata", PHOTOS, photo_files), land("measure_arrival", READINGS, reading_files)
    paths = StreamPaths(str(tmp_path / "checkpoint"), str(tmp_path / "table"))
    got = run_overdue_photos(spark, photos, readings, "2026-01-05", paths)
    assert got.columns == ["photo_metadata_id", "user_id", "upload_ts", "deadline"]
    rows = sorted(got.collect())
    assert [(r.photo_metadata_id, r.user_id) for r in rows] == OVERDUE
    assert all(r.deadline - r.upload_ts == dt.timedelta(hours=24) for r in rows)
    # The newest photo has not reached its deadline; all others have left the state.
    waiting = spark.read.format("statestore").option("joinSide", "left").load(paths.checkpoint)
    assert [r.id for r in waiting.select("value.id").collect()] == [9]
    # An earlier date of reference leaves out the deadlines after it, and a rerun reports nothing twice.
    assert run_overdue_photos(spark, photos, readings, "2026-01-02", paths).count() == 0
    assert sorted(run_overdue_photos(spark, photos, readings, "2026-01-05", paths).collect()) == rows
