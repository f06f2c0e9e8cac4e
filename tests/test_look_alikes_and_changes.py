"""Mistyped device numbers, list changes, level shifts and daily summaries against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from fleetcert import jobs
from fleetcert.plans import changes, coverage, day_sketches, device_numbers, level_shifts
from fleetcert.sources.schemas import SCHEMAS
from fleetcert.sources.tables import load_tables, tables_from_frames


def tables(spark, **rows):
    return tables_from_frames(spark, {name: spark.createDataFrame(own, SCHEMAS[name]) for name, own in rows.items()})


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_mistyped_numbers(spark):
    rng = random.Random(4)
    numbers = ["".join(rng.choices("AB1É🦙", k=rng.randint(1, 5))) for _ in range(150)] + ["aab", " AAB ", "", None, "BAA"]
    held = [(i, rng.randint(1, 12) if i % 9 else 10, number, None) for i, number in enumerate(numbers * 2)]
    users = {}
    for _, user, number, _ in held:
        if number and number.strip():
            users.setdefault(number.strip().upper(), set()).add(user)
    expected = {
        (a, b, len(users[a]), len(users[b]), len(users[a] & users[b]))
        for a, b in itertools.combinations(sorted(users), 2)
        if one_edit(a, b)
    }
    got = [tuple(r) for r in device_numbers.mistyped_device_numbers(tables(spark, device=held)).collect()]
    assert len(got) == len(expected) > 100
    assert set(got) == expected
    assert device_numbers.mistyped_device_numbers(tables(spark, device=[])).count() == 0


def test_shortened_numbers_are_never_gathered_in_one_place(spark, tmp_path):
    """A small stored table says little about the many rows that its numbers become."""
    path = str(tmp_path / "device.parquet")
    spark.createDataFrame([(1, 1, "AB12", None), (2, 2, "AB13", None)], SCHEMAS["device"]).write.parquet(path)
    pairs = device_numbers.mistyped_device_numbers(load_tables(spark, str(tmp_path)))
    assert [tuple(r) for r in pairs.collect()] == [("AB12", "AB13", 1, 1, 0)]
    first_plan = pairs._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in first_plan and "Broadcast" not in first_plan


def test_long_numbers_are_paired_wherever_they_differ(spark):
    rng = random.Random(7)
    numbers = {"".join(rng.choices("AAB", k=rng.randint(9, 12))) for _ in range(250)} | {"A" * n for n in range(1, 13)}
    rows = [(owner, number) for number in sorted(numbers) for owner in (1, None)] + [(1, None), (2, "A"), (2, "AB")]
    pairs = device_numbers.one_edit_apart(spark.createDataFrame(rows, "owner int, number string"), ("owner",))
    expected = [(1, a, b) for a, b in itertools.combinations(sorted(numbers), 2) if one_edit(a, b)] + [(2, "A", "AB")]
    assert sorted(tuple(r) for r in pairs.collect()) == expected


def test_only_numbers_near_another_are_taken_apart(spark):
    """Numbers unlike all others are sent a few times, not once per character."""
    numbers = ["BPM7-00017QX2A", "BPM7-00K93MZ4T", "WSC1-5500JD8RL", "WSC1-5500JD8R", "WSC1-5500JD8RX"]
    near = device_numbers._near_another(spark.createDataFrame([(n,) for n in numbers], "number string"), ())
    assert {r.number for r in near.collect()} == set(numbers[2:])


def test_changes_can_be_swapped_and_one_date_kept_again(spark, data_dir, tmp_path):
    location, table = str(data_dir / "odd"), str(tmp_path / "lists")
    forward = jobs.non_compliant_user_changes(spark, location, table=table).collect()
    kept = jobs.keep_non_compliant_list(spark, location, "2026-01-14", table=table)
    back = changes.list_changes(kept, "2026-01-22", "2026-01-14").collect()
    other = {"entered": "left", "left": "entered", "changed": "changed"}
    assert {r.change for r in forward} == set(other)
    assert sorted((r[0], other[r[1]], str(r[3]), str(r[2])) for r in forward) == sorted((r[0], r[1], str(r[2]), str(r[3])) for r in back)
    assert changes.list_changes(kept, "2026-01-14", "2026-01-14").count() == 0


def least_sum(counts, penalty, shortest):
    """The best division by trying all."""
    roots, n = np.sqrt(counts), len(counts)
    best = float("inf")
    for k in range(n // shortest):
        for cuts in itertools.combinations(range(1, n), k):
            parts = np.split(roots, cuts)
            if min(map(len, parts)) >= shortest:
                best = min(best, sum(((p - p.mean()) ** 2).sum() + penalty for p in parts))
    return best


def test_divisions_are_the_best():
    rng = np.random.default_rng(1)
    for _ in range(40):
        counts = np.concatenate([rng.poisson(level, rng.integers(1, 7)) for level in rng.integers(0, 60, 3)]).astype(float)
        begins = level_shifts.stretches(counts, 4.0, 3)
        parts = np.split(np.sqrt(counts), begins[1:])
        if len(counts) >= 3:
            assert begins[0] == 0 and min(map(len, parts)) >= 3
            assert sum(((p - p.mean()) ** 2).sum() + 4 for p in parts) == pytest.approx(least_sum(counts, 4.0, 3))
        else:
            assert begins == []


def test_level_shifts(spark):
    first = dt.datetime(2026, 1, 1, 12)
    # Two of the ten users are deleted; from the eleventh day on only one of the others reports, and then nobody.
    users = [(i, None, 1 if i < 9 else None, first if i > 7 else None, None) for i in range(10)]
    reports = [(i, user, "6.3", None, first + dt.timedelta(days=day)) for i, (day, user) in enumerate(itertools.product(range(20), range(10))) if day < 10 or user == 0]
    reports += [(1000, 1, "6.3", None, None), (1001, 1, None, None, first), (1002, 1, "6.4", None, first + dt.timedelta(days=29))]
    t = tables(spark, users=users, country=[(1, "Austria")], app_util_info=reports + reports[:5])
    assert [tuple(r) for r in level_shifts.reporting_level_shifts(t, "2026-01-20").collect()] == [("Germany", "6.3", dt.date(2026, 1, 11), 8.0, 1.0)]


def test_daily_summaries(spark, data_dir, tmp_path):
    t, table = load_tables(spark, str(data_dir / "sf0.01")), str(tmp_path / "days")
    day_sketches.store_day_sketches(t, table)
    ranges = [("2025-11-20", "2026-01-10"), ("2025-12-01", "2025-12-01"), ("2020-01-01", "2020-02-01")]

    def counted():
        return {str(r.start_date): tuple(r)[2:] for r in day_sketches.range_user_counts(spark, table, ranges).collect()}

    certified = {r.user_id for r in t.user_certificates.where("to_date(created_at) BETWEEN '2025-11-20' AND '2026-01-10'").collect()} - {None}
    photos = t.photo_metadata.where("to_date(create_ts) BETWEEN '2025-11-20' AND '2026-01-10'")
    measured = photos.join(t.photo_measures, photos["id"] == t.photo_measures["photo_metadata_id"], "left_semi")
    active = {r.user_id for r in measured.collect()} - {None}
    before = counted()
    margin = 0.05 * len(certified | active)
    for got, exact in zip(before["2025-11-20"], (certified, active, certified & active)):
        assert abs(got - len(exact)) <= margin
    assert before["2020-01-01"] == (0, 0, 0)
    # A user certified late changes the renewed day alone.
    late = spark.createDataFrame([(-5, dt.datetime(2025, 12, 1, 3))], SCHEMAS["user_certificates"])
    day_sketches.store_day_sketches(t.with_table("user_certificates", t.user_certificates.unionByName(late)), table, ["2025-12-01"])
    after = counted()
    assert after["2025-12-01"][0] == before["2025-12-01"][0] + 1
    assert after["2025-11-20"][1] == before["2025-11-20"][1]


def test_subtotals_without_users(spark):
    t = tables(spark, users=[], country=[], app_util_info=[], user_certificates=[])
    assert [tuple(r) for r in coverage.coverage_with_subtotals(t).collect()] == [(False, False, False, None, None, None, 0, 0)]
