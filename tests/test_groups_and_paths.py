"""Anonymous groups and version histories against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import numpy as np

from fleetcert import jobs
from fleetcert.plans import anonymous, version_history
from fleetcert.sources.schemas import SCHEMAS
from fleetcert.sources.tables import tables_from_frames

START = dt.datetime(2025, 12, 1)


def could_be_cut(values, users, k):
    for column in values.T:
        for limit in set(column):
            below = users[column <= limit].sum()
            if below >= k and users.sum() - below >= k:
                return True
    return False


def test_groups_are_large_and_cannot_be_cut():
    rng = np.random.default_rng(2)
    for k in (1, 3, 10):
        cells = np.unique(rng.integers(0, 12, (60, 2)), axis=0)
        users = rng.integers(1, 6, len(cells))
        groups = anonymous.divide(cells, users, k)
        assert sorted(np.concatenate(groups)) == list(range(len(cells)))
        for group in groups:
            assert users[group].sum() >= k and not could_be_cut(cells[group], users[group], k)
            # Nobody outside the group fits its bounds.
            low, high = cells[group].min(axis=0), cells[group].max(axis=0)
            assert ((cells >= low) & (cells <= high)).all(axis=1).sum() == len(group)


def test_anonymous_users(spark, tmp_path):
    countries = [(1, "Germany"), (2, "Austria"), (3, "Peru"), (4, "Chile")]
    users = [(i, None, 1 + i % 2, None, None) for i in range(12)] + [(100 + i, None, 3 + i % 2, None, None) for i in range(6)]
    users.append((200, None, 1, START, None))
    photos = [(i, i, START + dt.timedelta(days=i), 7, START) for i in range(6)] + [(50, 0, START, 8, START)]
    certificates = [(0, START), (0, START), (200, START), (None, START)]
    frames = {"country": countries, "users": users, "photo_metadata": photos, "user_certificates": certificates}
    t = tables_from_frames(spark, {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()})
    rows = anonymous.anonymous_user_export(t, 5).collect()
    # Peru and Chile have three users each, so they are joined.
    assert {(r.country, r.users) for r in rows} == {("Germany", 6), ("Other", 6)}
    assert sum(r.certified for r in rows) == 1
    never = next(r for r in rows if r.country == "Germany" and r.last_measurement_to is None)
    assert (never.procedures_from, never.procedures_to) == (0, 0)
    assert {r.country for r in anonymous.anonymous_user_export(t, 7).collect()} == {"Germany"}
    assert anonymous.anonymous_user_export(t, 19).count() == 0


def test_anonymous_export_is_written(spark, data_dir, tmp_path):
    rows = jobs.anonymous_user_export(spark, str(data_dir / "odd"), output_root=str(tmp_path)).collect()
    written = spark.read.option("header", True).csv(str(tmp_path))
    assert written.columns[0] == "country" and written.count() == len(rows)


def plain_periods(reports):
    newest = {}
    for i, user, version, _, ts in reports:
        if version is not None and ts is not None:
            newest[user, ts] = max(newest.get((user, ts), (-1, "")), (i, version))
    out, last = [], {}
    for (user, ts), (_, version) in sorted(newest.items()):
        if last.get(user, (None,))[0] != version:
            if user in last:
                out[last[user][1]][3] = ts
            last[user] = (version, len(out))
            out.append([user, version, ts, None])
    return sorted(map(tuple, out), key=repr)


def follows(sequence, path):
    rest = iter(sequence)
    return all(version in rest for version in path)


def test_periods_and_common_paths(spark):
    rng = random.Random(8)
    reports = [
        (i, rng.choice([1, 1, 1, *range(2, 40)]), rng.choice(["1", "2", "3", "", None]), None, rng.choice([None, *[START + dt.timedelta(hours=7 * h) for h in range(30)]]))
        for i in range(500)
    ]
    certificates = [(user, START + dt.timedelta(hours=rng.randint(0, 250))) for user in [*range(30), 3, 4]] + [(31, None), (None, START)]
    frames = {"app_util_info": reports, "user_certificates": certificates}
    t = tables_from_frames(spark, {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()})
    periods = plain_periods(reports)
    assert sorted(map(tuple, version_history.version_periods(t.app_util_info).collect()), key=repr) == periods

    first = {}
    for user, at in certificates:
        if user is not None and at is not None:
            first[user] = min(first.get(user, at), at)
    sequences = {}
    for user, version, begin, _ in sorted(periods, key=lambda p: (p[0], p[2])):
        if user in first and begin <= first[user]:
            sequences.setdefault(user, []).append(version)
    longest = max(map(len, sequences.values()))
    expected = Counter()
    for size in range(2, longest + 1):
        paths = set()
        for sequence in sequences.values():
            paths |= set(itertools.combinations(sequence, size)) if len(sequence) < 16 else set()
        expected.update({path: sum(follows(s, path) for s in sequences.values()) for path in paths})
    share = 0.15
    got = {tuple(r.path): r.users for r in version_history.version_paths_before_certificate(t, share).collect()}
    assert got == {path: n for path, n in expected.items() if n >= share * len(sequences)}
    assert len(got) > 20 and max(map(len, got)) > 2
    assert version_history.version_paths_before_certificate(t.with_table("user_certificates", t.user_certificates.limit(0))).count() == 0
