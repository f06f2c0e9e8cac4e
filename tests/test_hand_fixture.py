"""A hand-sized fixture with expected rows worked out by hand.

Seven users, three countries; reference date 2026-01-05, so the activity
lookback starts at 2025-12-06 00:00:00. The rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from fleetcert.plans import compliance, coverage, profiles, rollout
from fleetcert.sources.schemas import SCHEMAS
from fleetcert.sources.tables import tables_from_frames

AS_OF = dt.date(2026, 1, 5)


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


RAW = {
    "country": [(1, "Germany"), (2, "Austria"), (3, "Thailand")],
    "users": [
        (1, "10", 1, None, "3.5.3"),
        (2, "10", 2, None, "3.5.0.3"),
        (3, "10", 3, None, "2.5.3"),
        (4, None, None, None, None),
        (5, "20", 3, ts("2025-12-01 00:00:00"), "3.5.3"),
        (6, "20", 3, None, "4.0.0"),
        (7, "", 3, None, "1.0"),
    ],
    "user_certificates": [
        (1, ts("2025-11-20 10:00:00")),
        (1, ts("2026-01-02 09:00:00")),
        (1, ts("2026-01-02 18:00:00")),
        (3, ts("2026-01-04 12:00:00")),
        (5, ts("2026-01-04 13:00:00")),
    ],
    "app_util_info": [
        (1, 1, "6.3.1", "iOS 17", ts("2025-12-01 00:00:00")),
        (2, 1, "6.10.0", "iOS 17", ts("2026-01-01 00:00:00")),
        (3, 2, "6.3.3", "ANDROID", ts("2026-01-01 00:00:00")),
        (4, 3, "6.3.2", "Apple", ts("2025-12-01 00:00:00")),
        (5, 3, "", "Apple", ts("2026-01-01 00:00:00")),
        (6, 4, "6.3.2", None, None),
        (7, 6, "6.3.1", "KaiOS", ts("2026-01-01 00:00:00")),
    ],
    "device": [
        (1, 2, "A", ts("2025-12-01 00:00:00")),
        (2, 2, None, ts("2026-01-01 00:00:00")),
        (3, 6, "B", None),
    ],
    "photo_metadata": [
        (1, 1, ts("2025-12-06 00:00:00"), 100, ts("2025-12-06 00:10:00")),
        (2, 2, ts("2025-12-05 23:59:59"), 200, ts("2025-12-06 00:00:00")),
        (3, 2, ts("2026-01-03 08:00:00"), 200, ts("2026-01-03 08:00:00")),
        (4, 6, ts("2026-01-09 08:00:00"), None, ts("2026-01-09 09:00:00")),
    ],
    "photo_measures": [(1, "SYS", 120.0), (1, "DIA", 80.0), (2, "SYS", 130.0), (4, "PULSE", 70.0)],
    "measure_procedure": [
        (2, ts("2025-12-05 00:00:00")),
        (2, ts("2026-01-03 00:00:00")),
        (6, ts("2025-10-01 00:00:00")),
    ],
}


@pytest.fixture(scope="module")
def t(spark):
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in RAW.items()}
    return tables_from_frames(spark, frames)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_status_by_country_counts_certificate_rows(t):
    assert rows(coverage.cert_status_by_country(t)) == [
        ("Germany", 3, 1, 4),
        ("Thailand", 1, 2, 3),
        ("Unknown", 0, 1, 1),
        ("Total", 4, 4, 8),
    ]


def test_status_by_country_active(t):
    # User 1 sits exactly on the cutoff, user 6's photo is in the future, and
    # user 2's recent photo has no measure.
    assert rows(coverage.cert_status_by_country_active(t, AS_OF)) == [
        ("Germany", 3, 0, 3),
        ("Thailand", 0, 1, 1),
        ("Total", 3, 1, 4),
    ]


def test_certified_and_uncertified_by_country(t):
    assert rows(coverage.certified_users_by_country(t)) == [("Germany", 1), ("Thailand", 1)]
    assert rows(coverage.certified_users_by_country_with_total(t)) == [("Germany", 1), ("Thailand", 1), ("Total", 2)]
    assert rows(coverage.uncertified_users_by_country(t)) == [
        ("Thailand", 2),
        ("Germany + Austria + Switzerland", 1),
        (None, 1),
    ]


def test_uncertified_last_procedure(t):
    assert rows(coverage.uncertified_users_last_procedure(t)) == [
        (2, "10", "Austria", ts("2026-01-03 00:00:00")),
        (6, "20", "Thailand", ts("2025-10-01 00:00:00")),
        (4, None, None, None),
        (7, "", "Thailand", None),
    ]


def test_daily_series(t):
    d = dt.date
    assert rows(rollout.daily_certified_users(t)) == [(d(2025, 11, 20), 1), (d(2026, 1, 2), 1), (d(2026, 1, 4), 2)]
    assert rows(rollout.certificate_histogram_since(t)) == [(d(2026, 1, 2), 1), (d(2026, 1, 4), 2)]
    assert rows(rollout.certificate_counts_in_window(t, AS_OF)) == [(d(2026, 1, 2), 1), (d(2026, 1, 4), 2)]
    assert rows(rollout.certificate_counts_in_window(t, AS_OF, "2026-01-02", "2026-01-02")) == [(d(2026, 1, 2), 1)]
    assert rows(rollout.certificate_counts_in_window(t, AS_OF, "0", "")) == [(d(2026, 1, 2), 1), (d(2026, 1, 4), 2)]
    assert rows(rollout.certificate_counts_in_window(t, AS_OF, "2026-01-04", "2026-01-02")) == []


def test_rollout_progress_has_opening_balance(t):
    got = [r[1:] for r in rows(rollout.rollout_progress(t, AS_OF))]
    assert got == [(0, 1, 5), (2, 3, 3), (0, 3, 3), (1, 4, 2), (0, 4, 2)]


def test_rollout_progress_active_can_go_negative(t):
    got = [r[1:] for r in rows(rollout.rollout_progress_active(t, AS_OF))]
    assert got == [(0, 1, 1), (2, 3, -1), (0, 3, -1), (0, 3, -1), (0, 3, -1)]


def test_rollout_progress_empty_range(t):
    assert rows(rollout.rollout_progress(t, AS_OF, start="2026-01-06")) == []


def test_non_compliant_users(t):
    got = sorted((r.user_id, r.app_not_meeting, r.firmware_not_meeting) for r in compliance.non_compliant_users(t).collect())
    assert got == [(2, False, True), (3, True, False), (4, False, True), (6, True, True)]


def test_non_compliant_profiles(t):
    got = [
        (r.user_id, r.device_type, r.device_number, r.user_type, r.app_not_meeting, r.firmware_not_meeting)
        for r in compliance.non_compliant_profiles(t).collect()
    ]
    assert got == [
        (2, "Android", "A", "2ndUser", False, True),
        (4, "Unknown", None, "SingleUser", False, True),
        (6, "iOS", "B", "MainUser", True, True),
    ]


def test_non_compliant_profiles_with_usage(t):
    got = [(r.user_id, r.last_measurement_date, r.procedure_count) for r in compliance.non_compliant_profiles_with_usage(t).collect()]
    assert got == [(2, dt.date(2026, 1, 3), 1), (4, None, 0), (6, dt.date(2026, 1, 9), 0)]


def test_compliant_uncertified_uses_four_part_firmware(t):
    assert rows(compliance.compliant_uncertified_users(t)) == [(2, "10", "Austria", "6.3.3", "3.5.0.3", "yes", True, True)]


def test_account_roles(t):
    got = sorted(rows(profiles.account_roles(t)), key=lambda r: r[0])
    assert got == [
        (1, "10", "MainUser", 3),
        (2, "10", "2ndUser", 3),
        (3, "10", "Other", 3),
        (4, None, "SingleUser", None),
        (6, "20", "MainUser", 1),
        (7, "", "SingleUser", None),
    ]


def test_no_live_users_gives_lone_total_row(spark, t):
    empty = t.with_table("users", spark.createDataFrame([], SCHEMAS["users"]))
    assert rows(coverage.cert_status_by_country(empty)) == [("Total", None, None, None)]
    assert rows(coverage.certified_users_by_country_with_total(empty)) == [("Total", None)]
    got = [r[1:] for r in rows(rollout.rollout_progress(empty, AS_OF))]
    assert got == [(0, 0, 0)] * 5


def test_status_by_country_distinct_users_counts_each_user_once(t):
    # User 1's three certificate rows count once, so totals equal live users.
    assert rows(coverage.status_by_country_distinct_users(t)) == [
        ("Germany", 1, 1, 2),
        ("Thailand", 1, 2, 3),
        ("Unknown", 0, 1, 1),
        ("Total", 2, 4, 6),
    ]


def test_certified_but_non_compliant(t):
    # User 3's latest versioned report is the empty text, which never meets the minimum.
    got = [
        (r.user_id, r.app_version, r.app_not_meeting, r.firmware_not_meeting, r.last_certificate_at)
        for r in compliance.certified_but_non_compliant(t).collect()
    ]
    assert got == [(3, "", True, False, ts("2026-01-04 12:00:00"))]


DRIFT_REPORTS = [
    # user 1 crosses the minimum four times; two crossings share a day and
    # one pair straddles an hour boundary.
    (1, 1, "6.3.2", "iOS", ts("2026-01-01 10:00:00")),
    (2, 1, "6.3.1", "iOS", ts("2026-01-01 11:30:00")),
    (3, 1, "6.4.0", "iOS", ts("2026-01-01 11:45:00")),
    (4, 1, "bad", "iOS", ts("2026-01-02 09:00:00")),
    (5, 1, None, "iOS", ts("2026-01-02 10:00:00")),
    (6, 1, "6.3.2", "iOS", ts("2026-01-03 10:00:00")),
    # user 2 is deleted, so the crossing does not count.
    (7, 2, "6.3.1", "iOS", ts("2026-01-01 10:00:00")),
    (8, 2, "6.3.3", "iOS", ts("2026-01-02 10:00:00")),
    # user 3 has one report, user 4 never crosses.
    (9, 3, "6.3.1", "iOS", ts("2026-01-01 10:00:00")),
    (10, 4, "6.3.1", "iOS", ts("2026-01-01 10:00:00")),
    (11, 4, "6.3.1", "iOS", ts("2026-01-05 10:00:00")),
    # user 5 has two reports at the same time, ordered by report id, and a
    # report without a time, which is left out.
    (12, 5, "6.3.2", "iOS", ts("2026-01-03 23:00:00")),
    (20, 5, "6.3.1", "iOS", ts("2026-01-04 08:00:00")),
    (21, 5, "6.3.2", "iOS", ts("2026-01-04 08:00:00")),
    (22, 5, "1.0", "iOS", None),
]


def test_compliance_drift_daily(spark):
    users = [(i, None, 1, ts("2025-12-01 00:00:00") if i == 2 else None, "3.5.3") for i in range(1, 6)]
    frames = {
        "users": spark.createDataFrame(users, SCHEMAS["users"]),
        "app_util_info": spark.createDataFrame(DRIFT_REPORTS, SCHEMAS["app_util_info"]),
    }
    drift = compliance.compliance_drift_daily(tables_from_frames(spark, frames))
    assert rows(drift) == [
        (dt.date(2026, 1, 1), 1, 1),
        (dt.date(2026, 1, 2), 1, 0),
        (dt.date(2026, 1, 3), 0, 1),
        (dt.date(2026, 1, 4), 1, 1),
    ]
