"""Lapsed certificates, re-issues, device firmware and erasure on a few made-up rows, worked out by hand."""

from __future__ import annotations

import datetime as dt

from fleetcert import jobs
from fleetcert.plans import certificates, compliance
from fleetcert.sources.schemas import SCHEMAS
from fleetcert.sources.tables import tables_from_frames


def at(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def tables(spark, **rows):
    return tables_from_frames(spark, {name: spark.createDataFrame(own, SCHEMAS[name]) for name, own in rows.items()})


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_lapsed_users(spark):
    log = [
        # Revoked, then expired as well: it ended when it was revoked.
        (1, 10, 1, "issued", at(1)), (2, 10, 1, "revoked", at(3)), (3, 10, 1, "expired", at(5)),
        # One of two certificates still holds.
        (4, 20, 2, "issued", at(1)), (5, 20, 2, "expired", at(2)), (6, 21, 2, "issued", at(2)),
        # Two end together, one of them revoked; an end without an issue is no certificate.
        (7, 30, 3, "issued", at(1)), (8, 30, 3, "expired", at(4)), (9, 31, 3, "issued", at(1)), (10, 31, 3, "revoked", at(4)),
        (11, 32, 3, "revoked", at(9)),
        # Ends after the reference date; belongs to a deleted user; has no user.
        (12, 40, 4, "issued", at(1)), (13, 40, 4, "expired", at(11)),
        (14, 50, 5, "issued", at(1)), (15, 50, 5, "expired", at(2)),
        (16, 60, None, "issued", at(1)), (17, 60, None, "expired", at(2)),
    ]
    users = [(i, None, None, at(1) if i == 5 else None, None) for i in range(1, 6)]
    t = tables(spark, certificate_log=log, users=users)
    assert rows(certificates.lapsed_certificate_users(t, "2026-01-10")) == [(1, 1, at(3), "revoked"), (3, 2, at(4), "revoked")]
    assert (4, 1, at(11), "expired") in rows(certificates.lapsed_certificate_users(t, "2026-01-11"))


def test_reissue_intervals(spark):
    almost = at(3, 1) - dt.timedelta(microseconds=1)
    t = tables(spark, user_certificates=[(1, at(3, 1)), (1, at(1)), (1, at(1)), (1, almost), (2, at(1)), (None, at(1)), (2, None)])
    assert rows(certificates.certificate_reissue_intervals(t)) == [
        (1, 2, at(1), at(1), 0, True),
        (1, 3, at(1), almost, 2 * 86400 + 3599, False),
        (1, 4, almost, at(3, 1), 0, False),
    ]


def test_versions_in_use(spark):
    t = tables(
        spark,
        user_certificates=[(1, at(5)), (1, at(5)), (1, at(7)), (2, at(5)), (None, at(5))],
        app_util_info=[
            (1, 1, "6.1", None, at(2)), (2, 1, "6.2", None, at(5)), (3, 1, None, None, at(5)), (4, 1, "6.3", None, at(5, 1)), (5, 2, "6.9", None, at(6)),
        ],
        device=[(1, 1, None, None), (2, 1, None, None)],
        device_sync=[(1, 1, "3.1", at(1)), (2, 2, "3.2", at(4)), (3, 1, "3.3", at(6)), (4, 9, "3.9", at(4))],
    )
    assert rows(certificates.versions_at_certification(t)) == [("6.2", "3.2", 1, 1), ("6.3", "3.3", 1, 1), (None, None, 1, 1)]


def test_device_firmware(spark):
    t = tables(
        spark,
        users=[(1, None, None, None, "3.5.2"), (2, None, None, None, None), (3, None, None, at(1), "3.5.3"), (4, None, None, None, "3.5.3")],
        device=[(1, 1, None, None), (2, 1, None, None), (3, 2, None, None), (4, 3, None, None)],
        device_sync=[(1, 1, "3.5.2", at(1)), (2, 2, "3.5.3", at(2)), (3, 1, None, at(3)), (4, 3, "4.0.0", None), (5, 4, "3.5.3", at(1))],
    )
    assert rows(compliance.device_firmware_compliance(t)) == [
        (1, 2, "3.5.3", at(2), "3.5.2", True, False),
        (2, 3, "4.0.0", None, None, False, False),
    ]


def test_erasing_again_removes_nothing(spark, data_dir, tmp_path):
    first = jobs.erase_deleted_users(spark, str(data_dir / "odd"), output_root=str(tmp_path / "first")).collect()
    assert len(first) == 10 and all(r.removed_rows > 0 for r in first if r.table_name == "users")
    again = jobs.erase_deleted_users(spark, str(tmp_path / "first"), output_root=str(tmp_path / "again")).collect()
    assert [(r.table_name, 0, r.kept_rows) for r in first] == [tuple(r) for r in again]
