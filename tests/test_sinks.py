"""Exports and snapshots: exact file text, rerun behaviour and round trips."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest

from fleetcert import jobs
from fleetcert.plans import coverage
from fleetcert.sinks.exports import export_csv, publish_snapshot, read_csv, read_snapshots
from fleetcert.sinks.storage import computed_once, new_folder
from fleetcert.sources.schemas import SCHEMAS
from fleetcert.sources.tables import load_tables


def test_daily_csv_text_and_rerun(spark, data_dir, tmp_path):
    root = str(tmp_path / "exports")
    location = str(data_dir / "sf0.001")
    back = jobs.export_daily_certified_csv(spark, location, as_of="2026-01-22", output_root=root)
    expected = jobs.daily_certified_users(spark, location).collect()
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in expected]

    files = glob.glob(os.path.join(root, "2026-01-22", "*.csv"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "date,users"
    assert len(lines) == len(expected) + 1
    assert lines[1].split(",")[0] == expected[0].date.isoformat()
    # The NULL issue day is written last, as an empty field.
    assert lines[-1].startswith(",")

    again = jobs.export_daily_certified_csv(spark, location, as_of="2026-01-22", output_root=root)
    assert again.count() == len(expected)
    assert len(glob.glob(os.path.join(root, "2026-01-22", "*.csv"))) == 1


def test_snapshot_rerun_replaces_only_its_date(spark, data_dir):
    location = str(data_dir / "sf0.001")
    table = new_folder(spark, "test-snapshots")
    report = coverage.certified_users_by_country(load_tables(spark, location))
    once = sorted((tuple(r) for r in report.collect()), key=repr)
    for day in ["2026-01-14", "2026-01-22", "2026-01-14"]:
        publish_snapshot(report, table, day)
    back = read_snapshots(spark, table, jobs.CERTIFIED_BY_COUNTRY_SCHEMA)
    rows = sorted((tuple(r) for r in back.collect()), key=repr)
    by_date = {}
    for day, *rest in rows:
        by_date.setdefault(day, []).append(tuple(rest))
    assert sorted(by_date) == [dt.date(2026, 1, 14), dt.date(2026, 1, 22)]
    assert all(sorted(v, key=repr) == once for v in by_date.values())


def test_quality_table_keeps_other_dates(spark, data_dir):
    location = str(data_dir / "sf0.001")
    table = new_folder(spark, "test-quality")
    jobs.source_quality_report(spark, location, as_of="2026-01-21", table=table)
    jobs.source_quality_report(spark, location, as_of="2026-01-22", table=table)
    back = read_snapshots(spark, table, jobs.QUALITY_SCHEMA)
    days = {r.snapshot_date for r in back.select("snapshot_date").distinct().collect()}
    assert days == {dt.date(2026, 1, 21), dt.date(2026, 1, 22)}
    assert back.count() == 2 * 22


def test_an_empty_rerun_empties_its_date(spark):
    table = new_folder(spark, "test-empty-rerun")
    report = spark.createDataFrame([("Italy", 3)], jobs.CERTIFIED_BY_COUNTRY_SCHEMA)
    publish_snapshot(report, table, "2026-01-14")
    publish_snapshot(report, table, "2026-01-22")
    publish_snapshot(report.limit(0), table, "2026-01-14")
    back = read_snapshots(spark, table, jobs.CERTIFIED_BY_COUNTRY_SCHEMA).collect()
    assert [tuple(r) for r in back] == [(dt.date(2026, 1, 22), "Italy", 3)]


def test_reports_write_the_rows_they_return(spark, data_dir, tmp_path):
    location, root = str(data_dir / "sf0.001"), str(tmp_path / "exports")
    rows = jobs.certified_users_by_country(spark, location, as_of="2026-01-22", output_root=root)
    written = read_csv(spark, f"{root}/2026-01-22", jobs.CERTIFIED_BY_COUNTRY_SCHEMA)
    assert sorted(map(tuple, written.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)

    table = str(tmp_path / "progress")
    series = jobs.rollout_progress(spark, location, as_of="2026-01-22", table=table)
    kept = read_snapshots(spark, table, series.schema).drop("snapshot_date")
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, series.collect()))


def test_minimum_versions_are_a_parameter(spark, data_dir, tmp_path):
    location, root = str(data_dir / "sf0.001"), str(tmp_path / "exports")
    assert jobs.non_compliant_users(spark, location, policy="0,0,1,2,3,4", output_root=root).where("app_not_meeting").count() < (
        jobs.non_compliant_users(spark, location, policy="9.9.9,9.9", output_root=root).where("app_not_meeting").count()
    )


def test_daily_run_exports_every_report(spark, data_dir, tmp_path):
    location, root = str(data_dir / "sf0.001"), str(tmp_path / "run")
    jobs.daily_report_run(spark, location, as_of="2026-01-14", output_root=root)
    run = jobs.daily_report_run(spark, location, as_of="2026-01-22", window_start="2027-01-01", output_root=root).collect()
    assert len(run) == 15 and {r.run_date for r in run} == {dt.date(2026, 1, 22)}
    written = {r.report: r.rows for r in run}
    assert written["non_compliant_users"] == jobs.non_compliant_users(spark, location, output_root=str(tmp_path / "one")).count()
    for name in written:
        assert sorted(os.listdir(f"{root}/{name}")) == ["2026-01-14", "2026-01-22"]
    # A report without rows is an export with a header.
    (empty,) = glob.glob(f"{root}/certificate_counts_in_window/2026-01-22/*.csv")
    assert written["certificate_counts_in_window"] == 0 and open(empty).read() == "certificate_date,certificates_created\n"


def test_daily_run_computes_shared_parts_once(spark, data_dir, tmp_path, monkeypatch):
    """Exports come from kept parts where reports have them in common, and are not read again to be counted."""
    plans = {}

    def export(report, folder):
        export_csv(report, folder)
        plans[folder.split("/")[-2]] = report._jdf.queryExecution().withCachedData().toString()

    monkeypatch.setattr(jobs, "export_csv", export)
    monkeypatch.setattr(type(spark.read), "csv", lambda *_, **__: pytest.fail("an export was read again"))
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    jobs.daily_report_run(spark, str(data_dir / "sf0.001"), output_root=str(tmp_path))
    assert {name for name, plan in plans.items() if "InMemoryRelation" in plan} == {
        "cert_status_by_country_active",
        "certified_users_by_country",
        "certified_users_by_country_with_total",
        "uncertified_users_by_country",
        "uncertified_users_last_procedure",
        "rollout_progress_active",
        "non_compliant_users",
        "non_compliant_profiles",
        "non_compliant_profiles_with_usage",
        "compliant_uncertified_users",
    }
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


def test_daily_run_over_empty_tables(spark, tmp_path):
    location = str(tmp_path / "tables")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{location}/{name}.parquet")
    run = jobs.daily_report_run(spark, location, output_root=str(tmp_path / "out")).collect()
    for report, _, rows in run:
        lines = sum(open(part).read().count("\n") - 1 for part in glob.glob(f"{tmp_path}/out/{report}/*/*.csv"))
        assert rows == lines
    assert len(run) == 15 and {r.report: r.rows for r in run}["non_compliant_users"] == 0


def test_frames_kept_by_the_session_stay(spark):
    kept, new = spark.range(5).selectExpr("id + 1 AS a").cache(), spark.range(5).selectExpr("id + 2 AS b")
    with computed_once(kept, new):
        assert new.storageLevel.useDisk and not new.storageLevel.useMemory
    assert kept.storageLevel.useMemory and not new.storageLevel.useDisk
    kept.unpersist()
