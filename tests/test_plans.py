"""Physical plans: no Python UDFs, no Cartesian products, filters and columns pushed into scans."""

from __future__ import annotations

import inspect

import pytest

from fleetcert import jobs
from fleetcert.plans import compliance, coverage, quality, rollout
from fleetcert.sources.tables import load_tables

# Jobs that write files, fit a model or iterate before returning; their plans are checked elsewhere.
SIDE_EFFECTS = {
    "export_daily_certified_csv",
    "publish_report_snapshot",
    "certificate_uptake_propensity",
    "device_sharing_groups",
    "household_components",
}
REPORTS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "location"]
    and name not in SIDE_EFFECTS
)
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_udf_or_cartesian_join(spark, data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, f"{name}: {operator}"


@pytest.mark.parametrize(
    "plan",
    [
        coverage.cert_status_by_country,
        coverage.certified_users_by_country,
        coverage.uncertified_users_by_country,
        rollout.daily_certified_users,
        compliance.non_compliant_users,
        compliance.compliant_uncertified_users,
        lambda t: rollout.rollout_progress(t, "2026-01-22"),
        lambda t: rollout.rollout_progress_active(t, "2026-01-22"),
        lambda t: quality.source_quality_report(t, "2026-01-22"),
        quality.quarantine_unparseable_versions,
    ],
)
def test_plans_behind_written_reports(spark, data_dir, plan):
    text = physical_plan(plan(load_tables(spark, str(data_dir / "sf0.001"))))
    assert not [operator for operator in FORBIDDEN if operator in text]


def test_date_bounds_reach_the_scan(spark, data_dir):
    df = jobs.certificate_counts_in_window(spark, str(data_dir / "sf0.001"), as_of="2026-01-22")
    plan = physical_plan(df)
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at,2025-12-23T00:00)" in plan


def test_unused_user_columns_are_pruned(spark, data_dir):
    plan = physical_plan(coverage.uncertified_users_by_country(load_tables(spark, str(data_dir / "sf0.001"))))
    users_scans = [line for line in plan.splitlines() if "users.parquet" in line or "ReadSchema: struct<id:bigint," in line]
    assert users_scans
    assert "firmware_version" not in "".join(users_scans)
    assert "common_id" not in "".join(users_scans)


def test_latest_report_combines_before_the_shuffle(spark, data_dir):
    plan = physical_plan(jobs.latest_app_report(spark, str(data_dir / "sf0.001")))
    # A partial aggregate below the exchange reduces a chatty user's rows on every map task.
    assert plan.count("SortAggregate") + plan.count("HashAggregate") >= 2
    assert "Window" not in plan
