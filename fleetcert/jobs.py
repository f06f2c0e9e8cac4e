"""Job entry points: one function per report, taking ``(spark, location)``.

``location`` is the folder holding the raw tables as ``<table>.parquet``. Each
job binds the tables lazily, builds its report and returns the DataFrame
without running it; callers show, collect or write it. Report parameters are
keyword arguments with the documented defaults.

Reports that look back from a reference date take ``as_of``. When it is left
out they use ``REPORT_DATE``, the reporting date of the published rollout
snapshot, so that repeated runs over the same tables give the same figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcert.functions.dates import DateLike, parse_date
from fleetcert.functions.versions import FOUR_PART_POLICY, STRICT_POLICY, VersionPolicy
from fleetcert.operators.cohorts import active_cohort, certificate_holders
from fleetcert.plans import (
    activity,
    anonymous,
    approximate,
    certificates,
    changes,
    compliance,
    coverage,
    day_sketches,
    device_numbers,
    erasure,
    forecasting,
    graphs,
    level_shifts,
    profiles,
    propensity,
    quality,
    reading_shifts,
    rollout,
    version_history,
    waiting,
)
from fleetcert.sinks.exports import dated_folder, export_csv, publish_snapshot, read_csv, read_snapshots
from fleetcert.sinks.storage import computed_once, kept_folder, new_folder
from fleetcert.sources.tables import load_tables

# Reference date used when a job is run without ``as_of``.
REPORT_DATE = dt.date(2026, 1, 22)
# Length of the default range of the calendar-style series, ending at ``as_of``.
SERIES_DAYS = 60


QUALITY_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("failing_rows", T.LongType()),
        T.StructField("rows_checked", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("version", T.StringType()),
    ]
)
DAILY_CERTIFIED_SCHEMA = T.StructType([T.StructField("date", T.DateType()), T.StructField("users", T.LongType())])
CERTIFIED_BY_COUNTRY_SCHEMA = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("users_with_certificate", T.LongType())]
)
RUN_SCHEMA = T.StructType(
    [T.StructField("report", T.StringType()), T.StructField("run_date", T.DateType()), T.StructField("rows", T.LongType())]
)
ERASURE_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("removed_rows", T.LongType()),
        T.StructField("kept_rows", T.LongType()),
    ]
)
# Run dates of the published certified-users-by-country snapshots; the first one was run again.
SNAPSHOT_DATES = (dt.date(2026, 1, 14), REPORT_DATE, dt.date(2026, 1, 14))


# Ranges of dates that the dashboard shows: the surge, the weeks after it, and both.
DASHBOARD_RANGES = (
    (dt.date(2025, 11, 24), dt.date(2025, 12, 31)),
    (dt.date(2026, 1, 1), REPORT_DATE),
    (dt.date(2025, 11, 24), REPORT_DATE),
)

# Minimum versions as a policy, or as text: ``6.3.2,2.5.3,3.5.3``.
Policy = VersionPolicy | str


def _policy(policy: Policy) -> VersionPolicy:
    return VersionPolicy.parse(policy) if isinstance(policy, str) else policy


def _exported(report: DataFrame, name: str, root: str | None, run_date: DateLike | None = None) -> DataFrame:
    """The rows of a report, computed once, after writing them as CSV with a header."""
    rows = report.checkpoint()
    folder = root or kept_folder(report.sparkSession, f"exports/{name}")
    export_csv(rows, dated_folder(folder, run_date) if run_date else folder)
    return rows


def _published(report: DataFrame, name: str, table: str | None, run_date: DateLike) -> DataFrame:
    """The rows of a report, computed once, after storing them under the run date in a dated table."""
    rows = report.checkpoint()
    publish_snapshot(rows, table or kept_folder(report.sparkSession, f"dated/{name}"), run_date)
    return rows


def _series_start(as_of: DateLike) -> dt.date:
    return parse_date(as_of) - dt.timedelta(days=SERIES_DAYS)


def cert_status_by_country(
    spark: SparkSession, location: str, output_root: str | None = None
) -> DataFrame:
    """Certificate rows and uncertified users per country group, with a Total row; also exported as CSV."""
    return _exported(coverage.cert_status_by_country(load_tables(spark, location)), "cert_status_by_country", output_root)


def status_by_country_distinct_users(spark: SparkSession, location: str) -> DataFrame:
    """``cert_status_by_country`` counting each certified user once."""
    return coverage.status_by_country_distinct_users(load_tables(spark, location))


def cert_status_by_country_active(spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, days: int = 30) -> DataFrame:
    """``cert_status_by_country`` for users with a measured photo in the lookback."""
    return coverage.cert_status_by_country_active(load_tables(spark, location), as_of, days)


def certified_users_by_country(
    spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, output_root: str | None = None
) -> DataFrame:
    """Distinct certified live users per country group; also exported as CSV, in a folder named by the run date."""
    return _exported(coverage.certified_users_by_country(load_tables(spark, location)), "certified_users_by_country", output_root, as_of)


def certified_users_by_country_with_total(spark: SparkSession, location: str) -> DataFrame:
    """Distinct certified live users per country group, then a Total row."""
    return coverage.certified_users_by_country_with_total(load_tables(spark, location))


def uncertified_users_by_country(
    spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, output_root: str | None = None
) -> DataFrame:
    """Live users without a certificate per country group; also exported as CSV, in a folder named by the run date."""
    return _exported(coverage.uncertified_users_by_country(load_tables(spark, location)), "uncertified_users_by_country", output_root, as_of)


def uncertified_users_last_procedure(spark: SparkSession, location: str) -> DataFrame:
    """Uncertified live users with their latest measurement procedure."""
    return coverage.uncertified_users_last_procedure(load_tables(spark, location))


def daily_certified_users(
    spark: SparkSession, location: str, output_root: str | None = None
) -> DataFrame:
    """Distinct certified users per issue day over all history; also exported as CSV."""
    return _exported(rollout.daily_certified_users(load_tables(spark, location)), "daily_certified_users", output_root)


def certificate_histogram_since(spark: SparkSession, location: str, since: DateLike = rollout.HISTOGRAM_SINCE) -> DataFrame:
    """Distinct certified users per day from ``since`` on."""
    return rollout.certificate_histogram_since(load_tables(spark, location), since)


def certificate_counts_in_window(
    spark: SparkSession,
    location: str,
    as_of: DateLike = REPORT_DATE,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> DataFrame:
    """Distinct certified users per day within optional bounds (default: last 30 days)."""
    return rollout.certificate_counts_in_window(load_tables(spark, location), as_of, start, end)


def rollout_progress(
    spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, start: DateLike = rollout.PROGRESS_START, table: str | None = None
) -> DataFrame:
    """Daily new and cumulative certificate rows of live users, and the remainder; kept as a dated dashboard table."""
    return _published(rollout.rollout_progress(load_tables(spark, location), as_of, start), "rollout_progress", table, as_of)


def rollout_progress_active(
    spark: SparkSession,
    location: str,
    as_of: DateLike = REPORT_DATE,
    start: DateLike = rollout.PROGRESS_START,
    days: int = 30,
    table: str | None = None,
) -> DataFrame:
    """``rollout_progress`` for the users active at ``as_of``; kept as a dated dashboard table."""
    return _published(rollout.rollout_progress_active(load_tables(spark, location), as_of, start, days), "rollout_progress_active", table, as_of)


def certificate_calendar(
    spark: SparkSession, location: str, start: DateLike | None = None, end: DateLike = REPORT_DATE
) -> DataFrame:
    """Gap-free daily certificate rows and users; by default the 60 days up to ``end``."""
    return rollout.certificate_calendar(load_tables(spark, location), start or _series_start(end), end)


def cumulative_certified_users_daily(
    spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, start: DateLike = rollout.PROGRESS_START
) -> DataFrame:
    """Distinct live users certified so far per day, and those still uncertified."""
    return rollout.cumulative_certified_users_daily(load_tables(spark, location), as_of, start)


def rollout_progress_by_country(
    spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, start: DateLike = rollout.PROGRESS_START
) -> DataFrame:
    """Distinct certified live users so far per country group and day."""
    return rollout.rollout_progress_by_country(load_tables(spark, location), as_of, start)


def repeat_certificate_users(spark: SparkSession, location: str) -> DataFrame:
    """Users holding two or more distinct certificates."""
    return rollout.repeat_certificate_users(load_tables(spark, location))


def certificate_reissue_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Time between consecutive certificate rows of each user; zero for repeated rows."""
    return certificates.certificate_reissue_intervals(load_tables(spark, location))


def lapsed_certificate_users(spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE) -> DataFrame:
    """Live users whose certificates have all been revoked or expired, to be certified again."""
    return certificates.lapsed_certificate_users(load_tables(spark, location), as_of)


def versions_at_certification(spark: SparkSession, location: str) -> DataFrame:
    """Which app and firmware versions were in use when certificates were issued."""
    return certificates.versions_at_certification(load_tables(spark, location))


def latest_app_report(spark: SparkSession, location: str) -> DataFrame:
    """Every user's newest app report carrying a version."""
    return profiles.latest_app_report(load_tables(spark, location))


def latest_numeric_app_report(spark: SparkSession, location: str) -> DataFrame:
    """Every user's newest app report with a strictly numeric version."""
    return profiles.latest_numeric_app_report(load_tables(spark, location))


def latest_device_number(spark: SparkSession, location: str) -> DataFrame:
    """Every user's device number from the most recently synced device."""
    return profiles.latest_device_number(load_tables(spark, location))


def account_roles(spark: SparkSession, location: str) -> DataFrame:
    """Role of every live user within their account."""
    return profiles.account_roles(load_tables(spark, location))


def platform_by_report(spark: SparkSession, location: str) -> DataFrame:
    """Platform class of every app report."""
    return profiles.platform_by_report(load_tables(spark, location))


def usage_summary(spark: SparkSession, location: str) -> DataFrame:
    """Per user: last photo date, distinct procedures and photos."""
    return profiles.usage_summary(load_tables(spark, location))


def last_procedure_per_user(spark: SparkSession, location: str) -> DataFrame:
    """Per user: latest procedure time and distinct procedure times."""
    return profiles.last_procedure_per_user(load_tables(spark, location))


def live_users(spark: SparkSession, location: str) -> DataFrame:
    """Users not soft-deleted, with their raw country name."""
    return profiles.live_users(load_tables(spark, location))


def version_keys(spark: SparkSession, location: str) -> DataFrame:
    """Major, key and parseable flag of every distinct version text."""
    return profiles.version_keys(load_tables(spark, location))


def shared_device_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Normalised device numbers registered to two or more users."""
    return profiles.shared_device_numbers(load_tables(spark, location))


def non_compliant_users(
    spark: SparkSession, location: str, policy: Policy = STRICT_POLICY, output_root: str | None = None
) -> DataFrame:
    """Live users below the app or firmware minimum, with flags; also exported as CSV."""
    return _exported(compliance.non_compliant_users(load_tables(spark, location), _policy(policy)), "non_compliant_users", output_root)


def non_compliant_profiles(spark: SparkSession, location: str, policy: Policy = STRICT_POLICY) -> DataFrame:
    """Non-compliant live users with platform, device number and role."""
    return compliance.non_compliant_profiles(load_tables(spark, location), _policy(policy))


def non_compliant_profiles_with_usage(spark: SparkSession, location: str, policy: Policy = STRICT_POLICY) -> DataFrame:
    """Non-compliant profiles with last photo date and procedures."""
    return compliance.non_compliant_profiles_with_usage(load_tables(spark, location), _policy(policy))


def certified_but_non_compliant(spark: SparkSession, location: str) -> DataFrame:
    """Certified live users whose latest app or firmware is below the minimum."""
    return compliance.certified_but_non_compliant(load_tables(spark, location))


def compliance_drift_daily(spark: SparkSession, location: str) -> DataFrame:
    """Per day, live users whose app reports crossed the app minimum, in each direction."""
    return compliance.compliance_drift_daily(load_tables(spark, location))


def compliant_uncertified_users(
    spark: SparkSession, location: str, policy: Policy = FOUR_PART_POLICY, as_of: DateLike = REPORT_DATE, output_root: str | None = None
) -> DataFrame:
    """Live users meeting both minimums who hold no certificate; also exported as CSV, in a folder named by the run date."""
    return _exported(compliance.compliant_uncertified_users(load_tables(spark, location), _policy(policy)), "compliant_uncertified_users", output_root, as_of)


def policy_disagreement_users(spark: SparkSession, location: str) -> DataFrame:
    """Live users passing exactly one of the two firmware policies."""
    return compliance.policy_disagreement_users(load_tables(spark, location))


def users_without_app_report(spark: SparkSession, location: str) -> DataFrame:
    """Live users without any versioned app report."""
    return compliance.users_without_app_report(load_tables(spark, location))


def firmware_policy_check(spark: SparkSession, location: str, policy: Policy = STRICT_POLICY) -> DataFrame:
    """Firmware compliance flag of every live user."""
    return compliance.firmware_policy_check(load_tables(spark, location), _policy(policy))


def device_firmware_compliance(spark: SparkSession, location: str, policy: Policy = STRICT_POLICY) -> DataFrame:
    """Firmware verdict on every live user's last synced device and on the version stored with the user."""
    return compliance.device_firmware_compliance(load_tables(spark, location), _policy(policy))


def app_version_distribution(spark: SparkSession, location: str, policy: Policy = STRICT_POLICY) -> DataFrame:
    """Live users per country and latest app version."""
    return compliance.app_version_distribution(load_tables(spark, location), _policy(policy))


def firmware_distribution_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Live users per country and firmware version."""
    return compliance.firmware_distribution_by_country(load_tables(spark, location))


def platform_mix_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Live users per country by platform of their latest report."""
    return compliance.platform_mix_by_country(load_tables(spark, location))


def compliance_funnel_by_country(spark: SparkSession, location: str) -> DataFrame:
    """Live users per country in their rollout stage."""
    return compliance.compliance_funnel_by_country(load_tables(spark, location))


def certificate_coverage_by_account(spark: SparkSession, location: str) -> DataFrame:
    """Per account: live and certified members."""
    return compliance.certificate_coverage_by_account(load_tables(spark, location))


def days_to_certificate(spark: SparkSession, location: str, policy: Policy = STRICT_POLICY) -> DataFrame:
    """Days from first compliant app report to first certificate."""
    return compliance.days_to_certificate(load_tables(spark, location), _policy(policy))


def active_users(spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, days: int = 30) -> DataFrame:
    """Live users with a measured photo in the lookback before ``as_of``."""
    return profiles.active_users(load_tables(spark, location), as_of, days)


def stale_app_users(spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, days: int = 30) -> DataFrame:
    """Live users silent for more than ``days`` days before ``as_of``, or never reporting."""
    return compliance.stale_app_users(load_tables(spark, location), as_of, days)


def measurement_activity_daily(spark: SparkSession, location: str) -> DataFrame:
    """Per day: photos taken, photos with a measure, distinct measuring users."""
    return activity.measurement_activity_daily(load_tables(spark, location))


def daily_active_users_rolling(
    spark: SparkSession, location: str, start: DateLike | None = None, end: DateLike = REPORT_DATE, days: int = 30
) -> DataFrame:
    """Live users active in the ``days`` days up to each day; by default the 60 days up to ``end``."""
    return activity.daily_active_users_rolling(load_tables(spark, location), start or _series_start(end), end, days)


def app_upgrade_adoption_daily(
    spark: SparkSession, location: str, start: DateLike | None = None, end: DateLike = REPORT_DATE, policy: Policy = STRICT_POLICY
) -> DataFrame:
    """Per day: reporting users and those on an app version meeting the minimum."""
    return activity.app_upgrade_adoption_daily(load_tables(spark, location), start or _series_start(end), end, _policy(policy))


def certificate_cohort_activity(spark: SparkSession, location: str) -> DataFrame:
    """Weekly first-certificate cohorts and how many keep measuring each following week."""
    return activity.certificate_cohort_activity(load_tables(spark, location))


def top_reporting_users(spark: SparkSession, location: str, k: int = 20) -> DataFrame:
    """The users sending the most app reports."""
    return activity.top_reporting_users(load_tables(spark, location), k)


def app_version_downgrades(spark: SparkSession, location: str) -> DataFrame:
    """Users whose app version went backwards between consecutive reports."""
    return activity.app_version_downgrades(load_tables(spark, location))


def late_photo_uploads(spark: SparkSession, location: str, hours: int = 24) -> DataFrame:
    """Per user: photos uploaded more than ``hours`` after being taken."""
    return activity.late_photo_uploads(load_tables(spark, location), hours)


def implausible_readings(spark: SparkSession, location: str) -> DataFrame:
    """Per user and measure type: implausible or missing readings."""
    return activity.implausible_readings(load_tables(spark, location))


def source_quality_report(
    spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, table: str | None = None
) -> DataFrame:
    """Rows breaking each data rule in every raw table; kept under ``as_of`` in a dated quality table."""
    return _published(quality.source_quality_report(load_tables(spark, location), as_of), "source_quality", table, as_of)


def quarantine_unparseable_versions(spark: SparkSession, location: str, table: str | None = None) -> DataFrame:
    """Users and app reports whose version text cannot be parsed, written to a table of their own.

    ``quality.without_unparseable`` gives the reports the clean rows.
    """
    target = table or kept_folder(spark, "quarantine/unparseable_versions")
    quality.quarantine_unparseable_versions(load_tables(spark, location)).write.mode("overwrite").parquet(target)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(target)


def orphan_reference_rows(spark: SparkSession, location: str) -> DataFrame:
    """Fact rows whose user or photo reference points nowhere."""
    return quality.orphan_reference_rows(load_tables(spark, location))


def dedupe_certificates(spark: SparkSession, location: str) -> DataFrame:
    """Certificate rows with exact repeats collapsed and counted."""
    return quality.dedupe_certificates(load_tables(spark, location))


def export_daily_certified_csv(
    spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, output_root: str | None = None
) -> DataFrame:
    """Write the daily certified-user series as one CSV file under ``output_root/as_of``.

    The series has one row per day, so it is gathered into a single ordered
    file. Rerunning replaces the folder. Returns the file read back with the
    declared schema. Without ``output_root`` it lies in the
    shared checkpoint location.
    """
    folder = dated_folder(output_root or kept_folder(spark, "exports/daily_series"), as_of)
    export_csv(rollout.daily_certified_users(load_tables(spark, location)), folder, single_file=True)
    return read_csv(spark, folder, DAILY_CERTIFIED_SCHEMA)


def publish_report_snapshot(
    spark: SparkSession,
    location: str,
    snapshot_dates: tuple[DateLike, ...] = SNAPSHOT_DATES,
    table: str | None = None,
) -> DataFrame:
    """Store ``certified_users_by_country`` under each run date in a date-partitioned table.

    Each run replaces only its own date, so reruns and restarts leave every
    date's rows exactly once. Returns the whole table after the runs.
    """
    target = table or new_folder(spark, "snapshots/certified_users_by_country")
    tables = load_tables(spark, location)
    for day in snapshot_dates:
        publish_snapshot(coverage.certified_users_by_country(tables), target, day)
    return read_snapshots(spark, target, CERTIFIED_BY_COUNTRY_SCHEMA)


def device_sharing_groups(spark: SparkSession, location: str) -> DataFrame:
    """Users connected through shared device numbers, directly or through chains."""
    return graphs.device_sharing_groups(load_tables(spark, location))


def household_components(spark: SparkSession, location: str) -> DataFrame:
    """Households of users linked by account number or shared device."""
    return graphs.household_components(load_tables(spark, location))


def approx_daily_certified_users(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct certified users per issue day."""
    return approximate.approx_daily_certified_users(load_tables(spark, location))


def approx_active_users_by_country(spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, days: int = 30) -> DataFrame:
    """Estimated active users per country group."""
    return approximate.approx_active_users_by_country(load_tables(spark, location), as_of, days)


def approx_upload_delay_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Approximate upload delay quantiles per upload day."""
    return approximate.approx_upload_delay_quantiles(load_tables(spark, location))


def anomalous_certificate_days(spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE) -> DataFrame:
    """Issue days departing sharply from the trailing level (outages, surges)."""
    return forecasting.anomalous_certificate_days(load_tables(spark, location), as_of)


def rollout_completion_forecast(
    spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, target_share: float = forecasting.TARGET_SHARE
) -> DataFrame:
    """Per country group, the projected day a target share of live users is certified."""
    return forecasting.rollout_completion_forecast(load_tables(spark, location), as_of, target_share)


def certificate_uptake_propensity(
    spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, horizon: int = propensity.HORIZON_DAYS
) -> DataFrame:
    """Ready, uncertified live users scored by their chance of a certificate within ``horizon`` days."""
    return propensity.certificate_uptake_propensity(load_tables(spark, location), as_of, horizon)


def daily_report_run(
    spark: SparkSession,
    location: str,
    as_of: DateLike = REPORT_DATE,
    progress_start: DateLike = rollout.PROGRESS_START,
    histogram_since: DateLike = rollout.HISTOGRAM_SINCE,
    window_start: DateLike | None = None,
    policy: Policy = STRICT_POLICY,
    ready_policy: Policy = FOUR_PART_POLICY,
    output_root: str | None = None,
) -> DataFrame:
    """Export every dashboard report of one date as CSV, and list the reports with their rows.

    Each report goes to ``output_root/<report>/<date>``; a rerun replaces that
    date's exports only. ``ready_policy`` holds the minimums of the ready but
    uncertified users, ``policy`` those of the other compliance reports. What
    several reports start from is computed once, and rows are counted as they
    are written.
    """
    t, day, minimums = load_tables(spark, location), parse_date(as_of), _policy(policy)
    reports = {
        "cert_status_by_country": coverage.cert_status_by_country(t),
        "cert_status_by_country_active": coverage.cert_status_by_country_active(t, day),
        "certified_users_by_country": coverage.certified_users_by_country(t),
        "certified_users_by_country_with_total": coverage.certified_users_by_country_with_total(t),
        "uncertified_users_by_country": coverage.uncertified_users_by_country(t),
        "uncertified_users_last_procedure": coverage.uncertified_users_last_procedure(t),
        "daily_certified_users": rollout.daily_certified_users(t),
        "certificate_histogram_since": rollout.certificate_histogram_since(t, histogram_since),
        "certificate_counts_in_window": rollout.certificate_counts_in_window(t, day, window_start),
        "rollout_progress": rollout.rollout_progress(t, day, progress_start),
        "rollout_progress_active": rollout.rollout_progress_active(t, day, progress_start),
        "non_compliant_users": compliance.non_compliant_users(t, minimums),
        "non_compliant_profiles": compliance.non_compliant_profiles(t, minimums),
        "non_compliant_profiles_with_usage": compliance.non_compliant_profiles_with_usage(t, minimums),
        "compliant_uncertified_users": compliance.compliant_uncertified_users(t, _policy(ready_policy)),
    }
    root = (output_root or kept_folder(spark, "exports/daily_run")).rstrip("/")
    shared = [
        active_cohort(t.users, t.photo_metadata, t.photo_measures, day),
        certificate_holders(t.user_certificates),
        profiles.latest_report(t.app_util_info),
        compliance.failing_profiles(t, minimums),
    ]
    written = []
    with computed_once(*shared):
        for name, report in reports.items():
            count = Observation()
            export_csv(report.observe(count, F.count(F.lit(1)).alias("rows")), dated_folder(f"{root}/{name}", day))
            written.append((name, day, count.get["rows"]))
    return spark.createDataFrame(written, RUN_SCHEMA)


def erase_deleted_users(
    spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, output_root: str | None = None
) -> DataFrame:
    """Write every table without the data of deleted users, and count the rows removed and kept.

    The tables land as ``output_root/<table>.parquet``, which must not be
    ``location``; the source tables are left for their owner to replace.
    """
    t = load_tables(spark, location)
    root = (output_root or new_folder(spark, "erased")).rstrip("/")
    counts = []
    for name, kept in erasure.without_deleted_users(t, as_of).items():
        kept.write.mode("overwrite").parquet(f"{root}/{name}.parquet")
        left = spark.read.schema(kept.schema).parquet(f"{root}/{name}.parquet").count()
        counts.append((name, t.table(name).count() - left, left))
    return spark.createDataFrame(counts, ERASURE_SCHEMA)


def coverage_with_subtotals(spark: SparkSession, location: str) -> DataFrame:
    """Certificate coverage by country, platform and app version, with every subtotal."""
    return coverage.coverage_with_subtotals(load_tables(spark, location))


def certificate_waiting_curve(
    spark: SparkSession, location: str, as_of: DateLike = REPORT_DATE, policy: Policy = STRICT_POLICY
) -> DataFrame:
    """Share of users still uncertified n days after their app first met the minimum, per country."""
    return waiting.certificate_waiting_curve(load_tables(spark, location), as_of, _policy(policy))


def keep_non_compliant_list(
    spark: SparkSession, location: str, day: DateLike = REPORT_DATE, policy: Policy = STRICT_POLICY, table: str | None = None
) -> DataFrame:
    """Keep the list of non-compliant users of one date, replacing that date's copy only; returns all dates kept."""
    target = table or kept_folder(spark, "dated/non_compliant_users")
    publish_snapshot(changes.non_compliant_on(load_tables(spark, location), day, _policy(policy)), target, day)
    return read_snapshots(spark, target, changes.LISTED)


def non_compliant_user_changes(
    spark: SparkSession,
    location: str,
    earlier: DateLike = SNAPSHOT_DATES[0],
    later: DateLike = REPORT_DATE,
    policy: Policy = STRICT_POLICY,
    table: str | None = None,
) -> DataFrame:
    """Who joined, left or changed on the list of non-compliant users between two dates.

    Both dates' lists are made anew and kept in a dated table. To compare copies
    as they were kept, read the table and call ``changes.list_changes``.
    """
    target = table or new_folder(spark, "compared/non_compliant_users")
    for day in {parse_date(earlier), parse_date(later)}:
        keep_non_compliant_list(spark, location, day, policy, target)
    return changes.list_changes(read_snapshots(spark, target, changes.LISTED), earlier, later)


def mistyped_device_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Pairs of device numbers that differ by one typed character."""
    return device_numbers.mistyped_device_numbers(load_tables(spark, location))


def reporting_level_shifts(
    spark: SparkSession,
    location: str,
    as_of: DateLike = REPORT_DATE,
    penalty: float = level_shifts.PENALTY,
    shortest: int = level_shifts.SHORTEST_DAYS,
) -> DataFrame:
    """Days on which the number of users reporting an app version changed lastingly, per country."""
    return level_shifts.reporting_level_shifts(load_tables(spark, location), as_of, float(penalty), int(shortest))


def date_range_user_counts(
    spark: SparkSession, location: str, ranges: tuple[tuple[DateLike, DateLike], ...] = DASHBOARD_RANGES, table: str | None = None
) -> DataFrame:
    """Estimated users certified, active and both in each range of dates, answered from stored daily summaries."""
    target = table or new_folder(spark, "day_sketches")
    day_sketches.store_day_sketches(load_tables(spark, location), target)
    return day_sketches.range_user_counts(spark, target, ranges)


def firmware_reading_shift(spark: SparkSession, location: str, days: int = 30) -> DataFrame:
    """Whether readings shift after a firmware update, per pair of versions."""
    return reading_shifts.firmware_reading_shift(load_tables(spark, location), days)


def anonymous_user_export(
    spark: SparkSession, location: str, k: int = anonymous.GROUP_SIZE, output_root: str | None = None
) -> DataFrame:
    """Certification and usage figures in groups of at least ``k`` similar users; also exported as CSV."""
    return _exported(anonymous.anonymous_user_export(load_tables(spark, location), k), "anonymous_users", output_root)


def version_paths_before_certificate(
    spark: SparkSession, location: str, least_share: float = version_history.LEAST_SHARE
) -> DataFrame:
    """Sequences of app versions that users commonly go through before their first certificate."""
    return version_history.version_paths_before_certificate(load_tables(spark, location), least_share)
