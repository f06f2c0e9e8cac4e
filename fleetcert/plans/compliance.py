"""Version compliance: who runs an app or firmware below the required minimum.

All reports here start from live users with their raw country name. The
version reports *inner*-join each user to their latest app report, so users
without any usable report drop out (``users_without_app_report`` lists them).
Two readings of "latest" coexist: the newest report with any non-NULL version,
and the newest with a strictly numeric version (used by the profiles).

The side tables (latest report, latest device, roles, usage) are each one row
per user and hash-partitioned by user id, so the chain of left joins that
builds a profile does not multiply rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, days_before_midnight, parse_date, to_day, ts_literal
from fleetcert.functions.labels import classify_platform
from fleetcert.functions.versions import FOUR_PART_POLICY, STRICT_POLICY, VersionPolicy, version_key, version_major
from fleetcert.operators.cohorts import key_set, live_users, live_users_with_country, without_certificate
from fleetcert.operators.latest import latest_per_key
from fleetcert.operators.roles import account_roles
from fleetcert.operators.sequences import with_previous
from fleetcert.plans.profiles import latest_device, latest_numeric_report, latest_report, photo_usage
from fleetcert.sources.tables import Tables

BASE_COLUMNS = ["user_id", "common_id", "country", "app_version", "firmware_version"]


def _with_report(live: DataFrame, report: DataFrame) -> DataFrame:
    """Live users inner-joined to one report row each, keyed as ``user_id``.

    Both version texts are parsed on their own side, where there is one row
    per user, before the join; the checks then compare plain key columns.
    """
    rows = report.drop("id").withColumn("_app_key", version_key("app_version"))
    users = live.withColumns(
        {"_fw_major": version_major("firmware_version"), "_fw_key": version_key("firmware_version")}
    )
    return users.join(rows, users["id"] == rows["user_id"], "inner").drop("id")


def _meets_app(policy: VersionPolicy) -> Column:
    return policy.app_key_meeting(F.col("_app_key"))


def _meets_firmware(policy: VersionPolicy) -> Column:
    return policy.firmware_key_meeting(F.col("_fw_major"), F.col("_fw_key"))


def _non_compliant(versioned: DataFrame, policy: VersionPolicy) -> DataFrame:
    flagged = versioned.withColumns(
        {"app_not_meeting": ~_meets_app(policy), "firmware_not_meeting": ~_meets_firmware(policy)}
    )
    return flagged.where(F.col("app_not_meeting") | F.col("firmware_not_meeting"))


def non_compliant_users(t: Tables, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Live users whose latest app version or firmware misses the minimum, with flags."""
    versioned = _with_report(live_users_with_country(t.users, t.country), latest_report(t.app_util_info))
    return _non_compliant(versioned, policy).select(*BASE_COLUMNS, "app_not_meeting", "firmware_not_meeting")


def failing_profiles(t: Tables, policy: VersionPolicy) -> DataFrame:
    """Live users whose latest numeric app version or firmware misses the minimum, with what their profiles show."""
    live = live_users_with_country(t.users, t.country)
    versioned = _with_report(live, latest_numeric_report(t.app_util_info))
    failing = _non_compliant(versioned, policy)
    devices = latest_device(t.device).select("user_id", "device_number")
    roles = account_roles(live_users(t.users)).select("user_id", "user_type")
    return (
        failing.join(devices, "user_id", "left")
        .join(roles, "user_id", "left")
        .withColumn("device_type", classify_platform("os"))
    )


PROFILE_COLUMNS = [*BASE_COLUMNS, "device_type", "device_number", "user_type"]


def non_compliant_profiles(t: Tables, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Non-compliant live users by latest numeric app version, with platform, device and role."""
    return (
        failing_profiles(t, policy)
        .select(*PROFILE_COLUMNS, "app_not_meeting", "firmware_not_meeting")
        .orderBy("user_id")
    )


def non_compliant_profiles_with_usage(t: Tables, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """``non_compliant_profiles`` plus last photo date and distinct procedures."""
    usage = photo_usage(t.photo_metadata).select("user_id", "last_measurement_date", "procedure_count")
    return (
        failing_profiles(t, policy)
        .join(usage, "user_id", "left")
        .select(
            *PROFILE_COLUMNS,
            "last_measurement_date",
            F.coalesce(F.col("procedure_count"), F.lit(0).cast("bigint")).alias("procedure_count"),
            "app_not_meeting",
            "firmware_not_meeting",
        )
        .orderBy("user_id")
    )


def certified_but_non_compliant(t: Tables, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Certified live users whose latest app or firmware is below the minimum, with last issue time.

    Certificates are reduced to one row per user (partial aggregate before the
    shuffle) so the join to the flagged users stays one-to-one.
    """
    certified = (
        t.user_certificates.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("created_at").alias("last_certificate_at"))
    )
    versioned = _with_report(live_users_with_country(t.users, t.country), latest_report(t.app_util_info))
    return (
        _non_compliant(versioned, policy)
        .join(certified, "user_id", "inner")
        .select(*BASE_COLUMNS, "app_not_meeting", "firmware_not_meeting", "last_certificate_at")
    )


def compliance_drift_daily(t: Tables, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Per day, live users whose app reports crossed the app minimum, in each direction.

    Each versioned report is compared with the user's previous one (by time,
    then report id). A user counts in ``became_non_compliant`` on a day when a
    report there moved them from meeting to missing the minimum, and in
    ``became_compliant`` when one moved them back; a sudden rise of the first
    points at a bad release. Pairs are formed with users split into hourly
    buckets, and the live-user filter runs on the small per-user-day result.
    """
    # Reports without a user can never belong to a live user; they are dropped before pairing.
    reports = t.app_util_info.where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("app_version").isNotNull()
    ).select(
        "user_id", "ts", "id", "app_version", policy.app_meeting("app_version").alias("meets")
    )
    paired = with_previous(
        reports, "user_id", ["ts", "id", "app_version"], "meets", F.date_trunc("hour", F.col("ts"))
    )
    changed = paired.where(F.col("meets") != F.col("previous_meets"))
    per_user_day = changed.groupBy("user_id", to_day("ts").alias("day")).agg(
        F.bool_or(~F.col("meets")).alias("lost"), F.bool_or(F.col("meets")).alias("regained")
    )
    live = live_users(t.users).select(F.col("id").alias("user_id"))
    return (
        per_user_day.join(live, "user_id", "left_semi")
        .groupBy("day")
        .agg(
            F.count_if("lost").cast("bigint").alias("became_non_compliant"),
            F.count_if("regained").cast("bigint").alias("became_compliant"),
        )
        .orderBy("day")
    )


def compliant_uncertified_users(t: Tables, policy: VersionPolicy = FOUR_PART_POLICY) -> DataFrame:
    """Live users meeting both minimums (four-part firmware by default) without a certificate."""
    live = without_certificate(live_users_with_country(t.users, t.country), t.user_certificates)
    versioned = _with_report(live, latest_report(t.app_util_info))
    return versioned.where(_meets_app(policy) & _meets_firmware(policy)).select(
        *BASE_COLUMNS,
        F.lit("yes").alias("has_no_certificate"),
        F.lit(True).alias("app_meeting"),
        F.lit(True).alias("firmware_meeting"),
    )


def policy_disagreement_users(
    t: Tables, first: VersionPolicy = STRICT_POLICY, second: VersionPolicy = FOUR_PART_POLICY
) -> DataFrame:
    """Live users whose firmware passes exactly one of the two firmware policies."""
    flagged = live_users(t.users).select(
        F.col("id").alias("user_id"),
        "firmware_version",
        first.firmware_meeting("firmware_version").alias("passes_strict"),
        second.firmware_meeting("firmware_version").alias("passes_four_part"),
    )
    return flagged.where(F.col("passes_strict") != F.col("passes_four_part"))


def users_without_app_report(t: Tables) -> DataFrame:
    """Live users with no versioned app report, and how many reports they sent at all."""
    versioned = key_set(t.app_util_info.where(F.col("app_version").isNotNull()), "user_id")
    live = live_users_with_country(t.users, t.country)
    missing = live.join(versioned, live["id"] == versioned["user_id"], "left_anti")
    reports = t.app_util_info.groupBy("user_id").agg(F.count(F.lit(1)).alias("reports"))
    return missing.join(reports, missing["id"] == reports["user_id"], "left").select(
        missing["id"].alias("user_id"),
        "country",
        "firmware_version",
        F.coalesce(F.col("reports"), F.lit(0).cast("bigint")).alias("reports"),
    )


def firmware_policy_check(t: Tables, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Firmware major, key and compliance flag of every live user."""
    return live_users(t.users).select(
        F.col("id").alias("user_id"),
        "firmware_version",
        version_major("firmware_version").alias("major"),
        version_key("firmware_version").alias("key"),
        policy.firmware_meeting("firmware_version").alias("firmware_meeting"),
    )


def device_firmware_compliance(t: Tables, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Firmware verdict on every live user's last synced device, next to that on the version stored with the user."""
    owners = t.device.select(F.col("id").alias("device_id"), "user_id")
    syncs = t.device_sync.where(F.col("firmware_version").isNotNull()).join(owners, "device_id")
    latest = latest_per_key(syncs, "user_id", ["sync_ts", "id"], ["device_id", "firmware_version"]).drop("id")
    live = live_users(t.users).select(F.col("id").alias("user_id"), F.col("firmware_version").alias("recorded_version"))
    return latest.join(live, "user_id").select(
        "user_id",
        "device_id",
        "firmware_version",
        "sync_ts",
        "recorded_version",
        policy.firmware_meeting("firmware_version").alias("device_meeting"),
        policy.firmware_meeting("recorded_version").alias("recorded_meeting"),
    )


def app_version_distribution(t: Tables, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Live users per country and latest app version text, with whether it meets the minimum."""
    versioned = _with_report(live_users_with_country(t.users, t.country), latest_report(t.app_util_info))
    return (
        versioned.groupBy("country", "app_version")
        .agg(F.count(F.lit(1)).alias("users"))
        .withColumn("meets_minimum", policy.app_meeting("app_version"))
    )


def firmware_distribution_by_country(t: Tables, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Live users per country and firmware text, with whether it passes the minimums."""
    return (
        live_users_with_country(t.users, t.country)
        .groupBy("country", "firmware_version")
        .agg(F.count(F.lit(1)).alias("users"))
        .withColumn("meets_minimum", policy.firmware_meeting("firmware_version"))
    )


def platform_mix_by_country(t: Tables) -> DataFrame:
    """Live users per country by the platform of their latest app report of any version."""
    latest_any = latest_per_key(t.app_util_info, "user_id", ["ts", "id"], ["os"])
    live = live_users_with_country(t.users, t.country)
    joined = live.join(latest_any, live["id"] == latest_any["user_id"], "left")
    device_type = F.when(latest_any["user_id"].isNull(), F.lit("None")).otherwise(classify_platform("os"))
    return joined.groupBy("country", device_type.alias("device_type")).agg(F.count(F.lit(1)).alias("users"))


STAGES = ("certified", "no_app_report", "app_too_old", "firmware_too_old", "ready_uncertified")


def compliance_funnel_by_country(t: Tables, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Live users per country in their rollout stage, first stage that applies."""
    live = live_users_with_country(t.users, t.country)
    holders = (
        t.user_certificates.where(F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("_holder"))
        .distinct()
    )
    latest = latest_report(t.app_util_info).select(F.col("user_id").alias("_reporter"), "app_version")
    joined = live.join(holders, live["id"] == holders["_holder"], "left").join(
        latest, live["id"] == latest["_reporter"], "left"
    )
    stage = (
        F.when(F.col("_holder").isNotNull(), F.lit(STAGES[0]))
        .when(F.col("_reporter").isNull(), F.lit(STAGES[1]))
        .when(~policy.app_meeting("app_version"), F.lit(STAGES[2]))
        .when(~policy.firmware_meeting("firmware_version"), F.lit(STAGES[3]))
        .otherwise(F.lit(STAGES[4]))
    )
    return joined.groupBy("country", stage.alias("stage")).agg(F.count(F.lit(1)).alias("users"))


def certificate_coverage_by_account(t: Tables) -> DataFrame:
    """Per account: live members, certified members, full coverage and main user."""
    members = live_users(t.users).where(F.coalesce(F.col("common_id") != "", F.lit(False)))
    holders = (
        t.user_certificates.where(F.col("user_id").isNotNull())
        .select(F.col("user_id").alias("_holder"))
        .distinct()
    )
    flagged = members.join(holders, members["id"] == holders["_holder"], "left")
    return (
        flagged.groupBy("common_id")
        .agg(
            F.count(F.lit(1)).alias("live_members"),
            F.count("_holder").alias("certified_members"),
            F.min("id").alias("main_user_id"),
        )
        .select(
            "common_id",
            "live_members",
            "certified_members",
            (F.col("live_members") == F.col("certified_members")).alias("fully_certified"),
            "main_user_id",
        )
    )


def days_to_certificate(t: Tables, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Days from a live user's first compliant app report to their first certificate."""
    live = live_users(t.users).select(F.col("id").alias("user_id"))
    first_cert = (
        t.user_certificates.where(F.col("created_at").isNotNull())
        .join(live, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.min("created_at").alias("first_certificate_at"))
    )
    # Reduce reports to the first time per user and version text before parsing,
    # so each distinct version of a user is parsed once, not once per report.
    first_ready = (
        t.app_util_info.where(F.col("ts").isNotNull() & F.col("app_version").isNotNull())
        .groupBy("user_id", "app_version")
        .agg(F.min("ts").alias("_first"))
        .where(policy.app_meeting("app_version"))
        .groupBy("user_id")
        .agg(F.min("_first").alias("first_ready_at"))
    )
    return first_cert.join(first_ready, "user_id", "inner").select(
        "user_id",
        "first_ready_at",
        "first_certificate_at",
        F.datediff(to_day("first_certificate_at"), to_day("first_ready_at")).cast("int").alias("days"),
    )


def stale_app_users(t: Tables, as_of: DateLike, days: int = 30) -> DataFrame:
    """Live users whose latest app report predates the lookback, or who never reported."""
    live = live_users(t.users).select(F.col("id").alias("user_id"))
    last = t.app_util_info.groupBy("user_id").agg(F.max("ts").alias("last_report_ts"))
    cutoff = ts_literal(days_before_midnight(as_of, days))
    joined = live.join(last, "user_id", "left")
    return joined.where(F.col("last_report_ts").isNull() | (F.col("last_report_ts") < cutoff)).select(
        "user_id",
        "last_report_ts",
        F.datediff(F.lit(parse_date(as_of)), to_day("last_report_ts")).cast("int").alias("days_silent"),
    )
