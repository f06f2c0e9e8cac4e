"""Per-user building blocks: latest reports, devices, roles, platforms, usage.

Each of these is a report of its own and also a side table joined into the
compliance reports. All of them are keyed by user and computed with grouped
aggregates, so each comes out hash-partitioned by ``user_id`` and the joins
that follow reuse that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, to_day
from fleetcert.functions.labels import classify_platform, normalise_device_number
from fleetcert.functions.versions import is_numeric_version, version_key, version_major
from fleetcert.operators import cohorts
from fleetcert.operators.latest import latest_per_key
from fleetcert.operators.roles import account_roles as roles_of
from fleetcert.sources.tables import Tables

REPORT_COLUMNS = ["user_id", "id", "app_version", "os", "ts"]


def latest_report(app_util_info: DataFrame) -> DataFrame:
    """Per user, the newest app report carrying a version (NULL ts last, higher id on ties)."""
    versioned = app_util_info.where(F.col("app_version").isNotNull())
    return latest_per_key(versioned, "user_id", ["ts", "id"], ["app_version", "os"]).select(*REPORT_COLUMNS)


def latest_numeric_report(app_util_info: DataFrame) -> DataFrame:
    """Per user, the newest report whose whole version is digit groups joined by dots.

    The filter runs before the choice, so a malformed newest row falls back to
    an older valid one.
    """
    numeric = app_util_info.where(is_numeric_version("app_version"))
    return latest_per_key(numeric, "user_id", ["ts", "id"], ["app_version", "os"]).select(*REPORT_COLUMNS)


def latest_device(device: DataFrame) -> DataFrame:
    """Per user, the most recently synced device with a number: ``user_id, device_id, device_number, update_ts``."""
    numbered = device.where(F.col("device_number").isNotNull())
    return latest_per_key(numbered, "user_id", ["update_ts", "id"], ["device_number"]).select(
        "user_id", F.col("id").alias("device_id"), "device_number", "update_ts"
    )


def photo_usage(photo_metadata: DataFrame) -> DataFrame:
    """Per user with photos: last photo date, distinct procedures and photo rows, in one scan."""
    return (
        photo_metadata.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            to_day(F.max("create_ts")).alias("last_measurement_date"),
            F.count_distinct("procedure_id").alias("procedure_count"),
            F.count(F.lit(1)).alias("photos"),
        )
    )


def latest_app_report(t: Tables) -> DataFrame:
    """Every user's most recent app report with a version."""
    return latest_report(t.app_util_info)


def latest_numeric_app_report(t: Tables) -> DataFrame:
    """Every user's most recent app report with a strictly numeric version."""
    return latest_numeric_report(t.app_util_info)


def latest_device_number(t: Tables) -> DataFrame:
    """Every user's device number from their most recently synced device."""
    return latest_device(t.device)


def account_roles(t: Tables) -> DataFrame:
    """Role of every live user within their account."""
    return roles_of(cohorts.live_users(t.users))


def platform_by_report(t: Tables) -> DataFrame:
    """Platform class of every app report."""
    return t.app_util_info.select("id", "user_id", "os", classify_platform("os").alias("device_type"))


def usage_summary(t: Tables) -> DataFrame:
    """Per user: date of the latest photo, distinct procedures and photos."""
    return photo_usage(t.photo_metadata)


def last_procedure_per_user(t: Tables) -> DataFrame:
    """Per user: latest procedure time and distinct procedure times."""
    return t.measure_procedure.groupBy("user_id").agg(
        F.max("procedure_date").alias("last_procedure_date"),
        F.count_distinct("procedure_date").alias("procedures"),
    )


def live_users(t: Tables) -> DataFrame:
    """Users not soft-deleted, with their raw country name."""
    live = cohorts.live_users(t.users).select("id", "common_id", "country_id", "firmware_version")
    return cohorts.with_country(live, t.country).select("id", "common_id", "country_id", "country", "firmware_version")


def active_users(t: Tables, as_of: DateLike, days: int = 30) -> DataFrame:
    """Live users with a measured photo since midnight of ``as_of`` minus ``days``."""
    return cohorts.active_users(t.users, t.photo_metadata, t.photo_measures, as_of, days)


def version_keys(t: Tables) -> DataFrame:
    """Every distinct firmware and app version text with major, key and parseable flag.

    Versions are deduplicated per table before the union, so the parsing runs
    once per distinct text.
    """
    firmware = t.users.select(F.col("firmware_version").alias("version")).where(F.col("version").isNotNull()).distinct()
    app = t.app_util_info.select(F.col("app_version").alias("version")).where(F.col("version").isNotNull()).distinct()
    texts = firmware.unionByName(app).distinct()
    return texts.select(
        "version",
        version_major("version").alias("major"),
        version_key("version").alias("key"),
        version_key("version").isNotNull().alias("parseable"),
    )


def shared_device_numbers(t: Tables) -> DataFrame:
    """Normalised device numbers registered to two or more users."""
    numbered = t.device.select(
        "user_id", "device_number", "update_ts", normalise_device_number("device_number").alias("normalised")
    ).where(F.col("normalised").isNotNull())
    return (
        numbered.groupBy("normalised")
        .agg(
            F.count_distinct("user_id").alias("users"),
            F.count_distinct("device_number").alias("spellings"),
            F.max("update_ts").alias("last_update_ts"),
        )
        .where(F.col("users") >= 2)
        .select(F.col("normalised").alias("device_number"), "users", "spellings", "last_update_ts")
    )
