"""User cohorts: live, active, certified and uncertified users.

*Live* users have no ``delete_date`` (a future delete date still counts as
deleted). *Active* users are live users with a measured photo - one that has at
least one ``photo_measures`` row - taken at or after midnight of the reference
date minus a number of days, with no upper bound.

Cohorts are expressed as semi and anti joins so that a user with many
certificates or photos is never multiplied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, days_before_midnight, ts_literal


def live_users(users: DataFrame) -> DataFrame:
    """Users not soft-deleted."""
    return users.where(F.col("delete_date").isNull())


def with_country(df: DataFrame, country: DataFrame, country_id: str = "country_id", out: str = "country") -> DataFrame:
    """Add the raw country name; NULL when the id is NULL, unknown or unnamed.

    ``country`` is a small dimension with unique ids, so the join never
    multiplies rows; the planner broadcasts it when its size is under the
    broadcast threshold and shuffles it otherwise.
    """
    dim = country.select(F.col("id").alias("_country_key"), F.col("name").alias(out))
    return df.join(dim, F.col(country_id) == F.col("_country_key"), "left").drop("_country_key")


def live_users_with_country(users: DataFrame, country: DataFrame) -> DataFrame:
    """Live users with their raw country name."""
    live = live_users(users).select("id", "common_id", "country_id", "firmware_version")
    return with_country(live, country)


def measured_photos(photo_metadata: DataFrame, photo_measures: DataFrame, since=None, until=None) -> DataFrame:
    """Photos of a known user with at least one measure, optionally within a time range.

    ``since`` is inclusive and ``until`` exclusive, both zone-less timestamps;
    the bounds reach the Parquet scan as pushed filters.
    """
    photos = photo_metadata.where(F.col("user_id").isNotNull())
    if since is not None:
        photos = photos.where(F.col("create_ts") >= ts_literal(since))
    if until is not None:
        photos = photos.where(F.col("create_ts") < ts_literal(until))
    measures = key_set(photo_measures, "photo_metadata_id")
    return photos.join(measures, photos["id"] == measures["photo_metadata_id"], "left_semi")


def active_photo_summary(photo_metadata: DataFrame, photo_measures: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Per user with a measured photo in the lookback: latest such photo and count."""
    since = days_before_midnight(as_of, days)
    return (
        measured_photos(photo_metadata, photo_measures, since=since)
        .groupBy("user_id")
        .agg(
            F.max("create_ts").alias("last_measured_photo_ts"),
            F.count(F.lit(1)).alias("measured_photos"),
        )
    )


def active_users(users: DataFrame, photo_metadata: DataFrame, photo_measures: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """Live users with a measured photo since midnight of ``as_of`` minus ``days``.

    Columns: ``user_id, last_measured_photo_ts, measured_photos``.
    """
    summary = active_photo_summary(photo_metadata, photo_measures, as_of, days)
    live = live_users(users).select(F.col("id").alias("user_id"))
    return live.join(summary, "user_id", "inner")


def active_cohort(users: DataFrame, photo_metadata: DataFrame, photo_measures: DataFrame, as_of: DateLike, days: int = 30) -> DataFrame:
    """The users rows of the active users (all user columns kept)."""
    since = days_before_midnight(as_of, days)
    photos = key_set(measured_photos(photo_metadata, photo_measures, since=since), "user_id")
    return live_users(users).join(photos, F.col("id") == photos["user_id"], "left_semi")


def key_set(df: DataFrame, column: str, name: str | None = None) -> DataFrame:
    """Distinct non-NULL values of ``column``: the right side of a semi or anti join.

    The distinct runs as a partial aggregate on every map task, so a user with
    a third of all rows arrives at the join as one row per task instead of
    crowding a single partition; its output is already partitioned by the key,
    so the join adds no exchange of its own.
    """
    return df.select(F.col(column).alias(name or column)).where(F.col(name or column).isNotNull()).distinct()


def certificate_holders(user_certificates: DataFrame) -> DataFrame:
    """Distinct user ids appearing on at least one certificate row."""
    return key_set(user_certificates, "user_id")


def with_certificate(users: DataFrame, user_certificates: DataFrame, id_col: str = "id") -> DataFrame:
    """Users holding at least one certificate row (semi join, never multiplies)."""
    holders = certificate_holders(user_certificates)
    return users.join(holders, users[id_col] == holders["user_id"], "left_semi")


def without_certificate(users: DataFrame, user_certificates: DataFrame, id_col: str = "id") -> DataFrame:
    """Users with no certificate row (anti join; NULL user ids never match)."""
    holders = certificate_holders(user_certificates)
    return users.join(holders, users[id_col] == holders["user_id"], "left_anti")
