"""Certificate coverage by country.

Each report here starts from live (or active) users and a country label. The
three reports that look alike deliberately differ, because their consumers
rely on the exact figures:

- ``cert_status_by_country`` counts certificate *rows* (re-issues and duplicate
  rows each count), labels a missing country ``Unknown`` and adds a Total row.
- ``certified_users_by_country`` counts distinct *users* and keeps a missing
  country as NULL.
- ``uncertified_users_by_country`` uses the long ``Germany + Austria +
  Switzerland`` label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike
from fleetcert.functions.labels import classify_platform, country_group, country_group_long, country_group_or_null
from fleetcert.operators.cohorts import (
    active_cohort,
    live_users,
    with_certificate,
    with_country,
    without_certificate,
)
from fleetcert.operators.totals import TOTAL_LABEL, pinned_order, sort_pinned, with_total_row
from fleetcert.plans.profiles import latest_report
from fleetcert.sources.tables import Tables


def certificate_rows_per_user(user_certificates: DataFrame) -> DataFrame:
    """``user_id, certificate_rows``: all rows of a user, duplicates included."""
    return (
        user_certificates.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("certificate_rows"))
    )


def status_by_country(
    cohort: DataFrame, country: DataFrame, user_certificates: DataFrame, distinct_users: bool = False
) -> DataFrame:
    """Certificate status per country group for the users in ``cohort``.

    Certificates are reduced to one count per user before the join, so the
    join is one-to-one and its shuffle carries one row per user. ``updated``
    sums certificate rows, or counts certified users once with
    ``distinct_users``.
    """
    users = with_country(cohort.select("id", "country_id"), country)
    per_user = certificate_rows_per_user(user_certificates)
    joined = users.join(per_user, users["id"] == per_user["user_id"], "left")
    updated = F.count("certificate_rows") if distinct_users else F.coalesce(F.sum("certificate_rows"), F.lit(0))
    grouped = joined.groupBy(country_group("country").alias("country")).agg(
        updated.cast("bigint").alias("updated"),
        F.count_if(F.col("certificate_rows").isNull()).cast("bigint").alias("not_updated"),
    )
    grouped = grouped.withColumn("total", F.col("updated") + F.col("not_updated"))
    with_total = with_total_row(grouped, "country", ["updated", "not_updated", "total"])
    return sort_pinned(with_total, "country", "total", first="Germany", last=TOTAL_LABEL)


def cert_status_by_country(t: Tables) -> DataFrame:
    """Live users per country group: certificate rows, users without one, and their sum.

    Columns ``country, updated, not_updated, total``; Germany first, the others
    by total descending, Total last.
    """
    return status_by_country(live_users(t.users), t.country, t.user_certificates)


def status_by_country_distinct_users(t: Tables) -> DataFrame:
    """``cert_status_by_country`` with each certified user counted once.

    Re-issued and duplicate certificate rows no longer inflate ``updated``, so
    ``total`` equals the number of live users in the group.
    """
    return status_by_country(live_users(t.users), t.country, t.user_certificates, distinct_users=True)


def cert_status_by_country_active(t: Tables, as_of: DateLike, days: int = 30) -> DataFrame:
    """``cert_status_by_country`` for users active at ``as_of``."""
    cohort = active_cohort(t.users, t.photo_metadata, t.photo_measures, as_of, days)
    return status_by_country(cohort, t.country, t.user_certificates)


def _certified_counts(t: Tables) -> DataFrame:
    certified = with_certificate(live_users(t.users).select("id", "country_id"), t.user_certificates)
    labelled = with_country(certified, t.country)
    return labelled.groupBy(country_group_or_null("country").alias("country")).agg(
        F.count(F.lit(1)).alias("users_with_certificate")
    )


def certified_users_by_country(t: Tables) -> DataFrame:
    """Distinct live users holding a certificate, per country group (NULL kept)."""
    return _certified_counts(t).orderBy(
        F.col("users_with_certificate").desc(), F.col("country").asc_nulls_last()
    )


def certified_users_by_country_with_total(t: Tables) -> DataFrame:
    """``certified_users_by_country`` followed by a Total row."""
    counts = _certified_counts(t).withColumn("_total_row", F.lit(False))
    # The appended row sorts last even if a country were itself named 'Total'.
    total = counts.agg(F.sum("users_with_certificate").cast("bigint").alias("users_with_certificate")).select(
        F.lit(TOTAL_LABEL).alias("country"), "users_with_certificate", F.lit(True).alias("_total_row")
    )
    return (
        counts.unionByName(total)
        .orderBy(F.col("_total_row").asc(), F.col("users_with_certificate").desc(), F.col("country").asc_nulls_last())
        .drop("_total_row")
    )


def uncertified_users_by_country(t: Tables) -> DataFrame:
    """Live users without any certificate row, per country group (long DACH label)."""
    uncertified = without_certificate(live_users(t.users).select("id", "country_id"), t.user_certificates)
    labelled = with_country(uncertified, t.country)
    return (
        labelled.groupBy(country_group_long("country").alias("country"))
        .agg(F.count(F.lit(1)).alias("users_without_certificate"))
        .orderBy(F.col("users_without_certificate").desc(), F.col("country").asc_nulls_last())
    )


def last_procedure_time(measure_procedure: DataFrame) -> DataFrame:
    """``user_id, last_measurement_date``: latest procedure time per user (NULL if none)."""
    return measure_procedure.groupBy("user_id").agg(F.max("procedure_date").alias("last_measurement_date"))


def uncertified_users_last_procedure(t: Tables) -> DataFrame:
    """Live users without a certificate, with account, raw country and latest procedure.

    Procedures are reduced to one row per user before the join.
    """
    uncertified = without_certificate(live_users(t.users).select("id", "common_id", "country_id"), t.user_certificates)
    labelled = with_country(uncertified, t.country)
    last = last_procedure_time(t.measure_procedure)
    return (
        labelled.join(last, labelled["id"] == last["user_id"], "left")
        .select(
            labelled["id"].alias("user_id"),
            "common_id",
            "country",
            "last_measurement_date",
        )
        .orderBy(F.col("last_measurement_date").desc_nulls_last(), F.col("user_id").asc())
    )


__all__ = [
    "cert_status_by_country",
    "cert_status_by_country_active",
    "certified_users_by_country",
    "certified_users_by_country_with_total",
    "pinned_order",
    "status_by_country",
    "uncertified_users_by_country",
    "uncertified_users_last_procedure",
]


def coverage_with_subtotals(t: Tables) -> DataFrame:
    """Live and certified users by country group, platform and app version, with every subtotal.

    ``by_country``, ``by_device_type`` and ``by_app_version`` say what a row is
    broken down by, so a subtotal differs from users without a version. Users are
    counted per combination first; the subtotals add up those few rows.
    """
    users = with_country(live_users(t.users).select("id", "country_id"), t.country).withColumnRenamed("id", "user_id")
    reports = latest_report(t.app_util_info).select("user_id", "app_version", classify_platform("os").alias("device_type"))
    holders = certificate_rows_per_user(t.user_certificates)
    values = ["country", "device_type", "app_version"]
    counts = (
        users.join(reports, "user_id", "left")
        .join(holders, "user_id", "left")
        .groupBy(country_group("country").alias("country"), F.coalesce("device_type", F.lit("None")).alias("device_type"), "app_version")
        .agg(F.count(F.lit(1)).alias("users"), F.count("certificate_rows").alias("certified"))
    )
    sums = [F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name in ("users", "certified")]
    flags = [(F.grouping(name) == 0).alias(f"by_{name}") for name in values]
    broken_down = counts.cube(*values).agg(*flags, *sums).where("by_country OR by_device_type OR by_app_version")
    # The grand total stands apart, as it exists without users too.
    total = counts.agg(*sums).select(
        *(F.lit(None).cast("string").alias(name) for name in values), *(F.lit(False).alias(f"by_{name}") for name in values), "users", "certified"
    )
    return broken_down.unionByName(total).select(*(f"by_{name}" for name in values), *values, "users", "certified")
