"""The rollout over time: daily issue counts, calendars and cumulative progress.

Two families of measures coexist on purpose:

- *distinct users per day* (``daily_certified_users`` and its filtered forms)
  read the certificate table alone, so deleted and unknown users count;
- *rollout progress* counts the certificate *rows* of a cohort (live or active
  users) with an opening balance of everything issued before the range, and
  subtracts the running total from the cohort size without clamping.

Every series is reduced to one row per day by a grouped aggregate first; the
calendar join and the running sums then work on at most one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, midnight, optional_date, parse_date, to_day, ts_literal
from fleetcert.functions.labels import country_group
from fleetcert.operators.cohorts import active_cohort, live_users, with_country
from fleetcert.operators.series import counts_with_opening_balance, fill_calendar, running_total
from fleetcert.sources.tables import Tables

# First day of the default rollout-progress range.
PROGRESS_START = dt.date(2026, 1, 1)
# First day of the default issuance histogram.
HISTOGRAM_SINCE = dt.date(2025, 11, 24)


def distinct_users_per_day(certificates: DataFrame, date_name: str = "date", count_name: str = "users") -> DataFrame:
    """Distinct non-NULL ``user_id`` per calendar day of ``created_at``."""
    return certificates.groupBy(to_day("created_at").alias(date_name)).agg(
        F.count_distinct("user_id").alias(count_name)
    )


def daily_certified_users(t: Tables) -> DataFrame:
    """Distinct certified users per issue day over all history (NULL date last)."""
    return distinct_users_per_day(t.user_certificates).orderBy(F.col("date").asc_nulls_last())


def certificate_histogram_since(t: Tables, since: DateLike = HISTOGRAM_SINCE) -> DataFrame:
    """Distinct certified users per day from ``since`` on, with no upper bound."""
    certs = t.user_certificates.where(F.col("created_at") >= ts_literal(midnight(since)))
    return distinct_users_per_day(certs, "certificate_date", "certificates_created").orderBy("certificate_date")


def certificate_counts_in_window(
    t: Tables, as_of: DateLike, start: DateLike | None = None, end: DateLike | None = None, lookback_days: int = 30
) -> DataFrame:
    """Distinct certified users per day between optional inclusive bounds.

    A bound that is None, ``''`` or ``'0'`` takes its own default: ``as_of``
    minus ``lookback_days`` for ``start`` and ``as_of`` for ``end``.
    """
    ref = parse_date(as_of)
    lo = optional_date(start, ref - dt.timedelta(days=lookback_days))
    hi = optional_date(end, ref)
    certs = t.user_certificates.where(
        (F.col("created_at") >= ts_literal(midnight(lo)))
        & (F.col("created_at") < ts_literal(midnight(hi + dt.timedelta(days=1))))
    )
    return distinct_users_per_day(certs, "certificate_date", "certificates_created").orderBy("certificate_date")


def progress_for_cohort(
    spark: SparkSession, cohort: DataFrame, user_certificates: DataFrame, start: DateLike, as_of: DateLike
) -> DataFrame:
    """Daily new and cumulative certificate rows of ``cohort`` and the remainder.

    The cohort size is a scalar subquery evaluated once; the remainder is not
    clamped, so repeat certificates can push it below zero.
    """
    members = cohort.select(F.col("id").alias("user_id"))
    rows = user_certificates.where(F.col("created_at").isNotNull()).join(members, "user_id", "left_semi")
    daily = counts_with_opening_balance(rows.select(to_day("created_at").alias("day")), "day", start)
    series = fill_calendar(spark, daily, start, as_of, ["new", "contribution"])
    series = running_total(series, "contribution", "cumulative_with_certificate")
    cohort_size = members.agg(F.count(F.lit(1))).scalar()
    return series.select(
        "date",
        F.col("new").alias("new_certificates"),
        F.col("cumulative_with_certificate").cast("bigint").alias("cumulative_with_certificate"),
        (cohort_size - F.col("cumulative_with_certificate")).cast("bigint").alias("cumulative_without_certificate"),
    ).orderBy("date")


def rollout_progress(t: Tables, as_of: DateLike, start: DateLike = PROGRESS_START) -> DataFrame:
    """Daily certificate rows of live users from ``start`` to ``as_of``, with an opening balance."""
    return progress_for_cohort(t.spark, live_users(t.users), t.user_certificates, start, as_of)


def rollout_progress_active(t: Tables, as_of: DateLike, start: DateLike = PROGRESS_START, days: int = 30) -> DataFrame:
    """``rollout_progress`` for the cohort of users active at ``as_of``."""
    cohort = active_cohort(t.users, t.photo_metadata, t.photo_measures, as_of, days)
    return progress_for_cohort(t.spark, cohort, t.user_certificates, start, as_of)


def certificate_calendar(t: Tables, start: DateLike, end: DateLike) -> DataFrame:
    """Gap-free daily certificate rows and distinct users between two dates."""
    lo, hi = parse_date(start), parse_date(end)
    certs = t.user_certificates.where(
        (F.col("created_at") >= ts_literal(midnight(lo)))
        & (F.col("created_at") < ts_literal(midnight(hi + dt.timedelta(days=1))))
    )
    daily = certs.groupBy(to_day("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("certificate_rows"), F.count_distinct("user_id").alias("users")
    )
    return fill_calendar(t.spark, daily, lo, hi, ["certificate_rows", "users"]).orderBy("date")


def first_certificate_day(users: DataFrame, user_certificates: DataFrame) -> DataFrame:
    """``user_id, first_day`` for every given user with a dated certificate."""
    members = users.select(F.col("id").alias("user_id"))
    return (
        user_certificates.where(F.col("created_at").isNotNull())
        .join(members, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(to_day(F.min("created_at")).alias("first_day"))
    )


def cumulative_certified_users_daily(t: Tables, as_of: DateLike, start: DateLike = PROGRESS_START) -> DataFrame:
    """Distinct live users certified so far, per day, and those still uncertified."""
    live = live_users(t.users)
    firsts = first_certificate_day(live, t.user_certificates)
    daily = counts_with_opening_balance(firsts, "first_day", start)
    series = fill_calendar(t.spark, daily, start, as_of, ["new", "contribution"])
    series = running_total(series, "contribution", "certified_users")
    live_count = live.agg(F.count(F.lit(1))).scalar()
    return series.select(
        "date",
        F.col("new").alias("newly_certified"),
        F.col("certified_users").cast("bigint").alias("certified_users"),
        F.greatest(live_count - F.col("certified_users"), F.lit(0)).cast("bigint").alias("uncertified_users"),
    ).orderBy("date")


def rollout_progress_by_country(t: Tables, as_of: DateLike, start: DateLike = PROGRESS_START) -> DataFrame:
    """Per country group and day: distinct live users certified so far, and live users.

    The label-by-day grid is generated per label with ``sequence`` (its size is
    the output size), and the running sum is a window partitioned by label.
    """
    lo, hi = parse_date(start), parse_date(as_of)
    live = with_country(live_users(t.users).select("id", "country_id"), t.country).select(
        "id", country_group("country").alias("country")
    )
    firsts = first_certificate_day(live, t.user_certificates)
    labelled = live.join(firsts, live["id"] == firsts["user_id"], "left")
    s = F.lit(lo)
    contributions = (
        labelled.where(F.col("first_day").isNotNull())
        .groupBy("country", F.greatest(F.col("first_day"), s).alias("date"))
        .agg(F.count(F.lit(1)).alias("certified"))
    )
    sizes = live.groupBy("country").agg(F.count(F.lit(1)).alias("live_users"))
    days = F.when(s <= F.lit(hi), F.sequence(s, F.lit(hi)))
    grid = sizes.select("country", "live_users", F.explode(days).alias("date"))
    joined = grid.join(contributions, ["country", "date"], "left").withColumn(
        "certified", F.coalesce(F.col("certified"), F.lit(0).cast("bigint"))
    )
    w = Window.partitionBy("country").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "country",
        "date",
        F.sum("certified").over(w).cast("bigint").alias("certified_users"),
        F.col("live_users").cast("bigint").alias("live_users"),
    ).orderBy("country", "date")


def repeat_certificate_users(t: Tables) -> DataFrame:
    """Users with two or more distinct issue times, with first, last and same-day reissue."""
    distinct_issues = (
        t.user_certificates.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .select("user_id", "created_at")
        .distinct()
    )
    return (
        distinct_issues.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("certificates"),
            F.min("created_at").alias("first_issued"),
            F.max("created_at").alias("last_issued"),
            F.count_distinct(to_day("created_at")).alias("_days"),
        )
        .where(F.col("certificates") >= 2)
        .select(
            "user_id",
            "certificates",
            "first_issued",
            "last_issued",
            (F.col("_days") < F.col("certificates")).alias("same_day_reissue"),
        )
    )
