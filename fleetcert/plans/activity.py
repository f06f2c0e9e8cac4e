"""Measurement and app activity over time.

The day-by-day measures here are computed as *step changes* rather than by
joining every day to every fact: each user contributes +1 on the day they
enter a state and -1 on the day they leave it, and a running sum over the
(tiny) calendar turns the changes into daily levels. Work is proportional to
the facts, never to facts x days, and no group of one user's rows is ever
larger than one row per day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, midnight, parse_date, to_day, ts_literal
from fleetcert.functions.versions import STRICT_POLICY, VersionPolicy, version_key
from fleetcert.operators.cohorts import live_users, measured_photos
from fleetcert.operators.latest import latest_per_key
from fleetcert.operators.sequences import with_previous
from fleetcert.operators.series import step_changes_to_counts
from fleetcert.sources.tables import Tables

# Weeks followed after a certificate cohort's first week.
COHORT_WEEKS = 8
# Bounds of physiologically plausible readings per measure type, inclusive.
PLAUSIBLE_RANGES = {"SYS": (60, 260), "DIA": (30, 160), "PULSE": (25, 240)}


def measured_photo_ids(photo_measures: DataFrame) -> DataFrame:
    """Distinct photo ids that have at least one measure."""
    return photo_measures.select(F.col("photo_metadata_id").alias("_measured_id")).distinct()


def measurement_activity_daily(t: Tables) -> DataFrame:
    """Per day: photos taken, photos with a measure, distinct measuring users."""
    ids = measured_photo_ids(t.photo_measures)
    photos = t.photo_metadata.select("id", "user_id", "create_ts")
    flagged = photos.join(ids, photos["id"] == ids["_measured_id"], "left")
    measured = F.col("_measured_id").isNotNull()
    return (
        flagged.groupBy(to_day("create_ts").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("photos"),
            F.count_if(measured).alias("measured_photos"),
            F.count_distinct(F.when(measured, F.col("user_id"))).alias("measuring_users"),
        )
        .orderBy("date")
    )


def daily_active_users_rolling(t: Tables, start: DateLike, end: DateLike, days: int = 30) -> DataFrame:
    """For every day d in the range, live users with a measured photo in [d - days, d].

    Each measured photo day p keeps its user active on days p .. p + days. Per
    user, overlapping spans are merged into islands (a window over at most one
    row per day), and every island adds +1 on its first day and -1 after its
    last; a running sum over the calendar gives the daily count.
    """
    lo, hi = parse_date(start), parse_date(end)
    photos = measured_photos(
        t.photo_metadata,
        t.photo_measures,
        since=midnight(lo - dt.timedelta(days=days)),
        until=midnight(hi + dt.timedelta(days=1)),
    )
    live = live_users(t.users).select(F.col("id").alias("user_id"))
    photo_days = photos.select("user_id", to_day("create_ts").alias("day")).distinct().join(live, "user_id", "left_semi")
    by_user = Window.partitionBy("user_id").orderBy("day")
    gap = F.datediff(F.col("day"), F.lag("day").over(by_user))
    starts_island = F.coalesce(gap > F.lit(days + 1), F.lit(True)).cast("int")
    islands = (
        photo_days.withColumn("_new", starts_island)
        .withColumn("_island", F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .groupBy("user_id", "_island")
        .agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    )
    spans = islands.select(
        F.greatest(F.col("_first"), F.lit(lo)).alias("_from"),
        F.least(F.date_add(F.col("_last"), days), F.lit(hi)).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))
    changes = spans.select(F.col("_from").alias("date"), F.lit(1).cast("bigint").alias("active_users")).unionByName(
        spans.select(F.date_add(F.col("_to"), 1).alias("date"), F.lit(-1).cast("bigint").alias("active_users"))
    )
    return step_changes_to_counts(t.spark, changes, lo, hi, ["active_users"]).orderBy("date")


def app_upgrade_adoption_daily(t: Tables, start: DateLike, end: DateLike, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Per day: users with a dated versioned report so far, and those whose latest meets the minimum.

    Reports are first reduced to each user's last report per day (a grouped
    aggregate, so a chatty client is reduced in parallel); a user's state then
    changes at most once a day, and the state intervals become step changes.
    """
    lo, hi = parse_date(start), parse_date(end)
    reports = t.app_util_info.where(
        F.col("app_version").isNotNull()
        & F.col("ts").isNotNull()
        & (F.col("ts") < ts_literal(midnight(hi + dt.timedelta(days=1))))
    ).withColumn("day", to_day("ts"))
    daily = latest_per_key(reports, ["user_id", "day"], ["ts", "id"], ["app_version"]).withColumn(
        "meets", policy.app_meeting("app_version").cast("bigint")
    )
    by_user = Window.partitionBy("user_id").orderBy("day")
    states = daily.select(
        "user_id",
        "day",
        "meets",
        F.lag("meets").over(by_user).alias("_was"),
    )
    first_report = F.col("_was").isNull()
    # Reporting users enter once; meeting users enter or leave when the flag flips.
    changes = states.select(
        F.col("day").alias("date"),
        F.when(first_report, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("reporting_users"),
        (F.col("meets") - F.coalesce(F.col("_was"), F.lit(0).cast("bigint"))).alias("meeting_users"),
    ).where((F.col("reporting_users") != 0) | (F.col("meeting_users") != 0))
    return step_changes_to_counts(t.spark, changes, lo, hi, ["reporting_users", "meeting_users"]).orderBy("date")


def certificate_cohort_activity(t: Tables, weeks: int = COHORT_WEEKS) -> DataFrame:
    """Weekly cohorts by first certificate and how many keep measuring each following week."""
    firsts = (
        t.user_certificates.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id")
        .agg(F.trunc(to_day(F.min("created_at")), "week").alias("cohort_week"))
    )
    # One row per user and week before the join, so heavy users do not crowd a partition.
    photos = (
        measured_photos(t.photo_metadata, t.photo_measures)
        .select("user_id", F.trunc(to_day("create_ts"), "week").alias("photo_week"))
        .distinct()
    )
    offset = (F.datediff(F.col("photo_week"), F.col("cohort_week")) / 7).cast("int")
    activity = (
        photos.join(firsts, "user_id", "inner")
        .select("user_id", "cohort_week", offset.alias("week_offset"))
        .where(F.col("week_offset").between(0, weeks))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    sizes = firsts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select("cohort_week", "cohort_size", F.explode(F.sequence(F.lit(0), F.lit(weeks))).alias("week_offset"))
    return (
        grid.join(activity, ["cohort_week", "week_offset"], "left")
        .select(
            "cohort_week",
            F.col("week_offset").cast("int").alias("week_offset"),
            "cohort_size",
            F.coalesce(F.col("active_users"), F.lit(0).cast("bigint")).alias("active_users"),
        )
        .orderBy("cohort_week", "week_offset")
    )


def top_reporting_users(t: Tables, k: int = 20) -> DataFrame:
    """Users with the most app reports; rank is 1 plus the users with strictly more.

    Ranks are computed on the histogram of report counts (one row per distinct
    count, far fewer than users), so no window ever sorts all users. At most
    ``k`` count values can rank within ``k``, which bounds the side joined back.
    """
    counts = t.app_util_info.groupBy("user_id").agg(F.count(F.lit(1)).alias("reports"))
    histogram = counts.groupBy("reports").agg(F.count(F.lit(1)).alias("_users"))
    above = Window.orderBy(F.col("reports").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        "reports", (F.lit(1) + F.coalesce(F.sum("_users").over(above), F.lit(0))).cast("int").alias("rank")
    ).where(F.col("rank") <= k)
    total = t.app_util_info.agg(F.count(F.lit(1))).scalar()
    return (
        counts.join(F.broadcast(ranks), "reports", "inner")
        .select("user_id", "reports", (F.col("reports") / total).cast("double").alias("share"), "rank")
        .orderBy("rank", "user_id")
    )


def app_version_downgrades(t: Tables) -> DataFrame:
    """Users whose parseable app version went backwards between consecutive reports."""
    reports = t.app_util_info.where(F.col("ts").isNotNull() & (F.col("app_version") != "")).select(
        "user_id", "ts", "id", version_key("app_version").alias("key")
    ).where(F.col("key").isNotNull())
    paired = with_previous(reports, "user_id", ["ts", "id"], "key", F.date_trunc("hour", F.col("ts")))
    downgrade = F.col("key") < F.col("previous_key")
    return (
        paired.groupBy("user_id")
        .agg(F.count_if(downgrade).alias("downgrades"), F.max(F.when(downgrade, F.col("ts"))).alias("last_downgrade_ts"))
        .where(F.col("downgrades") > 0)
    )


def late_photo_uploads(t: Tables, hours: int = 24) -> DataFrame:
    """Per user: photos uploaded more than ``hours`` after being taken, and the largest delay."""
    late = t.photo_metadata.where(
        F.col("user_id").isNotNull() & (F.col("upload_ts") > F.col("create_ts") + F.make_dt_interval(hours=F.lit(hours)))
    )
    return late.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("late_photos"),
        F.max(F.timestamp_diff("SECOND", F.col("create_ts"), F.col("upload_ts"))).cast("bigint").alias("max_delay_seconds"),
    )


def implausible_readings(t: Tables) -> DataFrame:
    """Per user and measure type: implausible or missing readings among distinct readings."""
    readings = t.photo_measures.distinct()
    photos = t.photo_metadata.where(F.col("user_id").isNotNull()).select(F.col("id").alias("photo_metadata_id"), "user_id")
    joined = readings.join(photos, "photo_metadata_id", "inner")
    value, kind = F.col("value"), F.col("measure_type")
    outside = F.lit(False)
    for name, (low, high) in PLAUSIBLE_RANGES.items():
        outside = outside | ((kind == name) & ~value.between(low, high))
    implausible = value.isNull() | outside
    return (
        joined.groupBy("user_id", "measure_type")
        .agg(F.count_if(implausible).alias("implausible"), F.count(F.lit(1)).alias("readings"))
        .where(F.col("implausible") > 0)
    )
