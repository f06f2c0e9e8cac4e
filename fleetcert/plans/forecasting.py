"""Looking at the rollout's pace: anomalous issue days and completion forecasts.

Both work on daily series (one row per day, or per country and day), so the
windows over days are small whatever the size of the certificate history;
the history itself is reduced to daily counts by grouped aggregates first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, midnight, parse_date, to_day, ts_literal
from fleetcert.functions.labels import country_group
from fleetcert.operators.cohorts import live_users, with_country
from fleetcert.plans.rollout import first_certificate_day
from fleetcert.sources.tables import Tables

# Trailing days that define the expected level of a day.
BASELINE_DAYS = 28
# Days of history needed before a day can be judged.
MIN_HISTORY_DAYS = 7
# Distance from the expected level, in trailing standard deviations, that flags a day.
Z_THRESHOLD = 3.0
# Share of live users at which the rollout counts as complete.
TARGET_SHARE = 0.9
# Trailing days whose issuance pace is projected forward.
TREND_DAYS = 14


def daily_issuance(t: Tables, as_of: DateLike) -> DataFrame:
    """Certificate rows per day from the first issue day to ``as_of``, empty days as 0.

    The calendar spans the data's own first and last issue days (capped at
    ``as_of``); it is generated from a one-row aggregate, not from the driver.
    """
    end = parse_date(as_of)
    dated = t.user_certificates.where(
        F.col("created_at").isNotNull() & (F.col("created_at") < ts_literal(midnight(end + dt.timedelta(days=1))))
    ).select(to_day("created_at").alias("date"))
    daily = dated.groupBy("date").agg(F.count(F.lit(1)).alias("certificate_rows"))
    span = daily.agg(F.min("date").alias("_lo"))
    calendar = span.select(F.explode(F.sequence(F.col("_lo"), F.lit(end))).alias("date"))
    return calendar.join(daily, "date", "left").select(
        "date", F.coalesce(F.col("certificate_rows"), F.lit(0).cast("bigint")).alias("certificate_rows")
    )


def anomalous_certificate_days(
    t: Tables,
    as_of: DateLike,
    baseline_days: int = BASELINE_DAYS,
    threshold: float = Z_THRESHOLD,
    min_history: int = MIN_HISTORY_DAYS,
) -> DataFrame:
    """Every issue day with its expected level, z-score and a surge or drop flag.

    The expected level is the mean of the ``baseline_days`` days before; the
    z-score divides the departure by their standard deviation (at least 1, so
    a flat history does not turn one extra certificate into an alarm). Days
    with fewer than ``min_history`` days before them are not judged.
    """
    series = daily_issuance(t, as_of)
    trailing = Window.orderBy("date").rowsBetween(-baseline_days, -1)
    scored = series.select(
        "date",
        "certificate_rows",
        F.avg("certificate_rows").over(trailing).alias("expected_rows"),
        F.stddev_samp("certificate_rows").over(trailing).alias("_spread"),
        F.count(F.lit(1)).over(trailing).alias("_history"),
    )
    spread = F.greatest(F.coalesce(F.col("_spread"), F.lit(0.0)), F.lit(1.0))
    z = F.when(F.col("_history") >= min_history, (F.col("certificate_rows") - F.col("expected_rows")) / spread)
    flagged = scored.withColumn("z_score", z).withColumn(
        "anomaly",
        F.when(F.col("z_score") >= threshold, F.lit("surge")).when(F.col("z_score") <= -threshold, F.lit("drop")),
    )
    return flagged.select(
        "date",
        "certificate_rows",
        F.col("expected_rows").cast("double").alias("expected_rows"),
        F.col("z_score").cast("double").alias("z_score"),
        "anomaly",
        F.col("anomaly").isNotNull().alias("is_anomalous"),
    ).orderBy("date")


# A pace that needs more days than this (ten years) says nothing about a date.
HORIZON_DAYS = 3650


def rollout_completion_forecast(
    t: Tables, as_of: DateLike, target_share: float = TARGET_SHARE, trend_days: int = TREND_DAYS
) -> DataFrame:
    """Per country group: coverage at ``as_of`` and the projected day it reaches ``target_share``.

    A live user counts as certified from their first dated certificate on or
    before ``as_of``. The pace is the number of users newly certified in the
    ``trend_days`` days up to ``as_of``, per day; the remaining users needed to
    reach the target are divided by it. Groups already at the target are
    ``reached``; groups with no recent pace are ``stalled`` and those that would
    take longer than ``HORIZON_DAYS`` are ``distant``; neither gets a date.
    """
    day = parse_date(as_of)
    live = with_country(live_users(t.users).select("id", "country_id"), t.country).select(
        "id", country_group("country").alias("country")
    )
    firsts = first_certificate_day(live, t.user_certificates).where(F.col("first_day") <= F.lit(day))
    joined = live.join(firsts, live["id"] == firsts["user_id"], "left")
    recent = F.col("first_day") > F.lit(day - dt.timedelta(days=trend_days))
    stats = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("live_users"),
        F.count("first_day").alias("certified_users"),
        F.count_if(recent).alias("_recent"),
    )
    needed = (F.ceil(F.col("live_users") * F.lit(target_share)) - F.col("certified_users")).cast("bigint")
    rate = F.col("_recent") / F.lit(float(trend_days))
    # Whole days to cover the remaining users at the recent pace, in exact integer arithmetic.
    recent_users = F.col("_recent").cast("bigint")
    days_left = F.try_divide(F.col("users_to_target") * F.lit(trend_days) + recent_users - 1, recent_users).cast("bigint")
    return (
        stats.withColumns(
            {
                "certified_share": (F.col("certified_users") / F.col("live_users")).cast("double"),
                "daily_rate": rate.cast("double"),
                "target_share": F.lit(float(target_share)),
                "users_to_target": F.greatest(needed, F.lit(0).cast("bigint")),
            }
        )
        .withColumns(
            {
                "status": F.when(F.col("users_to_target") == 0, F.lit("reached"))
                .when(days_left > HORIZON_DAYS, F.lit("distant"))
                .when(F.col("daily_rate") > 0, F.lit("forecast"))
                .otherwise(F.lit("stalled")),
            }
        )
        .withColumn(
            "forecast_date",
            F.when(F.col("status") == "reached", F.lit(day))
            .when(F.col("status") == "forecast", F.date_add(F.lit(day), days_left.cast("int"))),
        )
        .select(
            "country",
            "live_users",
            "certified_users",
            "certified_share",
            "daily_rate",
            "target_share",
            "users_to_target",
            "forecast_date",
            "status",
        )
        .orderBy(F.col("live_users").desc(), "country")
    )
