"""How long users wait for a certificate once their app is new enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, parse_date, to_day
from fleetcert.functions.labels import country_group
from fleetcert.functions.versions import STRICT_POLICY, VersionPolicy
from fleetcert.operators.cohorts import with_country
from fleetcert.sources.tables import Tables


def first_ready_day(app_util_info: DataFrame, policy: VersionPolicy) -> DataFrame:
    """``user_id, ready``: the day of a user's first app report that meets the minimum."""
    reports = app_util_info.where(F.col("ts").isNotNull() & F.col("app_version").isNotNull())
    # Each distinct version of a user is parsed once, not once per report.
    versions = reports.groupBy("user_id", "app_version").agg(F.min("ts").alias("first"))
    ready = versions.where(policy.app_meeting("app_version")).groupBy("user_id")
    return ready.agg(to_day(F.min("first")).alias("ready"))


def certificate_waiting_curve(t: Tables, as_of: DateLike, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """Share of users still uncertified ``days`` after their app first met the minimum, per country group.

    A Kaplan-Meier estimate: a wait that was cut short, by the reference date or
    by the user's deletion, counts among the waiting for as long as it lasted,
    and is never taken for a certificate nor for an endless wait. After one row
    per user, everything runs on one row per country and length.
    """
    certified = (
        t.user_certificates.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("user_id")
        .agg(to_day(F.min("created_at")).alias("certified"))
    )
    users = with_country(t.users.select(F.col("id").alias("user_id"), "country_id", "delete_date"), t.country)
    # ``least`` passes over NULL, so users that were not deleted are cut off by the reference date.
    cut = F.least(to_day("delete_date"), F.lit(parse_date(as_of)))
    waits = (
        users.join(first_ready_day(t.app_util_info, policy), "user_id")
        .join(certified, "user_id", "left")
        .select(
            country_group("country").alias("country"),
            F.datediff(F.least("certified", cut), "ready").alias("days"),
            F.coalesce(F.col("certified") <= cut, F.lit(False)).alias("ended"),
        )
        .where("days >= 0")
    )
    lengths = waits.groupBy("country", "days").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("certified"))
    longer = Window.partitionBy("country").orderBy(F.col("days").desc())
    shorter = Window.partitionBy("country").orderBy("days")
    return (
        lengths.withColumn("waiting", F.sum("waits").over(longer))
        .withColumn("uncertified_share", F.product(1 - F.col("certified") / F.col("waiting")).over(shorter))
        .where("certified > 0")
        .select("country", "days", "waiting", "certified", "uncertified_share")
    )
