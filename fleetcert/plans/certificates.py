"""The life of single certificates: lapses, re-issues, and the versions in use at issue."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, midnight, parse_date, to_day, ts_literal
from fleetcert.operators.cohorts import live_users
from fleetcert.operators.sequences import with_last_event
from fleetcert.sources.tables import Tables


def lapsed_certificate_users(t: Tables, as_of: DateLike) -> DataFrame:
    """Live users all of whose certificates were revoked or had expired by the end of ``as_of``.

    The log is reduced to one row per certificate, then to one per user.
    """
    tomorrow = ts_literal(midnight(parse_date(as_of) + dt.timedelta(days=1)))
    log = t.certificate_log.where(F.col("user_id").isNotNull() & (F.col("ts") < tomorrow))
    certificates = (
        log.groupBy("user_id", "certificate_id")
        .agg(
            F.bool_or(F.col("status") == "issued").alias("issued"),
            F.min(F.when(F.col("status").isin("revoked", "expired"), F.col("ts"))).alias("ended_at"),
            F.min(F.when(F.col("status") == "revoked", F.col("ts"))).alias("revoked_at"),
        )
        .where("issued")
    )
    # Of several certificates that end together, a revoked one names the reason.
    end = F.struct("ended_at", F.coalesce(F.col("revoked_at") == F.col("ended_at"), F.lit(False)).alias("revoked"))
    users = certificates.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("certificates"), F.count("ended_at").alias("ended"), F.max(end).alias("last")
    )
    live = live_users(t.users).select(F.col("id").alias("user_id"))
    return (
        users.where(F.col("certificates") == F.col("ended"))
        .join(live, "user_id", "left_semi")
        .select(
            "user_id",
            "certificates",
            F.col("last.ended_at").alias("lapsed_at"),
            F.when(F.col("last.revoked"), "revoked").otherwise("expired").alias("reason"),
        )
    )


def certificate_reissue_intervals(t: Tables) -> DataFrame:
    """The time between each certificate row of a user and the one before it.

    Rows of one user and time are counted first, and numbered per user and day;
    totals per day carry the numbering over, so no user's rows meet in one task.
    """
    dated = t.user_certificates.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    times = dated.groupBy("user_id", "created_at").agg(F.count(F.lit(1)).alias("copies")).withColumn("day", to_day("created_at"))
    in_day = Window.partitionBy("user_id", "day").orderBy("created_at")
    by_day = Window.partitionBy("user_id").orderBy("day")
    before = (Window.unboundedPreceding, -1)
    days = times.groupBy("user_id", "day").agg(F.sum("copies").alias("issued"), F.max("created_at").alias("last"))
    carried = days.select(
        "user_id", "day", F.sum("issued").over(by_day.rowsBetween(*before)).alias("issued"), F.lag("last").over(by_day).alias("last")
    )
    numbered = (
        times.withColumn("earlier", F.sum("copies").over(in_day.rowsBetween(*before)))
        .withColumn("previous", F.lag("created_at").over(in_day))
        .join(carried, ["user_id", "day"])
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
        .select(
            "user_id",
            (F.coalesce("issued", F.lit(0)) + F.coalesce("earlier", F.lit(0)) + F.col("copy")).alias("issue_number"),
            F.when(F.col("copy") > 1, F.col("created_at")).otherwise(F.coalesce("previous", "last")).alias("previous_created_at"),
            "created_at",
        )
    )
    # Subtracting zone-less times gives their distance on the clock, whatever the session's time zone.
    gap = (F.col("created_at") - F.col("previous_created_at")).cast("interval second").cast("bigint")
    return numbered.where(F.col("issue_number") > 1).select(
        "*", gap.alias("gap_seconds"), (F.col("created_at") == F.col("previous_created_at")).alias("duplicate")
    )


def versions_at_certification(t: Tables) -> DataFrame:
    """Certificates and users per app and firmware version that was in use when the certificate was issued."""
    issued = t.user_certificates.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull()).distinct()
    reports = t.app_util_info.where(
        F.col("user_id").isNotNull() & F.col("app_version").isNotNull() & F.col("ts").isNotNull()
    )
    owners = t.device.where(F.col("user_id").isNotNull()).select(F.col("id").alias("device_id"), "user_id")
    syncs = t.device_sync.where(F.col("firmware_version").isNotNull() & F.col("sync_ts").isNotNull()).join(owners, "device_id")
    with_app = with_last_event(issued, reports, "user_id", "created_at", ["ts", "id"], "app_version")
    with_both = with_last_event(with_app, syncs, "user_id", "created_at", ["sync_ts", "id"], "firmware_version")
    return with_both.groupBy("app_version", "firmware_version").agg(
        F.count(F.lit(1)).alias("certificates"), F.count_distinct("user_id").alias("users")
    )
