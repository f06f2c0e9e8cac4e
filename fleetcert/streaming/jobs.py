"""Incremental reports on Structured Streaming.

Each job reads files as they land in a folder, keeps its state in the
stream's checkpoint (so a restart resumes exactly where the last committed
micro-batch ended) and maintains a keyed result table through a changelog
sink. ``run_*`` functions process everything that has landed and stop
(``availableNow``), the usual shape of a scheduled incremental job; calling
them again later processes only the new files.

Late rows are never dropped: no watermark is set, because every report here
must count a row whatever its timestamp. Counts of distinct users keep the users
already counted in the state store. Where the rows of a key can be merged in any
order (latest reports, photos with their measures), the result table itself is
the state: a batch adds what its own rows say, and no executor holds all keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcert.functions.dates import DateLike, days_before_midnight, to_day, ts_literal
from fleetcert.functions.labels import country_group_or_null
from fleetcert.functions.versions import STRICT_POLICY, VersionPolicy
from fleetcert.operators.cohorts import live_users, with_country
from fleetcert.operators.latest import latest_per_key
from fleetcert.sources.schemas import SCHEMAS
from fleetcert.streaming.changelog import BATCH_COLUMN, Compaction, changelog_writer, read_current


@dataclass(frozen=True)
class StreamPaths:
    """Where a stream keeps its checkpoint and its result changelog."""

    checkpoint: str
    table: str


def read_landing(spark: SparkSession, folder: str, name: str, files_per_batch: int | None = 1) -> DataFrame:
    """A stream over Parquet files of raw table ``name`` landing in ``folder``; without a number, all new files are one batch."""
    landing = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        landing = landing.option("maxFilesPerTrigger", files_per_batch)
    return landing.parquet(folder)


def run_stream(result: DataFrame, mode: str, paths: StreamPaths, transform=None, compaction: Compaction | None = None) -> None:
    """Process everything that has landed, keep the changed rows in the changelog, and stop."""
    query = (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", paths.checkpoint)
        .foreachBatch(changelog_writer(paths.table, transform, compaction))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")


DAILY_USERS = T.StructType([T.StructField("date", T.DateType()), T.StructField("users", T.LongType())])


def run_daily_certified_users(spark: SparkSession, landing: str, paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Distinct certified users per issue day, updated as certificate files land.

    Each (day, user) pair is kept once in state, so repeats and replays never
    count a user twice; updated days are merged into the day table.
    """
    certs = read_landing(spark, landing, "user_certificates", files_per_batch)
    pairs = certs.where(F.col("created_at").isNotNull()).select(to_day("created_at").alias("date"), "user_id")
    daily = pairs.dropDuplicates(["date", "user_id"]).groupBy("date").agg(F.count("user_id").alias("users"))
    run_stream(daily, "update", paths, compaction=Compaction(DAILY_USERS, "date"))
    return read_current(spark, paths.table, DAILY_USERS, "date")


BY_COUNTRY = T.StructType([T.StructField("country", T.StringType()), T.StructField("users_with_certificate", T.LongType())])


def run_certified_users_by_country(
    spark: SparkSession,
    landing: str,
    users: DataFrame,
    country: DataFrame,
    paths: StreamPaths,
    files_per_batch: int = 1,
) -> DataFrame:
    """Distinct certified live users per country group, updated as certificates land.

    Users and countries are static lookups joined to the stream; the set of
    users already counted is the deduplication state.
    """
    live = with_country(live_users(users).select("id", "country_id"), country).select(
        F.col("id").alias("user_id"), country_group_or_null("country").alias("country")
    )
    certs = read_landing(spark, landing, "user_certificates", files_per_batch).where(F.col("user_id").isNotNull())
    counted = (
        certs.select("user_id")
        .join(live, "user_id", "inner")
        .dropDuplicates(["user_id"])
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("users_with_certificate"))
    )
    run_stream(counted, "update", paths, compaction=Compaction(BY_COUNTRY, "country"))
    return read_current(spark, paths.table, BY_COUNTRY, "country")


STATUS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("first_certificate_at", T.TimestampNTZType()),
        T.StructField("last_certificate_at", T.TimestampNTZType()),
        T.StructField("certificate_rows", T.LongType()),
    ]
)


def run_certificate_status(spark: SparkSession, landing: str, paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Per-user certificate status merged batch by batch: first, last and row count."""
    certs = read_landing(spark, landing, "user_certificates", files_per_batch).where(F.col("user_id").isNotNull())
    status = certs.groupBy("user_id").agg(
        F.min("created_at").alias("first_certificate_at"),
        F.max("created_at").alias("last_certificate_at"),
        F.count(F.lit(1)).alias("certificate_rows"),
    )
    run_stream(status, "update", paths, compaction=Compaction(STATUS, "user_id"))
    return read_current(spark, paths.table, STATUS, "user_id")


LATEST_REPORT = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
    ]
)


def _latest_reports(reports: DataFrame) -> DataFrame:
    """Per user, the newest versioned report (NULL ts last, higher id on ties)."""
    return latest_per_key(reports.where(F.col("app_version").isNotNull()), "user_id", ["ts", "id", "app_version", "os"])


def run_latest_app_report(spark: SparkSession, landing: str, paths: StreamPaths, files_per_batch: int = 1) -> DataFrame:
    """Each user's latest versioned app report, kept current as reports land.

    A late report never replaces a newer one, whichever batch it comes in: the
    table keeps the maximum of (ts, id).
    """
    reports = read_landing(spark, landing, "app_util_info", files_per_batch)
    upsert = Compaction(LATEST_REPORT, "user_id", merge=_latest_reports)
    run_stream(reports, "append", paths, transform=_latest_reports, compaction=upsert)
    return read_current(spark, paths.table, LATEST_REPORT, "user_id", merge=_latest_reports)


COMPLIANCE_STATE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("report_id", T.LongType()),
        T.StructField("app_version", T.StringType()),
        T.StructField("app_ts", T.TimestampNTZType()),
        T.StructField("app_not_meeting", T.BooleanType()),
        T.StructField("firmware_not_meeting", T.BooleanType()),
    ]
)


def _latest_compliance(log: DataFrame) -> DataFrame:
    """Per user, the newest report with its flag, and the firmware flag as of the newest batch."""
    report = F.max(F.struct("app_ts", "report_id", "app_version", "app_not_meeting")).alias("report")
    firmware = F.max(F.struct(BATCH_COLUMN, "firmware_not_meeting")).alias("firmware")
    return log.groupBy("user_id").agg(report, firmware).select("user_id", "report.*", "firmware.firmware_not_meeting")


def run_user_compliance_state(
    spark: SparkSession,
    landing: str,
    users: DataFrame,
    paths: StreamPaths,
    policy: VersionPolicy = STRICT_POLICY,
    files_per_batch: int = 1,
) -> DataFrame:
    """Per live user: current app version and compliance flags, upserted as reports land.

    Every micro-batch joins the latest report of each of its users to the
    (static) live users and writes their flags; the table keeps those of the
    newest report.
    """
    live = live_users(users).select(F.col("id").alias("user_id"), "firmware_version")
    reports = read_landing(spark, landing, "app_util_info", files_per_batch)

    def flags(batch: DataFrame) -> DataFrame:
        return _latest_reports(batch).join(live, "user_id", "inner").select(
            "user_id",
            F.col("id").alias("report_id"),
            "app_version",
            F.col("ts").alias("app_ts"),
            (~policy.app_meeting("app_version")).alias("app_not_meeting"),
            (~policy.firmware_meeting("firmware_version")).alias("firmware_not_meeting"),
        )

    upsert = Compaction(COMPLIANCE_STATE, "user_id", merge=_latest_compliance)
    run_stream(reports, "append", paths, transform=flags, compaction=upsert)
    return read_current(spark, paths.table, COMPLIANCE_STATE, "user_id", merge=_latest_compliance)


PHOTOS = T.StructType(
    [
        T.StructField("photo_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("create_ts", T.TimestampNTZType()),
        T.StructField("measured", T.BooleanType()),
    ]
)
ACTIVE_USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("last_measured_photo_ts", T.TimestampNTZType()),
        T.StructField("measured_photos", T.LongType()),
    ]
)


def _joined_photos(parts: DataFrame) -> DataFrame:
    """One row per photo from what photos and measures say about it."""
    return parts.groupBy("photo_id").agg(
        F.max("user_id").alias("user_id"), F.max("create_ts").alias("create_ts"), F.bool_or("measured").alias("measured")
    )


def run_active_users(
    spark: SparkSession,
    photo_landing: str,
    measure_landing: str,
    users: DataFrame,
    as_of: DateLike,
    paths: StreamPaths,
    days: int = 30,
    files_per_batch: int = 1,
) -> DataFrame:
    """Active users as photos and measures land, in either order.

    Both streams are joined on the photo in a table keyed by photo id: its row
    waits there for the late partner, and the photo and its measures fill it in
    whichever order they come, so repeated measures add nothing. The cohort is
    computed from the measured photos and the live users when the stream has
    caught up.
    """
    since = ts_literal(days_before_midnight(as_of, days))
    photos = (
        read_landing(spark, photo_landing, "photo_metadata", files_per_batch)
        .where(F.col("user_id").isNotNull() & (F.col("create_ts") >= since))
        .select(F.col("id").alias("photo_id"), "user_id", "create_ts", F.lit(False).alias("measured"))
    )
    measures = read_landing(spark, measure_landing, "photo_measures", files_per_batch).select(
        F.col("photo_metadata_id").alias("photo_id"), F.lit(True).alias("measured")
    )
    upsert = Compaction(PHOTOS, "photo_id", merge=_joined_photos)
    run_stream(photos.unionByName(measures, allowMissingColumns=True), "append", paths, transform=_joined_photos, compaction=upsert)
    joined = read_current(spark, paths.table, PHOTOS, "photo_id", merge=_joined_photos)
    measured = joined.where(F.col("measured") & F.col("user_id").isNotNull())
    live = live_users(users).select(F.col("id").alias("user_id"))
    return (
        measured.join(live, "user_id", "left_semi")
        .groupBy("user_id")
        .agg(F.max("create_ts").alias("last_measured_photo_ts"), F.count(F.lit(1)).alias("measured_photos"))
    )
