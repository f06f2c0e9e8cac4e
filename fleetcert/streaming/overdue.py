"""Photos whose readings did not arrive in time, found while photos and readings stream in.

Both streams come in the order of their own time. They are joined within the
time limit by a full outer join, so a photo waits in the state only until its
readings arrive or its deadline has passed, and an arrival only until the
photos have caught up with it. What leaves the state without a partner goes to
a log: photos, and arrivals that were early, late or of no known photo. A photo
counts as overdue if the log has no early arrival for it either. That question
is asked when the log is read, so early arrivals need no state however long
they precede their photo, and results do not depend on how batches are cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcert.functions.dates import DateLike, midnight, ts_literal
from fleetcert.streaming.jobs import StreamPaths, read_landing, run_stream

# Rows may lie this far behind the newest row of their own stream.
DISORDER_SECONDS = 2
LONELY = T.StructType(
    [
        T.StructField("photo_metadata_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("upload_ts", T.TimestampNTZType()),
        T.StructField("deadline", T.TimestampNTZType()),
        T.StructField("arrive_ts", T.TimestampNTZType()),
    ]
)


def _clock(ts: str) -> Column:
    """A zone-less time as event time in whole seconds, without any change of clocks."""
    since = F.col(ts) - F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_seconds(since.cast("interval second").cast("bigint"))


def run_overdue_photos(
    spark: SparkSession,
    photo_landing: str,
    arrival_landing: str,
    as_of: DateLike,
    paths: StreamPaths,
    hours: int = 24,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Photos whose deadline, ``hours`` after upload, passed before ``as_of`` without readings.

    Columns ``photo_metadata_id, user_id, upload_ts, deadline``. A photo is
    reported once both streams have moved past its deadline; an arrival at the
    very deadline, or before the upload, is in time. Calling it again goes on
    with the files that landed since, with the same ``hours``. Files that share a
    stretch of time must be read in one batch.
    """
    late = f"{DISORDER_SECONDS} seconds"
    photos = (
        read_landing(spark, photo_landing, "photo_metadata", files_per_batch)
        .select("id", "user_id", "upload_ts", _clock("upload_ts").alias("uploaded"))
        .withColumn("deadline", F.col("upload_ts") + F.make_dt_interval(hours=F.lit(hours)))
        .withWatermark("uploaded", late)
    )
    arrivals = (
        read_landing(spark, arrival_landing, "measure_arrival", files_per_batch)
        .select("photo_metadata_id", "arrive_ts", _clock("arrive_ts").alias("arrived"))
        .withWatermark("arrived", late)
    )
    # The clocks, cut to seconds, bound the state; the exact times decide.
    in_time = (
        (F.col("id") == F.col("photo_metadata_id"))
        & (F.col("arrived") >= F.col("uploaded"))
        & (F.col("arrived") <= F.col("uploaded") + F.expr(f"INTERVAL {hours * 3600 + 1} SECONDS"))
        & (F.col("arrive_ts") <= F.col("deadline"))
    )
    lonely = (
        photos.join(arrivals, in_time, "full_outer")
        .where(F.col("id").isNull() | F.col("photo_metadata_id").isNull())
        .select(F.coalesce("id", "photo_metadata_id").alias("photo_metadata_id"), "user_id", "upload_ts", "deadline", "arrive_ts")
    )
    run_stream(lonely, "append", paths)
    return _overdue(spark.read.schema(LONELY).parquet(paths.table), as_of)


def _overdue(log: DataFrame, as_of: DateLike) -> DataFrame:
    due = log.where(F.col("deadline") < ts_literal(midnight(as_of))).select("photo_metadata_id", "user_id", "upload_ts", "deadline")
    early = log.where(F.col("upload_ts").isNull()).groupBy("photo_metadata_id").agg(F.min("arrive_ts").alias("first"))
    known = (due["photo_metadata_id"] == early["photo_metadata_id"]) & (early["first"] <= due["deadline"])
    return due.join(early, known, "left_anti")
