"""Users certified and active in any range of dates, from one small summary per day.

A summary is a theta sketch: a sample of hashed user ids that can be united
over days and intersected between kinds. Its size is bounded however many users
a day has, so a question about any range reads a few hundred kilobytes a day
instead of the history behind it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, parse_date, to_day
from fleetcert.operators.cohorts import measured_photos
from fleetcert.sources.tables import Tables

# Two to this power hashes are kept at most: a standard error of about 0.8 percent.
LOG_SIZE = 14
STORED = "certified binary, active binary, date date"


def day_sketches(t: Tables, days: Sequence[DateLike] | None = None) -> DataFrame:
    """``certified, active, date``: one summary of each kind per day, or for the given days only."""

    def sketched(rows: DataFrame, ts: str, name: str) -> DataFrame:
        dated = rows.where(F.col(ts).isNotNull() & F.col("user_id").isNotNull()).select("user_id", to_day(ts).alias("date"))
        if days is not None:
            dated = dated.where(F.col("date").isin([parse_date(d) for d in days]))
        # Repeats of a user on a day are dropped by the sketch itself.
        return dated.groupBy("date").agg(F.theta_sketch_agg("user_id", LOG_SIZE).alias(name))

    certified = sketched(t.user_certificates, "created_at", "certified")
    active = sketched(measured_photos(t.photo_metadata, t.photo_measures), "create_ts", "active")
    return certified.join(active, "date", "full_outer").select("certified", "active", "date")


def store_day_sketches(t: Tables, table: str, days: Sequence[DateLike] | None = None) -> None:
    """Write the summaries of all days, or renew those of the given days after late rows; other days stay."""
    (
        day_sketches(t, days)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if days is None else "dynamic")
        .partitionBy("date")
        .parquet(table)
    )


def range_user_counts(spark: SparkSession, table: str, ranges: Sequence[tuple[DateLike, DateLike]]) -> DataFrame:
    """``start_date, end_date, certified, active, certified_and_active`` for each range, both ends included."""
    asked = spark.createDataFrame([(parse_date(a), parse_date(b)) for a, b in ranges], "start_date date, end_date date").distinct()
    stored = spark.read.schema(STORED).parquet(table)
    # The ranges are the few that were asked for, so their days go to every task.
    days = asked.where("start_date <= end_date").withColumn("date", F.explode(F.sequence("start_date", "end_date")))
    united = (
        stored.join(F.broadcast(days), "date")
        .groupBy("start_date", "end_date")
        .agg(*(F.theta_union_agg(name, LOG_SIZE).alias(name) for name in ("certified", "active")))
    )

    def users(sketch: Column | str) -> Column:
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return asked.join(united, ["start_date", "end_date"], "left").select(
        "start_date",
        "end_date",
        users("certified").alias("certified"),
        users("active").alias("active"),
        users(F.theta_intersection("certified", "active")).alias("certified_and_active"),
    )
