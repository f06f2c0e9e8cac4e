"""Approximate reports for very large histories and frequent refreshes.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna sketch (``percentile_approx``). Both sketches are
merged map-side, so no shuffle carries individual users or delays and no task
ever holds a whole day; the sets of days and labels stay exact because they
are grouping keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, days_before_midnight, to_day
from fleetcert.functions.labels import country_group
from fleetcert.operators.cohorts import live_users, measured_photos, with_country
from fleetcert.sources.tables import Tables

# Target relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error about 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_daily_certified_users(t: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct certified users per issue day (days with a dated certificate row)."""
    return (
        t.user_certificates.where(F.col("created_at").isNotNull())
        .groupBy(to_day("created_at").alias("date"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("users"))
        .orderBy("date")
    )


def approx_active_users_by_country(t: Tables, as_of: DateLike, days: int = 30, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated active users per country group; each measured photo votes for its user.

    Photos are reduced to their users before the join, on the map side first, so
    a user with very many photos is one row there.
    """
    photos = measured_photos(t.photo_metadata, t.photo_measures, since=days_before_midnight(as_of, days)).select("user_id").distinct()
    live = with_country(live_users(t.users).select("id", "country_id"), t.country).select(
        F.col("id").alias("user_id"), country_group("country").alias("country")
    )
    return (
        photos.join(live, "user_id", "inner")
        .groupBy("country")
        .agg(F.approx_count_distinct("user_id", rsd).alias("active_users"))
    )


def approx_upload_delay_quantiles(t: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per upload day: photos, approximate 50th/95th/99th percentile delay, exact maximum."""
    delay = (F.timestamp_diff("MICROSECOND", F.col("create_ts"), F.col("upload_ts")) / F.lit(1_000_000.0)).alias("delay")
    photos = t.photo_metadata.select(to_day("upload_ts").alias("date"), delay)
    quantiles = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return (
        photos.groupBy("date")
        .agg(F.count(F.lit(1)).alias("photos"), quantiles.alias("_q"), F.max("delay").alias("max_delay"))
        .select(
            "date",
            "photos",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
            "max_delay",
        )
        .orderBy("date")
    )
