"""Whether readings differ before and after a firmware update."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.operators.sequences import with_previous
from fleetcert.sources.tables import Tables


def firmware_updates(device: DataFrame, device_sync: DataFrame) -> DataFrame:
    """``user_id, from_version, to_version, at``: syncs whose device had another firmware before."""
    syncs = device_sync.where(F.col("firmware_version").isNotNull() & F.col("sync_ts").isNotNull())
    paired = with_previous(syncs, "device_id", ["sync_ts", "id"], "firmware_version", F.date_trunc("month", "sync_ts"))
    owners = device.select(F.col("id").alias("device_id"), "user_id")
    return (
        paired.where(F.col("previous_firmware_version") != F.col("firmware_version"))
        .join(owners, "device_id")
        .select("user_id", F.col("previous_firmware_version").alias("from_version"), F.col("firmware_version").alias("to_version"), F.col("sync_ts").alias("at"))
    )


def firmware_reading_shift(t: Tables, days: int = 30) -> DataFrame:
    """Rank-sum test of the readings within ``days`` before and after firmware updates, per pair of versions.

    ``higher_share`` is the chance that a later reading is higher than an
    earlier one, ties counting half. Readings are counted per value first, so
    ranks come from running counts over the few distinct values and no pair of
    readings is ever formed.
    """
    span = F.make_dt_interval(F.lit(days))
    readings = (
        t.photo_measures.where(F.col("value").isNotNull())
        .distinct()
        .join(t.photo_metadata.select(F.col("id").alias("photo_metadata_id"), "user_id", "create_ts"), "photo_metadata_id")
        .select("user_id", "create_ts", "measure_type", "value")
    )
    near = (F.col("create_ts") >= F.col("at") - span) & (F.col("create_ts") < F.col("at") + span)
    later = F.col("create_ts") >= F.col("at")
    pair = ["from_version", "to_version", "measure_type"]
    counts = (
        firmware_updates(t.device, t.device_sync)
        .join(readings, "user_id")
        .where(near)
        .groupBy(*pair, "value")
        .agg(F.count_if(~later).cast("double").alias("before"), F.count_if(later).cast("double").alias("after"))
    )
    lower = Window.partitionBy(*pair).orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    tied = F.col("before") + F.col("after")
    sums = (
        counts.withColumn("lower", F.coalesce(F.sum("before").over(lower), F.lit(0.0)))
        .groupBy(*pair)
        .agg(
            F.sum("before").alias("b"),
            F.sum("after").alias("a"),
            F.sum(F.col("after") * (F.col("lower") + F.col("before") / 2)).alias("higher"),
            F.sum(tied * tied * tied - tied).alias("ties"),
        )
        .where("a > 0 AND b > 0")
    )
    n, pairs = F.col("a") + F.col("b"), F.col("a") * F.col("b")
    variance = pairs / 12 * (n + 1 - F.col("ties") / (n * (n - 1)))
    return sums.select(
        *pair,
        F.col("b").cast("bigint").alias("readings_before"),
        F.col("a").cast("bigint").alias("readings_after"),
        (F.col("higher") / pairs).alias("higher_share"),
        # All values equal: one tied group of n, which leaves no variance.
        F.when(F.col("ties") < n * n * n - n, (F.col("higher") - pairs / 2) / F.sqrt(variance)).alias("z"),
    )
