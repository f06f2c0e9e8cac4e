"""Consecutive rows and last events per key, with hot keys split across tasks.

A plain ``lag`` window partitioned by key sorts all of a key's rows in one
task; one monitoring account can hold a tenth of a table or more. Here every
key is split into buckets (for example hours of its timestamp): rows are
paired with their predecessor inside their bucket, and the first row of each
bucket takes the last row of the key's previous non-empty bucket, found from a
one-row-per-bucket summary. Each task then holds one bucket of one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column) -> DataFrame:
    """Add ``previous_<value>``: ``value`` of the preceding row of the same key.

    Rows are ordered by ``order`` (which must be unique per key and must sort
    consistently with ``bucket``); the first row of a key gets NULL.
    """
    # Key and bucket are wrapped in one-field structs, which are never NULL and
    # compare NULL fields as equal, so rows without a key (or bucket) still form
    # one series and still meet their carry in the equi-join below.
    bucketed = df.withColumns({"_key": F.struct(F.col(key).alias("k")), "_bucket": F.struct(bucket.alias("b"))})
    in_bucket = Window.partitionBy("_key", "_bucket").orderBy(*order)
    paired = bucketed.withColumns(
        {"_prev": F.lag(value).over(in_bucket), "_first": F.row_number().over(in_bucket) == 1}
    )
    last = bucketed.groupBy("_key", "_bucket").agg(F.max(F.struct(*order, value)).alias("_last"))
    by_bucket = Window.partitionBy("_key").orderBy("_bucket")
    carry = last.select("_key", "_bucket", F.lag(F.col(f"_last.{value}")).over(by_bucket).alias("_carry"))
    return (
        paired.join(carry, ["_key", "_bucket"], "left")
        .withColumn(f"previous_{value}", F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev")))
        .drop("_key", "_bucket", "_prev", "_first", "_carry")
    )


def with_last_event(
    points: DataFrame, events: DataFrame, key: str, at: str, order: Sequence[str], value: str, unit: str = "hour"
) -> DataFrame:
    """``points`` with ``value`` of the key's last event at or before the time ``at``; NULL if there is none.

    ``order`` names the event's time and what breaks ties; these, keys and
    ``at`` must not be NULL. Points and events meet inside one ``unit`` of time,
    and what came before it is carried over from a summary per unit. Both read
    the same partitions, so events are sent once; of a unit only its last value
    goes on, and only units with points get something back.
    """
    point, event = F.col("_point"), F.col("_event")
    asked = points.select(key, F.date_trunc(unit, at).alias("_unit"), F.struct(*points.columns).alias("_point"), F.lit(None).alias("_event"))
    seen = events.select(
        key, F.date_trunc(unit, order[0]).alias("_unit"), F.lit(None).alias("_point"), F.struct(*order, value).alias("_event")
    )
    both = asked.unionByName(seen).where(F.col(key).isNotNull() & F.col("_unit").isNotNull()).repartition(key, "_unit")
    # Events at the very time of a point are its peers and count.
    so_far = Window.partitionBy(key, "_unit").orderBy(F.coalesce(point[at], event[order[0]]))
    inside = F.max("_event").over(so_far.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    found = both.withColumn("_inside", inside).where(point.isNotNull())
    units = both.groupBy(key, "_unit").agg(F.max("_event").alias("_last"), F.count("_point").alias("_points"))
    # A struct tells an event without a value from no event.
    last = F.when(F.col("_last").isNotNull(), F.struct(F.col("_last")[value].alias(value)))
    earlier = Window.partitionBy(key).orderBy("_unit").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        units.select(key, "_unit", (F.col("_points") > 0).alias("_asked"), last.alias("_last"))
        .withColumn("_carry", F.last("_last", ignorenulls=True).over(earlier))
        .where("_asked")
        .select(key, "_unit", "_carry")
    )
    latest = F.when(F.col("_inside").isNotNull(), F.col("_inside")[value]).otherwise(F.col("_carry")[value])
    return found.join(carry, [key, "_unit"]).select("_point.*", latest.alias(value))
