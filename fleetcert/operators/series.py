"""Daily series: gap-free calendars, opening balances and running totals.

A daily series has one row per day, so it is tiny whatever the size of the
facts behind it. The expensive part - reducing the facts to counts per day -
is a grouped aggregate with map-side combine; everything after it (calendar
join, running sums) runs on at most one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, date_spine, parse_date


def counts_with_opening_balance(dated: DataFrame, date_col: str, start: DateLike, weight: Column | None = None) -> DataFrame:
    """Per day from ``start`` on: ``new`` (rows that day) and ``contribution``.

    Rows dated before ``start`` are folded into ``start``'s ``contribution``
    (the opening balance) but not into its ``new`` count, so a running sum of
    ``contribution`` gives the all-history cumulative count while ``new``
    stays a per-day count. Rows with a NULL date are ignored.
    """
    d = F.col(date_col)
    s = F.lit(parse_date(start))
    w = F.lit(1).cast("bigint") if weight is None else weight
    return (
        dated.where(d.isNotNull())
        .groupBy(F.greatest(d, s).alias("date"))
        .agg(
            F.sum(F.when(d >= s, w).otherwise(F.lit(0).cast("bigint"))).alias("new"),
            F.sum(w).alias("contribution"),
        )
    )


def fill_calendar(spark: SparkSession, daily: DataFrame, start: DateLike, end: DateLike, measures: Sequence[str]) -> DataFrame:
    """Left-join ``daily`` (keyed by ``date``) onto every day of the range; gaps become 0."""
    calendar = date_spine(spark, start, end)
    joined = calendar.join(daily, "date", "left")
    return joined.select(
        "date",
        *[F.coalesce(F.col(m), F.lit(0).cast("bigint")).alias(m) for m in measures],
    )


def running_total(df: DataFrame, value_col: str, out: str, order_col: str = "date", partition: Sequence[str] = ()) -> DataFrame:
    """Cumulative sum of ``value_col`` in ``order_col`` order (per ``partition``).

    Without a partition the window runs in one task; use it only on series
    with one row per day.
    """
    w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if partition:
        w = Window.partitionBy(*partition).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value_col).over(w))


def step_changes_to_counts(spark: SparkSession, changes: DataFrame, start: DateLike, end: DateLike, measures: Sequence[str]) -> DataFrame:
    """Turn per-day step changes (+1 / -1 rows keyed by ``date``) into daily levels.

    ``changes`` holds signed contributions; the level on a day is the sum of all
    changes on or before it. Changes before ``start`` are folded into ``start``
    so the series opens at the right level.
    """
    s = F.lit(parse_date(start))
    folded = changes.groupBy(F.greatest(F.col("date"), s).alias("date")).agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    series = fill_calendar(spark, folded, start, end, measures)
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select("date", *[F.sum(m).over(w).cast("bigint").alias(m) for m in measures])
