"""Date parameters and calendar helpers.

Report parameters are validated in Python as ISO dates before they become
literals, so a malformed bound fails fast instead of being read loosely
(Spark would accept ``'2020'`` as 1 January). Literals let Catalyst push the
bounds into the Parquet scan as timestamp filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DateLike = dt.date | str


def parse_date(value: DateLike) -> dt.date:
    """An ISO ``yyyy-mm-dd`` date (or a ``date``); anything else is an error."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) != 10:
        raise ValueError(f"not an ISO date: {value!r}")
    return dt.date.fromisoformat(text)


def optional_date(value: DateLike | None, default: dt.date) -> dt.date:
    """A bound that may be left out: NULL, ``''``, ``0`` and ``'0'`` select the default."""
    if value is None or value == 0 or (isinstance(value, str) and value.strip() in ("", "0")):
        return default
    return parse_date(value)


def midnight(day: DateLike) -> dt.datetime:
    """The first instant of ``day`` as a zone-less timestamp."""
    d = parse_date(day)
    return dt.datetime(d.year, d.month, d.day)


def days_before_midnight(as_of: DateLike, days: int) -> dt.datetime:
    """Midnight of ``as_of`` minus ``days`` days: the start of a lookback window."""
    return midnight(parse_date(as_of) - dt.timedelta(days=days))


def ts_literal(value: dt.datetime) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, comparable with the raw tables without casts."""
    return F.lit(value).cast("timestamp_ntz")


def to_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def date_spine(spark: SparkSession, start: DateLike, end: DateLike, name: str = "date") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive; empty if start > end.

    The day count is known from the parameters, so the calendar is generated by
    ``spark.range`` without reading any data.
    """
    s, e = parse_date(start), parse_date(end)
    n = (e - s).days + 1
    return spark.range(0, max(n, 0), numPartitions=1).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias(name)
    )
