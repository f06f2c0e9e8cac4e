"""Lasting changes in how many users report, per country group and app version."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, midnight, parse_date, to_day, ts_literal
from fleetcert.functions.labels import country_group
from fleetcert.operators.cohorts import live_users_with_country
from fleetcert.sources.tables import Tables

PENALTY = 4.0
SHORTEST_DAYS = 7


def stretches(counts: np.ndarray, penalty: float, shortest: int) -> list[int]:
    """Where the stretches of the best division begin; none if the series is too short.

    The roots of counts vary about equally on quiet and busy days. ``best[i]`` is
    the least sum for the first i days, from every allowed last stretch.
    """
    n = len(counts)
    if n < shortest:
        return []
    roots = np.sqrt(counts)
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (roots, roots**2))
    best, begin = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    best[0] = 0.0
    for end in range(shortest, n + 1):
        first = np.arange(end - shortest + 1)
        spread = squares[end] - squares[first] - (total[end] - total[first]) ** 2 / (end - first)
        sums = best[first] + spread + penalty
        begin[end] = np.argmin(sums)
        best[end] = sums[begin[end]]
    out, end = [], n
    while end:
        end = int(begin[end])
        out.append(end)
    return out[::-1]


def reporting_level_shifts(
    t: Tables, as_of: DateLike, penalty: float = PENALTY, shortest: int = SHORTEST_DAYS
) -> DataFrame:
    """Days from which another number of users reported an app version, with the daily means before and after.

    Reports are counted per day first, so a series has one row per day at most
    and its division is found in one task, whatever the number of users.
    """
    last = parse_date(as_of)
    before = ts_literal(midnight(last + dt.timedelta(days=1)))
    users = live_users_with_country(t.users, t.country).select(F.col("id").alias("user_id"), country_group("country").alias("country"))
    daily = (
        t.app_util_info.where(F.col("app_version").isNotNull() & (F.col("ts") < before))
        .select("user_id", "app_version", to_day("ts").alias("day"))
        .distinct()
        .join(users, "user_id")
        .groupBy("country", "app_version", "day")
        .agg(F.count(F.lit(1)).alias("users"))
    )

    def divide(series: pd.DataFrame) -> pd.DataFrame:
        days = (pd.Timestamp(last) - pd.to_datetime(series["day"])).dt.days.to_numpy()
        counts = np.zeros(days.max() + 1)
        counts[days.max() - days] = series["users"]
        cuts = stretches(counts, penalty, shortest)
        levels = [float(part.mean()) for part in np.split(counts, cuts[1:])] if cuts else []
        first = last - dt.timedelta(days=int(days.max()))
        rows = [
            (series["country"].iloc[0], series["app_version"].iloc[0], first + dt.timedelta(days=cut), old, new)
            for cut, old, new in zip(cuts[1:], levels, levels[1:])
        ]
        return pd.DataFrame(rows, columns=["country", "app_version", "shift_date", "level_before", "level_after"])

    shape = "country string, app_version string, shift_date date, level_before double, level_after double"
    return daily.groupBy("country", "app_version").applyInPandas(divide, shape)
