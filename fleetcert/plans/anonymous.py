"""Figures about users in groups too large to single anyone out."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.functions.labels import country_group
from fleetcert.operators.cohorts import certificate_holders, live_users, with_country
from fleetcert.plans.profiles import photo_usage
from fleetcert.sources.tables import Tables

GROUP_SIZE = 10
OTHER = "Other"
EPOCH = dt.date(1970, 1, 1)
# Users without photos rank before every day.
NEVER = -(2**31)


def divide(values: np.ndarray, users: np.ndarray, k: int) -> list[np.ndarray]:
    """Rows of ``values`` in groups of at least ``k`` users that no threshold on a column could cut further.

    A group is cut where the smaller side is largest, over both columns, so
    groups shrink evenly.
    """
    done, waiting = [], [np.arange(len(users))]
    while waiting:
        group = waiting.pop()
        best, cut = k - 1, None
        for column in values.T:
            own = column[group]
            order = np.argsort(own, kind="stable")
            below = np.cumsum(users[group][order])
            smaller = np.minimum(below, below[-1] - below)[:-1]
            smaller[np.diff(own[order]) == 0] = 0
            if len(smaller) and smaller.max() > best:
                best, at = smaller.max(), int(smaller.argmax())
                cut = own <= own[order][at]
        if cut is None:
            done.append(group)
        else:
            waiting += [group[cut], group[~cut]]
    return done


def _date(day: int) -> dt.date | None:
    return None if day == NEVER else EPOCH + dt.timedelta(days=int(day))


def anonymous_user_export(t: Tables, k: int = GROUP_SIZE) -> DataFrame:
    """Live and certified users in groups of at least ``k`` of one country group, by photo procedures and last photo.

    Countries with fewer than ``k`` users are joined as 'Other', which is left out
    if it is too small itself. Users are counted per pair of values first, so one
    country's table is bounded by days and counts, not by users, and is divided
    in one task.
    """
    usage = photo_usage(t.photo_metadata).withColumnRenamed("user_id", "id")
    holders = certificate_holders(t.user_certificates).select(F.col("user_id").alias("id"), F.lit(1).alias("certificate"))
    cells = (
        with_country(live_users(t.users).select("id", "country_id"), t.country)
        .join(usage, "id", "left")
        .join(holders, "id", "left")
        .groupBy(
            country_group("country").alias("label"),
            F.coalesce("procedure_count", F.lit(0)).cast("bigint").alias("procedures"),
            F.coalesce(F.datediff("last_measurement_date", F.lit(EPOCH)), F.lit(NEVER)).alias("day"),
        )
        .agg(F.count(F.lit(1)).alias("users"), F.count("certificate").alias("certified"))
    )
    enough = F.sum("users").over(Window.partitionBy("label")) >= k
    named = cells.withColumn("label", F.when(enough, F.col("label")).otherwise(OTHER))
    kept = named.withColumn("enough", enough).where("enough").drop("enough")

    def groups(cells: pd.DataFrame) -> pd.DataFrame:
        found = divide(cells[["procedures", "day"]].to_numpy(), cells["users"].to_numpy(), k)
        rows = []
        for own in (cells.iloc[group] for group in found):
            low, high = own.min(numeric_only=True), own.max(numeric_only=True)
            bounds = (low["procedures"], high["procedures"], _date(low["day"]), _date(high["day"]))
            rows.append((own["label"].iloc[0], *bounds, own["users"].sum(), own["certified"].sum()))
        return pd.DataFrame(rows, columns=["country", "procedures_from", "procedures_to", "last_measurement_from", "last_measurement_to", "users", "certified"])

    shape = (
        "country string, procedures_from bigint, procedures_to bigint, last_measurement_from date, "
        "last_measurement_to date, users bigint, certified bigint"
    )
    return kept.groupBy("label").applyInPandas(groups, shape)
