"""What changed on a report between two dates, from the copies kept of it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcert.functions.dates import DateLike, midnight, parse_date, ts_literal
from fleetcert.functions.versions import STRICT_POLICY, VersionPolicy
from fleetcert.plans.compliance import non_compliant_users
from fleetcert.sinks.exports import SNAPSHOT_COLUMN
from fleetcert.sources.tables import Tables

LISTED = T.StructType([T.StructField("user_id", T.LongType()), T.StructField("app_version", T.StringType())])


def non_compliant_on(t: Tables, day: DateLike, policy: VersionPolicy = STRICT_POLICY) -> DataFrame:
    """The non-compliant users as of the end of ``day``, with their app version then.

    Later deletions and app reports, and reports without a time, are left out.
    The firmware has no history and is taken as stored.
    """
    tomorrow = ts_literal(midnight(parse_date(day) + dt.timedelta(days=1)))
    deleted = F.when(F.col("delete_date") < tomorrow, F.col("delete_date"))
    then = t.with_table("users", t.users.withColumn("delete_date", deleted)).with_table(
        "app_util_info", t.app_util_info.where(F.col("ts") < tomorrow)
    )
    return non_compliant_users(then, policy).select("user_id", "app_version")


def list_changes(kept: DataFrame, earlier: DateLike, later: DateLike) -> DataFrame:
    """Who entered or left the list between two dates, or is on both with another app version.

    ``kept`` holds the dated copies. Both sides are one row per user, and users
    without a change are dropped in the join.
    """

    def on(day: DateLike, name: str) -> DataFrame:
        rows = kept.where(F.col(SNAPSHOT_COLUMN) == F.lit(parse_date(day)))
        return rows.select("user_id", F.struct("app_version").alias(name))

    # The versions are wrapped, so that a missing side differs from a missing version.
    both = on(earlier, "old").join(on(later, "new"), "user_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "entered").when(F.col("new").isNull(), "left").otherwise("changed")
    return both.select(
        "user_id",
        change.alias("change"),
        F.col("old.app_version").alias("old_app_version"),
        F.col("new.app_version").alias("new_app_version"),
    )
