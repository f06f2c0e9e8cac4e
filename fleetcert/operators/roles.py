"""Account roles.

Users sharing the exact ``common_id`` text form an account. Within an account
the live users are ranked by id: the first is ``MainUser``, the second
``2ndUser``, later ones ``Other``. A NULL or empty ``common_id`` means
``SingleUser``.

Only the two smallest ids per account matter, so the ranking is two grouped
minimums instead of a window: no account, however large, is sorted in a single
task, and the many users without an account never share one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAIN_USER = "MainUser"
SECOND_USER = "2ndUser"
OTHER_USER = "Other"
SINGLE_USER = "SingleUser"


def account_roles(live: DataFrame) -> DataFrame:
    """Role of every given (live) user: ``user_id, common_id, user_type, account_size``.

    ``account_size`` counts the users sharing the account, NULL for single users.
    """
    users = live.select(F.col("id").alias("user_id"), "common_id")
    has_account = F.coalesce(F.col("common_id") != "", F.lit(False))
    members = users.where(has_account)
    singles = users.where(~has_account)

    first = members.groupBy("common_id").agg(
        F.min("user_id").alias("_first"), F.count(F.lit(1)).alias("account_size")
    )
    with_first = members.join(first, "common_id")
    second = (
        with_first.where(F.col("user_id") != F.col("_first"))
        .groupBy("common_id")
        .agg(F.min("user_id").alias("_second"))
    )
    ranked = with_first.join(second, "common_id", "left").select(
        "user_id",
        "common_id",
        F.when(F.col("user_id") == F.col("_first"), F.lit(MAIN_USER))
        .when(F.col("user_id") == F.col("_second"), F.lit(SECOND_USER))
        .otherwise(F.lit(OTHER_USER))
        .alias("user_type"),
        F.col("account_size"),
    )
    single = singles.select(
        "user_id",
        "common_id",
        F.lit(SINGLE_USER).alias("user_type"),
        F.lit(None).cast("bigint").alias("account_size"),
    )
    return ranked.unionByName(single)
