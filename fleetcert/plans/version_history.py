"""The app versions of each user over time, and the ways that lead to a certificate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcert.operators.sequences import with_previous
from fleetcert.sources.tables import Tables

LEAST_SHARE = 0.02


def version_periods(app_util_info: DataFrame) -> DataFrame:
    """``user_id, app_version, valid_from, valid_to``: unbroken runs of one version in a user's reports.

    Of reports at the same time the one with the greatest id counts. Neighbours
    are paired day by day, so a user with very many reports is spread over tasks.
    """
    dated = app_util_info.where(F.col("app_version").isNotNull() & F.col("ts").isNotNull())
    times = dated.groupBy("user_id", "ts").agg(F.max(F.struct("id", "app_version"))["app_version"].alias("app_version"))
    begun = with_previous(times, "user_id", ["ts"], "app_version", F.to_date("ts")).where(
        ~F.col("previous_app_version").eqNullSafe(F.col("app_version"))
    )
    following = F.lead("ts").over(Window.partitionBy("user_id").orderBy("ts"))
    return begun.select("user_id", "app_version", F.col("ts").alias("valid_from"), following.alias("valid_to"))


def common_paths(sequences: DataFrame, least_share: float) -> DataFrame:
    """``path, users``: sequences of two or more versions that at least ``least_share`` of all users follow.

    ``sequences`` has one array ``versions`` and its number of ``users`` per row.
    Paths grow by one version at a time. For each path a sequence keeps the place
    where it is first complete, which decides every way to go on; a path too
    rare is not continued, as no longer one can be followed more often.
    """
    total = sequences.agg(F.coalesce(F.sum("users"), F.lit(0))).first()[0]
    numbered = sequences.withColumn("path", F.array().cast("array<string>")).withColumn("place", F.lit(0))
    grown, found = numbered, None
    while True:
        rest = F.slice("versions", F.col("place") + 1, F.size("versions"))
        steps = grown.withColumn("rest", rest).withColumn("version", F.explode(F.array_distinct("rest")))
        longer = steps.select(
            "versions",
            "users",
            F.array_append("path", F.col("version")).alias("path"),
            (F.col("place") + F.array_position("rest", F.col("version"))).cast("int").alias("place"),
        )
        counts = longer.groupBy("path").agg(F.sum("users").alias("users")).where(F.col("users") >= least_share * total).checkpoint()
        if found is None:
            found = counts.where("false")
        else:
            found = found.unionByName(counts)
        if counts.isEmpty():
            return found
        grown = longer.join(counts.select("path"), "path", "left_semi").checkpoint()


def version_paths_before_certificate(t: Tables, least_share: float = LEAST_SHARE) -> DataFrame:
    """Which sequences of app versions users commonly go through before their first certificate."""
    first = t.user_certificates.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("created_at").alias("certified_at"))
    periods = version_periods(t.app_util_info).join(first, "user_id").where(F.col("valid_from") <= F.col("certified_at"))
    ordered = F.array_sort(F.collect_list(F.struct("valid_from", "app_version")))
    own = periods.groupBy("user_id").agg(F.transform(ordered, lambda p: p["app_version"]).alias("versions"))
    # Many users share a sequence; each is searched once.
    sequences = own.groupBy("versions").agg(F.count(F.lit(1)).alias("users")).checkpoint()
    total = sequences.agg(F.sum("users")).first()[0]
    return common_paths(sequences, least_share).withColumn("share", F.col("users") / F.lit(total))
