"""Who is likely to get a certificate soon: a propensity score for ready users.

The population is ``compliant_uncertified_users`` by the reports up to the
reference date: the live users who meet both version minimums but hold no
certificate yet. Each is scored with the probability of obtaining a certificate
within the next ``horizon`` days.

The model is a logistic regression (Spark ML, trained with distributed L-BFGS)
fitted on a snapshot ``horizon`` days back: the users who were ready and
uncertified then, with features computed only from rows before that instant,
labelled by whether they got a certificate in the following ``horizon`` days.
The firmware stored with a user has no history, so it does not select them.
The fitted model is then applied to features computed at the reference date.
Features are point-in-time aggregates per user (grouped, map-side combined).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcert.functions.dates import DateLike, midnight, parse_date, ts_literal
from fleetcert.functions.labels import classify_platform
from fleetcert.functions.versions import FOUR_PART_POLICY, VersionPolicy, literal_key, version_key
from fleetcert.operators.cohorts import measured_photos, with_country
from fleetcert.operators.latest import latest_per_key
from fleetcert.plans.compliance import compliant_uncertified_users
from fleetcert.sources.tables import Tables

# Days ahead the score speaks about.
HORIZON_DAYS = 14
# Lookback of the activity features.
ACTIVITY_DAYS = 30

FEATURES = [
    "days_since_report",
    "reports_recent",
    "measured_photos_recent",
    "days_since_photo",
    "never_measured",
    "account_members",
    "account_certified",
    "is_ios",
    "is_android",
    "app_margin",
]


def _live_at(t: Tables, at: dt.datetime) -> DataFrame:
    """Users not yet deleted at the instant ``at``."""
    return t.users.where(F.col("delete_date").isNull() | (F.col("delete_date") >= ts_literal(at)))


def ready_uncertified_at(t: Tables, at: dt.datetime, policy: VersionPolicy = FOUR_PART_POLICY) -> DataFrame:
    """Users on a ready app version but uncertified just before instant ``at``, judged only on earlier rows.

    Columns ``user_id, common_id, country, app_version, firmware_version``.
    Users holding a certificate with no date cannot be placed in time and are
    left out.
    """
    cutoff = ts_literal(at)
    live = with_country(_live_at(t, at).select("id", "common_id", "country_id", "firmware_version"), t.country)
    holders = t.user_certificates.where(
        F.col("user_id").isNotNull() & (F.col("created_at").isNull() | (F.col("created_at") < cutoff))
    ).select("user_id")
    uncertified = live.join(holders, live["id"] == holders["user_id"], "left_anti")
    reports = t.app_util_info.where(F.col("app_version").isNotNull() & F.col("ts").isNotNull() & (F.col("ts") < cutoff))
    latest = latest_per_key(reports, "user_id", ["ts", "id"], ["app_version"]).select("user_id", "app_version")
    return (
        uncertified.join(latest, uncertified["id"] == latest["user_id"], "inner")
        .where(policy.app_meeting("app_version"))
        .select("user_id", "common_id", "country", "app_version", "firmware_version")
    )


def features_at(t: Tables, population: DataFrame, at: dt.datetime, policy: VersionPolicy = FOUR_PART_POLICY) -> DataFrame:
    """Point-in-time features of ``population`` (``user_id, common_id, ...``) from rows before ``at``.

    Users without a dated report by then drop out.
    """
    cutoff = ts_literal(at)
    since = ts_literal(at - dt.timedelta(days=ACTIVITY_DAYS))
    reports = t.app_util_info.where(F.col("ts").isNotNull() & (F.col("ts") < cutoff))
    activity = reports.groupBy("user_id").agg(
        F.max(F.struct("ts", "id", "os")).alias("_last_report"), F.count_if(F.col("ts") >= since).alias("reports_recent")
    )
    photos = measured_photos(t.photo_metadata, t.photo_measures, until=at).groupBy("user_id").agg(
        F.max("create_ts").alias("_last_photo"), F.count_if(F.col("create_ts") >= since).alias("measured_photos_recent")
    )
    holders = (
        t.user_certificates.where(F.col("created_at") < cutoff).select(F.col("user_id").alias("_holder")).distinct()
    )
    members = _live_at(t, at).select("id", "common_id").where(F.coalesce(F.col("common_id") != "", F.lit(False)))
    accounts = (
        members.join(holders, members["id"] == holders["_holder"], "left")
        .groupBy("common_id")
        .agg(F.count(F.lit(1)).alias("account_members"), F.count("_holder").alias("account_certified"))
    )
    joined = (
        population.join(activity, "user_id")
        .join(photos, "user_id", "left")
        .join(accounts, "common_id", "left")
    )
    at_date = F.lit(at.date())
    platform = classify_platform("_last_report.os")
    return joined.select(
        "user_id",
        "country",
        "app_version",
        "firmware_version",
        F.datediff(at_date, F.to_date("_last_report.ts")).cast("double").alias("days_since_report"),
        F.col("reports_recent").cast("double").alias("reports_recent"),
        F.coalesce(F.col("measured_photos_recent"), F.lit(0)).cast("double").alias("measured_photos_recent"),
        F.coalesce(F.datediff(at_date, F.to_date("_last_photo")), F.lit(0)).cast("double").alias("days_since_photo"),
        F.col("_last_photo").isNull().cast("double").alias("never_measured"),
        F.coalesce(F.col("account_members"), F.lit(1)).cast("double").alias("account_members"),
        F.coalesce(F.col("account_certified"), F.lit(0)).cast("double").alias("account_certified"),
        (platform == "iOS").cast("double").alias("is_ios"),
        (platform == "Android").cast("double").alias("is_android"),
        F.coalesce(
            (version_key("app_version") - F.lit(literal_key(policy.app_minimum))) / F.lit(1_000_000.0), F.lit(0.0)
        ).alias("app_margin"),
    )


def with_labels(t: Tables, features: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Add ``label``: 1.0 when the user got a certificate in ``[start, end)``."""
    got = (
        t.user_certificates.where((F.col("created_at") >= ts_literal(start)) & (F.col("created_at") < ts_literal(end)))
        .select(F.col("user_id").alias("_got"))
        .distinct()
    )
    return features.join(got, features["user_id"] == got["_got"], "left").select(
        *features.columns, F.col("_got").isNotNull().cast("double").alias("label")
    )


def fit_model(training: DataFrame, features: list[str] = FEATURES) -> PipelineModel:
    """Standardised features into a regularised logistic regression."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw", handleInvalid="keep"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="_features", labelCol="label", regParam=0.01, maxIter=100),
        ]
    ).fit(training)


def score(model: PipelineModel, population: DataFrame) -> DataFrame:
    """The population with ``score``, the predicted probability of the positive label."""
    scored = model.transform(population)
    return scored.withColumn("score", vector_to_array("probability")[1]).drop("_raw", "_features", "rawPrediction", "probability", "prediction")


def certificate_uptake_propensity(
    t: Tables, as_of: DateLike, horizon: int = HORIZON_DAYS, policy: VersionPolicy = FOUR_PART_POLICY
) -> DataFrame:
    """Ready, uncertified live users at ``as_of`` scored by their chance of a certificate within ``horizon`` days.

    When the training snapshot holds no positive label, every score is 0.
    """
    scoring_at = midnight(parse_date(as_of) + dt.timedelta(days=1))
    training_at = scoring_at - dt.timedelta(days=horizon)
    known = t.with_table("app_util_info", t.app_util_info.where(F.col("ts") < ts_literal(scoring_at)))
    current = compliant_uncertified_users(known, policy).select("user_id", "common_id", "country", "app_version", "firmware_version")
    population = features_at(t, current, scoring_at, policy)
    snapshot = features_at(t, ready_uncertified_at(t, training_at, policy), training_at, policy)
    training = with_labels(t, snapshot, training_at, scoring_at).cache()
    positives, rows = training.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count(F.lit(1))).first()
    if positives == 0.0 or positives == rows:
        scored = population.withColumn("score", F.lit(float(positives > 0)))
    else:
        scored = score(fit_model(training), population)
    training.unpersist()
    return scored.select(
        "user_id", "country", "app_version", "firmware_version", F.col("score").cast("double").alias("score"), *FEATURES
    ).orderBy(F.col("score").desc(), "user_id")
