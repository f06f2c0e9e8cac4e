"""Anomaly flags, completion forecasts and the propensity model on built data."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from fleetcert.plans import compliance, forecasting, propensity
from fleetcert.sources.schemas import SCHEMAS
from fleetcert.sources.tables import load_tables, tables_from_frames

START = dt.datetime(2025, 11, 1, 9, 0)


def certificate_tables(spark, rows, users=None, country=None):
    frames = {
        "user_certificates": spark.createDataFrame(rows, SCHEMAS["user_certificates"]),
        "users": spark.createDataFrame(users or [], SCHEMAS["users"]),
        "country": spark.createDataFrame(country or [], SCHEMAS["country"]),
    }
    return tables_from_frames(spark, frames)


def test_outage_and_surge_are_flagged(spark):
    rng = random.Random(5)
    rows, uid = [], 0
    for day in range(60):
        n = rng.randint(95, 105)
        if day == 40:
            n = 0
        if day == 50:
            n = 400
        for _ in range(n):
            uid += 1
            rows.append((uid, START + dt.timedelta(days=day, minutes=rng.randint(0, 600))))
    t = certificate_tables(spark, rows)
    out = {r.date: r for r in forecasting.anomalous_certificate_days(t, "2025-12-30").collect()}
    flagged = {d: r.anomaly for d, r in out.items() if r.is_anomalous}
    assert flagged == {(START + dt.timedelta(days=40)).date(): "drop", (START + dt.timedelta(days=50)).date(): "surge"}
    assert out[START.date()].z_score is None
    assert len(out) == 60


def test_forecast_against_hand_computation(spark):
    # Country 1: 10 live users, 5 certified, 2 of them in the last 14 days -> 4 more needed at 1/7 per day.
    users = [(i, None, 1, None, "3.5.3") for i in range(1, 11)] + [(11, None, 2, None, None), (12, None, 2, dt.datetime(2025, 1, 1), None)]
    certs = [(1, dt.datetime(2025, 12, 1)), (2, dt.datetime(2025, 12, 2)), (3, dt.datetime(2025, 12, 3)),
             (4, dt.datetime(2026, 1, 10)), (5, dt.datetime(2026, 1, 20)), (5, dt.datetime(2026, 1, 21)),
             (6, dt.datetime(2026, 2, 1)), (11, dt.datetime(2025, 12, 1)), (12, dt.datetime(2026, 1, 20))]
    t = certificate_tables(spark, certs, users, [(1, "Germany"), (2, "Thailand")])
    got = {r.country: r for r in forecasting.rollout_completion_forecast(t, "2026-01-22").collect()}
    germany = got["Germany"]
    assert (germany.live_users, germany.certified_users, germany.users_to_target) == (10, 5, 4)
    assert germany.status == "forecast"
    assert germany.forecast_date == dt.date(2026, 1, 22) + dt.timedelta(days=28)
    thailand = got["Thailand"]
    assert (thailand.live_users, thailand.certified_users, thailand.status, thailand.forecast_date) == (1, 1, "reached", dt.date(2026, 1, 22))


def test_propensity_model_separates_held_out_users(spark):
    # Made-up feature rows: users with recent activity and certified family members convert more often.
    rng = random.Random(17)
    rows = []
    for i in range(4000):
        photos = rng.randint(0, 20)
        family = rng.randint(0, 2)
        silent = rng.uniform(0, 60)
        logit = -3.0 + 0.25 * photos + 1.2 * family - 0.05 * silent
        label = 1.0 if rng.random() < 1 / (1 + 2.718281828 ** -logit) else 0.0
        rows.append((i, silent, float(rng.randint(0, 50)), float(photos), 0.0 if photos == 0 else rng.uniform(0, 30), float(photos == 0),
                     float(family + 1), float(family), float(i % 2), float(1 - i % 2), rng.uniform(0, 3), label))
    cols = ["user_id", *propensity.FEATURES, "label"]
    df = spark.createDataFrame(rows, cols)
    train, held_out = df.randomSplit([0.7, 0.3], seed=1)
    model = propensity.fit_model(train)
    scored = propensity.score(model, held_out)
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc > 0.8


def test_propensity_population_is_ready_uncertified(spark, data_dir):
    from fleetcert import jobs

    location = str(data_dir / "sf0.001")
    scored = jobs.certificate_uptake_propensity(spark, location)
    rows = scored.collect()
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    t = load_tables(spark, location)
    known = t.with_table("app_util_info", t.app_util_info.where("ts < '2026-01-23'"))
    assert {r.user_id for r in rows} == {r.user_id for r in compliance.compliant_uncertified_users(known).collect()}


def test_propensity_features_stop_at_their_instant(spark):
    # Made-up rows; user 2 was deleted later, user 3 was certified before, user 4 updated the app too late.
    at = dt.datetime(2026, 1, 10)
    before, after = at - dt.timedelta(days=3), at + dt.timedelta(days=1)
    raw = {
        "country": [(1, "Italy")],
        "users": [(1, "7", 1, None, None), (2, "7", 1, after, "3.5.3"), (3, "7", 1, None, "3.5.3"), (4, None, 1, None, "3.5.3")],
        "user_certificates": [(1, after), (3, before)],
        "app_util_info": [(i, i, "6.3.2", "iOS", before) for i in (1, 2, 3)] + [(5, 1, "6.9.0", "Android", after), (6, 4, "6.3.2", "iOS", after)],
        "photo_metadata": [(1, 1, before, None, before), (2, 2, after, None, after)],
        "photo_measures": [(1, "SYS", 120.0), (2, "SYS", 120.0)],
    }
    t = tables_from_frames(spark, {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in raw.items()})
    snapshot = propensity.features_at(t, propensity.ready_uncertified_at(t, at), at)
    labelled = propensity.with_labels(t, snapshot, at, at + dt.timedelta(days=14))
    found = {r.user_id: (r.days_since_report, r.reports_recent, r.measured_photos_recent, r.never_measured, r.is_ios, r.label) for r in labelled.collect()}
    assert found == {1: (3, 1, 1, 0, 1, 1), 2: (3, 1, 0, 1, 1, 0)}
    assert {(r.account_members, r.account_certified) for r in labelled.collect()} == {(3, 1)}
