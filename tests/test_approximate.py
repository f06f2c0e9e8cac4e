"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

import pytest

from fleetcert import jobs
from fleetcert.plans import reference_sql
from tests.conftest import duck_over

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_daily_distinct_within_five_percent(spark, data_dir, dataset):
    exact = {r[0]: r[1] for r in duck_over(data_dir / dataset).execute(reference_sql("daily_certified_users")).fetchall() if r[0] is not None}
    approx = {r.date: r.users for r in jobs.approx_daily_certified_users(spark, str(data_dir / dataset)).collect()}
    assert set(approx) == set(exact)
    close = [abs(approx[d] - n) <= 0.05 * n for d, n in exact.items() if n > 0]
    assert all(approx[d] == 0 for d, n in exact.items() if n == 0)
    assert sum(close) >= 0.95 * len(close)


@pytest.mark.parametrize("dataset", DATASETS)
def test_active_by_country_within_five_percent(spark, data_dir, dataset):
    con = duck_over(data_dir / dataset)
    exact = dict(
        con.execute(
            """
            SELECT CASE WHEN c.name IN ('Germany', 'Austria', 'Switzerland') THEN 'Germany'
                        WHEN c.name IS NULL THEN 'Unknown' ELSE c.name END, COUNT(*)
            FROM users u LEFT JOIN country c ON c.id = u.country_id
            WHERE u.delete_date IS NULL AND EXISTS (
                SELECT 1 FROM photo_metadata p WHERE p.user_id = u.id
                  AND p.create_ts >= TIMESTAMP '2025-12-23 00:00:00'
                  AND EXISTS (SELECT 1 FROM photo_measures m WHERE m.photo_metadata_id = p.id))
            GROUP BY 1
            """
        ).fetchall()
    )
    approx = {r.country: r.active_users for r in jobs.approx_active_users_by_country(spark, str(data_dir / dataset)).collect()}
    assert set(approx) == set(exact)
    assert all(v > 0 for v in approx.values())
    close = [abs(approx[k] - n) <= 0.05 * n for k, n in exact.items()]
    assert sum(close) >= 0.95 * len(close)


def test_delay_quantiles_rank_error(spark, data_dir):
    location = data_dir / "sf0.01"
    con = duck_over(location)
    delays = {}
    for day, delay in con.execute(
        "SELECT CAST(upload_ts AS DATE), (epoch_us(upload_ts) - epoch_us(create_ts)) / 1e6 FROM photo_metadata"
    ).fetchall():
        delays.setdefault(day, []).append(delay)
    for row in jobs.approx_upload_delay_quantiles(spark, str(location)).collect():
        values = sorted(delays[row.date])
        n = len(values)
        assert row.photos == n
        assert row.max_delay == pytest.approx(values[-1])
        for q, got in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == pytest.approx(got)]
            assert ranks, (row.date, q, got)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
