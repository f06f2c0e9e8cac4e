"""Every report with an independent SQL statement matches DuckDB on real table sets.

The statements beside the report modules are written from the report
definitions, not from the Spark code, and run with the default parameters.
The ``odd`` set adds NULLs, repeated rows and dangling references.
"""

from __future__ import annotations

import pytest

from fleetcert import jobs
from fleetcert.plans import reference_sql, reports_with_sql
from tests.conftest import duck_over, normalise

DATASETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {name: duck_over(data_dir / name) for name in DATASETS}


def test_every_statement_has_a_job():
    for name in reports_with_sql():
        assert hasattr(jobs, name), name


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("report", reports_with_sql())
def test_report_matches_sql(spark, data_dir, connections, report, dataset):
    actual = getattr(jobs, report)(spark, str(data_dir / dataset))
    got = normalise(actual.collect())
    expected = normalise(connections[dataset].execute(reference_sql(report)).fetchall())
    assert got == expected
