"""Every job with an expected-result statement matches it at sf0.01."""

from __future__ import annotations

import pytest

from tests.compare import diff_rows, duckdb_with_tables
from tests.conftest import data_dir
from wxlake.plans import batch, jobs
from wxlake.plans.expected import expected_jobs, expected_sql


def job_function(name: str):
    return getattr(jobs, name, None) or getattr(batch, name)


@pytest.fixture(scope="module")
def duck():
    return duckdb_with_tables(data_dir("sf0.01"))


@pytest.mark.parametrize("job", expected_jobs())
def test_job_matches_expected_sql(spark, duck, job):
    expected = duck.execute(expected_sql(job)).fetchall()
    got = job_function(job)(spark, data_dir("sf0.01")).collect()
    assert diff_rows(got, expected) == []
