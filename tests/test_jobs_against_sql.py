"""Test that each job with a companion SQL file matches DuckDB's result for that query."""

import pytest

from shelfloom.cli import JOBS
from tests.support.tables import assert_matches_sql, sql_path

JOBS_WITH_SQL = [name for name, job in JOBS.items() if sql_path(job).exists()]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)
