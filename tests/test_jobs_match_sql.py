"""Verify that each deterministic job returns the same result as its DuckDB reference query."""

import pytest

from larder.cli import discover_jobs
from tests.support import assert_same_table, run_sql, get_job_sql

JOBS_WITH_SQL = {name: job for name, job in discover_jobs().items() if get_job_sql(job)}


@pytest.mark.parametrize("job", JOBS_WITH_SQL.values(), ids=JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, job, data_dir):
    assert_same_table(job(spark, data_dir), run_sql(data_dir, get_job_sql(job)))
