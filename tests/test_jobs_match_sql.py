"""Check that every job with a reference SQL query returns the same result as that query."""

import pytest

from cardcensus.jobs import discover_jobs, read_reference_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "job", [job for job in discover_jobs().values() if read_reference_sql(job)]
)
def test_job_matches_sql(result_of, location, job):
    assert_matches_sql(result_of(job), job, location)
