"""Verify that every job with a SQL definition returns exactly the same rows as that SQL.

Spark scheduling overhead dominates on tables this small, so jobs run concurrently, each in its
own session.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stampbook.catalogue import discover_jobs
from stampbook.definitions import load_sql_definition
from tests.comparison import assert_matches_sql
from tests.tables import LARGE_SCALE_SETTINGS

JOBS = discover_jobs()
JOBS_WITH_DEFINITIONS = [name for name, job in JOBS.items() if load_sql_definition(job)]
MAX_CONCURRENT_JOBS = 5


@pytest.fixture(scope="class")
def checks(request, spark):
    """Validate the class's selected jobs, yielding a future of each row count by job name."""
    data_dir = request.getfixturevalue(request.cls.tables)

    def validate_job(job):
        session = spark.newSession()
        for name, value in request.cls.settings.items():
            session.conf.set(name, value)
        df = job(session, data_dir)
        definition = load_sql_definition(job)
        return (
            assert_matches_sql(df, data_dir, definition) if definition else df.count()
        )

    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    job_names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {name: pool.submit(validate_job, JOBS[name]) for name in job_names}
        pool.shutdown(cancel_futures=True)


class TestSampleTables:
    tables, settings = "sample_dir", {}

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
    def test_matches(self, checks, name):
        assert checks[name].result() > 0


class TestOddRowsOnTheLargeScalePaths:
    tables, settings = "odd_dir", LARGE_SCALE_SETTINGS

    @pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
    def test_matches(self, checks, name):
        assert checks[name].result() > 0


class TestEmptyTables:
    tables, settings = "empty_dir", {}

    @pytest.mark.parametrize("name", JOBS)
    def test_matches_or_is_empty(self, checks, name):
        assert checks[name].result() == 0 or name in JOBS_WITH_DEFINITIONS
