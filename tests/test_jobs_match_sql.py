"""Every job with an exact result returns what its plain SQL does, in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starledger.catalog import JOBS, load_reference_queries
from tests.comparing import assert_matches_sql

SQL_QUERIES = load_reference_queries()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """The selected comparisons, started side by side: a job on tiny tables mostly waits."""

    def compare(job, folder):
        assert_matches_sql(JOBS[job](spark, folder), SQL_QUERIES[job], folder)

    selected = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if item.originalname == test_job_matches_its_sql.__name__
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, tables): pool.submit(compare, job, request.getfixturevalue(tables))
        for job, tables in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_tables", "empty_tables", "sample_tables"])
@pytest.mark.parametrize("job", SQL_QUERIES)
def test_job_matches_its_sql(comparisons, job, tables):
    comparisons[job, tables].result()


@pytest.mark.parametrize("job", sorted(JOBS.keys() - SQL_QUERIES.keys()))
def test_job_without_sql_copes_with_empty_tables(spark, empty_tables, job):
    expected = [(0, 0, 0, 0)] if job == "approx_data_overview" else []
    assert JOBS[job](spark, empty_tables).collect() == expected
