"""Test that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.definitions import get_reference_sql
from tests.comparison import assert_matches_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_reference_sql(job)]
FOLDER_FIXTURES = ["sample_folder", "rough_folder", "empty_folder"]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures for the selected comparisons, run concurrently because each is too small to saturate the machine."""

    def compare_with_sql(name, folder):
        return assert_matches_sql(JOBS[name](spark, folder), JOBS[name], folder)

    selected_params = [
        test.callspec.params
        for test in request.session.items
        if "outcomes" in test.fixturenames
    ]
    executor = ThreadPoolExecutor(5)
    yield {
        (params["name"], params["folder"]): executor.submit(
            compare_with_sql, params["name"], request.getfixturevalue(params["folder"])
        )
        for params in selected_params
    }
    executor.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", FOLDER_FIXTURES)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, name, folder):
    row_count = outcomes[name, folder].result()
    assert row_count > 0 or folder == "empty_folder"
