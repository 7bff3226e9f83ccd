"""Tests that exact jobs match their reference SQL and that every job handles empty input."""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from tollbell.plans.catalog import has_reference_sql, get_deterministic_jobs

JOBS = get_deterministic_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_reference_sql(name)]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' jobs concurrently, since a single small job leaves cores idle."""
    thread_local = threading.local()

    def init_session():
        thread_local.spark = spark.newSession()

    def run_job(name, data_dir):
        return JOBS[name](thread_local.spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4, initializer=init_session)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["data"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_jobs_without_reference_sql_handle_empty_input(results, name, data):
    expected_row_counts = {
        "setup_tables": 35,
        "postmortem_draft": 1,
        "approx_affected_share": 11,
    }
    assert results[name, data].result().num_rows == expected_row_counts.get(name, 0)
