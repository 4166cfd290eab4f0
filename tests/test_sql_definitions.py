"""Verify that each job with a SQL definition returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from faregate.jobs import get_all_jobs, load_job_sql
from faregate.operators.cell_search import CELL_TARGETS_SETTING
from faregate.operators.skew import SLICE_ROWS_SETTING
from tests.compare import assert_same_table, run_sql

SETTINGS_BY_DATA = {
    "sample_data": {},
    # Lower the thresholds and disable automatic broadcast joins so small inputs exercise the large-scale code paths.
    "awkward_data": {
        SLICE_ROWS_SETTING: 3,
        CELL_TARGETS_SETTING: 3,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    },
    "empty_data": {},
}


@pytest.fixture(scope="module", params=SETTINGS_BY_DATA)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since query planning dominates the runtime of small jobs."""
    data_dir = request.getfixturevalue(request.param)
    session = spark.newSession()
    for name, value in SETTINGS_BY_DATA[request.param].items():
        session.conf.set(name, value)

    def compare(job):
        assert_same_table(job(session, data_dir), run_sql(data_dir, load_job_sql(job)))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        params["job"]: pool.submit(compare, params["job"])
        for params in selected_cases
        if params["comparisons"] == request.param
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [job for job in get_all_jobs().values() if load_job_sql(job)]
)
def test_job_matches_sql_definition(comparisons, job):
    comparisons[job].result()
