"""Check that every job with a reference SQL query returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerwatch.jobs import get_all_jobs
from ledgerwatch.plans import sql
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    get_query_plan,
    collect_rows,
    run_reference_sql,
)

JOBS = {name: job for name, job in get_all_jobs().items() if name in sql.names()}

# Maps each dataset's fixture name to its Spark config overrides.
DATASETS = {
    "data_dir": CLUSTER_LIKE_CONF,
    "odd_dir": {"spark.sql.session.timeZone": "America/Santiago"},
    "empty_dir": {},
}


def _run_job(spark, settings, name, folder):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = JOBS[name](session, folder)
    return result_df, collect_rows(result_df)


@pytest.fixture(scope="module")
def runs(request, spark):
    """Yield futures for the selected cases, run concurrently because jobs this small are mostly idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for dataset, name in ((case["dataset"], case["name"]) for case in cases):
        dataset_dir = request.getfixturevalue(dataset)
        futures[dataset, name] = pool.submit(
            _run_job, spark, DATASETS[dataset], name, dataset_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("dataset", DATASETS)
def test_job_matches_reference_sql(request, runs, dataset, name):
    result_df, rows = runs[dataset, name].result()
    assert_same_rows(rows, run_reference_sql(request.getfixturevalue(dataset), name))
    assert rows or dataset != "data_dir"
    plan = get_query_plan(result_df)
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
