"""Test that every deterministic job returns exactly the result of its reference SQL query.

Jobs run on sample, empty and edge-case tables. The edge-case runs use cluster-like plans and
multiple batches. Small jobs are mostly idle, so several run concurrently, each in its own session.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from chartpulse.jobs import JOBS
from chartpulse.specs import SQL_FILES, SURROGATE_IDS
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_same_table,
    expected_by_spec,
    get_physical_plan,
    two_batch_settings,
)

MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, empty_dir):
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def runs(request, spark, folders):
    """Map each selected test case to a future of its result as (DataFrame, Arrow table)."""

    def run_job(name, dataset):
        session = spark.newSession()
        data_dir = folders[dataset]
        if dataset == "awkward":
            for key, value in (
                CLUSTER_LIKE_SETTINGS | two_batch_settings(session, data_dir)
            ).items():
                session.conf.set(key, value)
        df = JOBS[name](session, data_dir)
        return df, df.toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [job for job in JOBS if job in SQL_FILES])
def test_job_matches_reference_sql(runs, folders, name, tables):
    df, result = runs.pop((name, tables)).result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
    )
    if name in SURROGATE_IDS:
        ids = result[SURROGATE_IDS[name]].to_pylist()
        assert None not in ids and len(set(ids)) == len(ids)
        result = result.drop_columns(SURROGATE_IDS[name])
    assert_same_table(result, expected_by_spec(folders[tables], name))
    assert result.num_rows > 0 or tables == "empty"
