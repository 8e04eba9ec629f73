"""Test each named job that has an exact result against its reference SQL on edge-case data."""

import functools
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, rows
from viewmart.plans import sql
from viewmart.plans.catalog import discover_jobs
from viewmart.warehouse import model

JOBS = discover_jobs()
DIMENSIONS = {dimension.name: dimension for dimension in model.DIMENSIONS}


@pytest.fixture(scope="module")
def result_of(spark, odd_dir, request):
    """Run the selected jobs in a thread pool, since they spend most time waiting on small data."""

    def run_job(name):
        result = JOBS[name](spark, odd_dir)
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert not any(
            slow_op in plan for slow_op in ("Cartesian", "NestedLoop", "EvalPython")
        )
        return spark.createDataFrame(result.toArrow(), result.schema)

    pool = ThreadPoolExecutor(4)
    submit_job = functools.cache(lambda name: pool.submit(run_job, name))
    for item in request.session.items:
        if item.module is request.module and hasattr(item, "callspec"):
            submit_job(item.callspec.params["name"])
    yield lambda name: submit_job(name).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in sql.names() if name in JOBS])
def test_job_matches_reference_sql(result_of, odd_dir, name):
    result = result_of(name)
    assert assert_matches_sql(result, odd_dir, sql.load_query(name)) == result.columns
