"""Tests that every deterministic job exactly matches its SQL definition run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from drawhouse.catalog import all_jobs
from drawhouse.definitions import definition, has_definition
from tests.support import assert_matches_sql

JOBS = all_jobs()
JOBS_WITH_DEFINITIONS = [
    name for name, job in JOBS.items() if has_definition(job.package, name)
]

pytestmark = pytest.mark.parametrize("tables", ["messy_dir", "sample_dir", "empty_dir"])


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected jobs concurrently, since one small job underutilises the machine."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]

    def run_job(name: str, data_dir: str):
        return JOBS[name].run(spark, data_dir).toArrow(), data_dir

    pool = ThreadPoolExecutor(6)
    yield {
        (name, tables): pool.submit(run_job, name, request.getfixturevalue(tables))
        for name, tables in ((case["name"], case["tables"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(runs, name, tables):
    result, data_dir = runs[name, tables].result()
    assert_matches_sql(result, data_dir, definition(JOBS[name].package, name))


@pytest.mark.parametrize("name", ["fact_registrations", "fact_logins", "fact_bookings"])
def test_fact_table_has_unique_ids_and_matches_sql_definition(runs, name, tables):
    result, data_dir = runs[name, tables].result()
    query = definition("plans", f"{name.removeprefix('fact_')}_without_ids")
    assert_matches_sql(result.drop_columns("id"), data_dir, query)
    ids = result["id"].to_pylist()
    assert None not in ids and len(set(ids)) == len(ids)
