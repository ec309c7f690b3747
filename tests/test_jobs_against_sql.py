"""Check that every job with an equivalent SQL query returns exactly the same result as that query."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest
from ludomart.plans.directory import discover_jobs
from ludomart.plans.sql import load_equivalent_sql, has_equivalent_sql
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_equivalent_sql(name)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons in a thread pool, since a job on small tables leaves most cores idle."""

    def run_comparison(name: str, data_dir: str) -> None:
        # These jobs extract nested values from a response and may reserialize the JSON differently.
        rewrites_json = "ingest" in name or name.startswith(("extract", "typed"))
        with catalog_lock if name == "publish_warehouse_by_name" else nullcontext():
            assert_matches_sql(
                JOBS[name](spark, data_dir),
                load_equivalent_sql(name),
                data_dir,
                rewrites_json,
            )

    catalog_lock = Lock()
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (c["name"], c["data"]): pool.submit(
            run_comparison, c["name"], request.getfixturevalue(c["data"])
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_equivalent_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_input(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
