"""Check that every job with a DuckDB reference query matches it row for row."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from casemill.plans.registry import get_all_jobs
from tests.support import assert_matches_sql

JOBS = get_all_jobs()


def _get_reference_sql(name):
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def _assert_job_matches_sql(spark, data_dir, name):
    assert_matches_sql(JOBS[name](spark, data_dir), data_dir, _get_reference_sql(name))


@pytest.fixture(scope="module")
def comparisons(spark, odd_dir, request):
    """Return a future per selected comparison. They run concurrently because query planning dominates the runtime."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(_assert_job_matches_sql, spark, odd_dir, name)
            for name in names
        }


@pytest.mark.parametrize("name", [name for name in JOBS if _get_reference_sql(name)])
def test_job_matches_sql_on_edge_case_tables(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "enrich_requests",
        "check_visit_rows",
        "duplicate_requests",
        "union_delivery_tables",
    ],
)
def test_job_matches_sql_with_broadcast_joins_disabled(
    spark, odd_dir, no_broadcast, name
):
    _assert_job_matches_sql(spark, odd_dir, name)
