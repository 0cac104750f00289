"""Check that every job with a SQL equivalent matches its results on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tracklode.plans import jobs, sql

STATEMENTS = sql.load_statements()


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Submit all selected comparisons to a thread pool, since a single job on small tables leaves most cores idle."""

    def run_comparison(name, export_path):
        assert_matches_sql(
            jobs()[name](spark, str(export_path)), export_path, STATEMENTS[name]
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_comparison, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["typical", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
