"""Check that every job with a SQL equivalent matches it on realistic, edge-case and empty input."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from hiremart.jobs import discover_jobs
from hiremart.jobs.sql import build_statement, build_all_statements
from tests.support import as_tuples, assert_tables_equal, get_physical_plan, run_sql

SLOW_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"


@pytest.fixture(scope="module")
def runs(spark, request):
    """Run the selected cases concurrently, since a single job leaves most cores idle on input this small."""

    def run_job(name, data_dir):
        result_df = discover_jobs()[name](spark, data_dir)
        return get_physical_plan(result_df), result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (c["name"], c["data"]): pool.submit(
                run_job, c["name"], request.getfixturevalue(c["data"])
            )
            for c in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", build_all_statements())
@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_job_matches_reference_sql(runs, request, data, name):
    plan, actual = runs[name, data].result()
    assert not re.search(SLOW_OPERATORS, plan)
    assert_tables_equal(
        actual, run_sql(build_statement(name), request.getfixturevalue(data))
    )


@pytest.mark.parametrize(
    "name", ["postings_by_role", "remote_postings_by_role", "skill_demand_by_role"]
)
def test_summary_reports_match_sql_row_order(spark, sample_data, name):
    assert as_tuples(discover_jobs()[name](spark, sample_data)) == as_tuples(
        run_sql(build_statement(name), sample_data)
    )
