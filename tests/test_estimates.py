"""Check that sketch-based reports match the exact results within their error bounds."""

import pytest

from hiremart.jobs import reports
from hiremart.jobs.sql import build_statement
from tests.support import as_tuples, run_sql


@pytest.fixture(params=["sample_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def normalize_label(label):
    return "UNKNOWN" if label is None else label.upper().strip(" ")


def test_heavy_hitter_employers(spark, data_dir):
    names = [
        normalize_label(name)
        for (name,) in as_tuples(
            run_sql("SELECT employer_name FROM job_sightings", data_dir)
        )
    ]
    actual = as_tuples(reports.approx_heavy_employers(spark, data_dir))
    assert {name for name, *_ in actual} >= {
        name for name in set(names) if names.count(name) >= 0.005 * len(names)
    }
    for name, estimate, total in actual:
        assert total == len(names)
        assert names.count(name) >= 0.004 * total
        assert abs(estimate - names.count(name)) <= 0.001 * total


def test_rolling_postings(spark, data_dir):
    sql = f"""
        SELECT job_role, source_ingest_timestamp::DATE AS day, job_uid, employer_name
        FROM job_sightings JOIN ({build_statement("title_roles")}) ON title IS NOT DISTINCT FROM job_title
        WHERE day IS NOT NULL
    """
    sightings = as_tuples(run_sql(sql, data_dir))
    actual = as_tuples(reports.approx_rolling_postings(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted({row[:2] for row in sightings})
    for role, day, count, estimate in actual:
        exact = len(
            {
                row[2:]
                for row in sightings
                if row[0] == role and 0 <= (day - row[1]).days < 28
            }
        )
        assert count == sum(row[:2] == (role, day) for row in sightings)
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_salary_quantiles(spark, data_dir):
    salaries_by_group = {}
    for _, role, state, salary in as_tuples(
        run_sql(build_statement("yearly_pay"), data_dir)
    ):
        salaries_by_group.setdefault((role, normalize_label(state)), []).append(salary)
    actual = as_tuples(reports.approx_salary_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*group, len(salaries)) for group, salaries in salaries_by_group.items()
    )
    for role, state, count, *estimates in actual:
        salaries = salaries_by_group[role, state]
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            assert estimate in salaries
            assert (
                sum(salary < estimate for salary in salaries)
                <= (quantile + 0.01) * count
            )
            assert (
                sum(salary <= estimate for salary in salaries)
                >= (quantile - 0.01) * count
            )
