import pytest

from staffline.jobs import pay as jobs
from staffline.plans import pay
from tests.oracle import assert_matches

CASES = [
    ("department_performance", pay.DEPARTMENT_PERFORMANCE_SQL, False),
    ("current_salary", pay.CURRENT_SALARY_SQL, False),
    ("current_department", pay.CURRENT_DEPARTMENT_SQL, False),
    ("department_avg_salary", pay.DEPARTMENT_AVG_SALARY_SQL, False),
    ("department_counts", pay.DEPARTMENT_COUNTS_SQL, True),
    ("payroll_statistics", pay.PAYROLL_STATISTICS_SQL, False),
    ("tenure_distribution", pay.TENURE_DISTRIBUTION_SQL, False),
    ("salary_statistics", pay.SALARY_STATISTICS_SQL, False),
    ("salary_distribution", pay.SALARY_DISTRIBUTION_SQL, True),
    ("analytics_summary", pay.ANALYTICS_SUMMARY_SQL, False),
    ("department_statistics", pay.DEPARTMENT_STATISTICS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql, ordered):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql, ordered):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql, ordered=ordered)
