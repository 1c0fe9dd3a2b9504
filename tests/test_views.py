import pytest

from staffline.jobs import views as jobs
from staffline.plans import stored, views, workforce
from tests.oracle import assert_matches

CASES = [
    ("current_employees", views.CURRENT_EMPLOYEES_SQL, False),
    ("department_headcount", views.DEPARTMENT_HEADCOUNT_SQL, False),
    ("salary_history", views.SALARY_HISTORY_SQL, False),
    ("career_path", views.CAREER_PATH_SQL, False),
    ("active_assignments", views.ACTIVE_ASSIGNMENTS_SQL, False),
    ("salary_percentiles", views.SALARY_PERCENTILES_SQL, False),
    ("demographics", views.DEMOGRAPHICS_SQL, False),
    ("employee_search_terms", views.EMPLOYEE_SEARCH_TERMS_SQL, False),
    ("employee_summary", stored.EMPLOYEE_SUMMARY_SQL, False),
    ("department_summary", stored.DEPARTMENT_SUMMARY_SQL, False),
    ("salary_trends", stored.SALARY_TRENDS_SQL, False),
    ("high_performers", stored.HIGH_PERFORMERS_SQL, False),
    ("gender_diversity", workforce.GENDER_DIVERSITY_SQL, False),
    ("title_distribution", workforce.TITLE_DISTRIBUTION_SQL, True),
    ("gender_diversity_by_department", workforce.GENDER_DIVERSITY_BY_DEPARTMENT_SQL, False),
    ("employee_trends", workforce.EMPLOYEE_TRENDS_SQL, True),
    ("headcount_by_month", workforce.HEADCOUNT_BY_MONTH_SQL, False),
    ("monthly_payroll", workforce.MONTHLY_PAYROLL_SQL, False),
    ("department_transfers", workforce.DEPARTMENT_TRANSFERS_SQL, False),
    ("pay_equity_by_title", workforce.PAY_EQUITY_BY_TITLE_SQL, False),
    ("manager_spans", workforce.MANAGER_SPANS_SQL, False),
    ("department_flows", workforce.DEPARTMENT_FLOWS_SQL, False),
    ("salary_band_history", workforce.SALARY_BAND_HISTORY_SQL, False),
]


@pytest.fixture()
def store(spark, scratch):
    spark.conf.set("spark.staffline.store", scratch)
    yield scratch
    spark.conf.unset("spark.staffline.store")


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, store, name, sql, ordered):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, store, name, sql, ordered):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql, ordered=ordered)


def test_department_flows_reconcile(spark, sf01):
    rows = jobs.department_flows(spark, sf01).collect()
    assert rows and all(r.closing == r.opening + r.joiners - r.leavers for r in rows)
    assert all(r.transfers_in <= r.joiners and r.transfers_out <= r.leavers for r in rows)
