"""Plan checks: reports stay in the JVM (no Python UDF or pandas operator),
and filters and column pruning reach the Parquet scan."""

import contextlib
import io

import pytest

from staffline.jobs import activity, changes, lookups, pay, surface, views

PYTHON_OPERATORS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    pay.department_performance, pay.current_salary, pay.payroll_statistics, pay.salary_distribution,
    pay.analytics_summary, views.current_employees, views.department_headcount, views.salary_history,
    views.career_path, views.salary_percentiles, views.employee_search_terms, views.gender_diversity,
    views.employee_trends, views.headcount_by_month, views.monthly_payroll, views.department_flows,
    views.pay_equity_by_title, lookups.list_employees, lookups.employee_records, activity.permission_review,
    activity.login_lockouts, activity.endpoint_error_rates, activity.audit_latest_images, changes.patch_rows,
    changes.validate_rows, changes.validate_salary_change, changes.validate_assignment_overlap,
    surface.spell_integrity,
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_report_plans_have_no_python(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert not any(op in text for op in PYTHON_OPERATORS)


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    text = plan_text(pay.current_salary(spark, sf001))
    assert "PushedFilters: [IsNotNull(is_deleted), IsNotNull(to_date), Not(EqualTo(is_deleted,true)), " \
           "EqualTo(to_date,9999-12-31)" in text
    assert "ReadSchema: struct<emp_no:bigint,salary:decimal(12,2),from_date:date,to_date:date,is_deleted:boolean>" in text
