"""The SQL surface: the tables and reports as named views, age and service
as SQL functions, three reports as SQL table functions, and parameterized
queries over all of them.

Everything registered is a lazy plan, so SQL over the views composes with
Catalyst like DataFrame code does.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.core import DEFAULT_AS_OF
from staffline.plans import pay, stored, views, workforce
from staffline.sources.tables import HRTables

# Reports registered by ``register_views`` under their own names.
VIEW_REPORTS = [
    "current_employees", "department_headcount", "salary_history", "career_path", "active_assignments",
    "demographics", "employee_search_terms", "department_performance", "department_statistics",
    "analytics_summary", "salary_distribution", "gender_diversity", "title_distribution",
]


def register_views(spark: SparkSession, hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF) -> list[str]:
    """Register the five tables and the reports for ``as_of`` as temporary
    views; returns the registered names."""
    names = []
    for name in ("employees", "departments", "salaries", "dept_emp", "titles"):
        getattr(hr, name).createOrReplaceTempView(name)
        names.append(name)
    builders = {
        "current_employees": lambda: views.current_employees(hr, as_of),
        "department_headcount": lambda: views.department_headcount(hr),
        "salary_history": lambda: views.salary_history(hr),
        "career_path": lambda: views.career_path(hr),
        "active_assignments": lambda: views.active_assignments(hr, as_of),
        "demographics": lambda: views.demographics(hr, as_of),
        "employee_search_terms": lambda: views.employee_search_terms(hr),
        "department_performance": lambda: pay.department_performance(hr, as_of),
        "department_statistics": lambda: pay.department_statistics(hr),
        "analytics_summary": lambda: pay.analytics_summary(hr, as_of),
        "salary_distribution": lambda: pay.salary_distribution(hr),
        "gender_diversity": lambda: workforce.gender_diversity(hr),
        "title_distribution": lambda: workforce.title_distribution(hr),
    }
    for name in VIEW_REPORTS:
        builders[name]().createOrReplaceTempView(name)
        names.append(name)
    return names


def view_sizes(spark: SparkSession, names: list[str]) -> DataFrame:
    """Row count of each registered view, in one union query."""
    parts = [spark.table(n).select(F.lit(n).alias("view_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_sql(spark: SparkSession, text: str, params: Mapping[str, Any] | None = None) -> DataFrame:
    """Run caller-supplied SQL with named parameters (``:name``) bound as
    literals, never spliced into the text."""
    return spark.sql(text, args=dict(params or {}))


# Staff hired since a date, per department, over the registered views.
STAFF_SINCE_QUERY = """
SELECT c.dept_no, c.dept_name, count(*) AS hires, count(DISTINCT c.emp_no) AS people
FROM current_employees c
WHERE c.hire_date >= :since
GROUP BY c.dept_no, c.dept_name
"""

STAFF_SINCE_SQL = f"""
WITH c AS ({views.CURRENT_EMPLOYEES_SQL})
SELECT c.dept_no, c.dept_name, count(*) AS hires, count(DISTINCT c.emp_no) AS people
FROM c WHERE c.hire_date >= DATE '2020-01-01' GROUP BY c.dept_no, c.dept_name
"""


AGE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION age(birth DATE, as_of DATE) RETURNS INT
RETURN CAST(year(as_of) - year(birth)
  - CASE WHEN month(as_of) * 100 + day(as_of) < month(birth) * 100 + day(birth) THEN 1 ELSE 0 END AS INT)
"""

SERVICE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION years_of_service(hire DATE, as_of DATE) RETURNS DECIMAL(10,2)
RETURN CAST(CAST(sign(datediff(as_of, hire)) * ((2 * abs(CAST(datediff(as_of, hire) AS BIGINT)) * 400 + 1461) div 2922)
  AS DECIMAL(10,0)) / 100 AS DECIMAL(10,2))
"""


def register_scalar_functions(spark: SparkSession) -> None:
    """``age(birth, as_of)`` and ``years_of_service(hire, as_of)`` as SQL
    functions of the session; they inline into the plan like built-ins."""
    spark.sql(AGE_FUNCTION)
    spark.sql(SERVICE_FUNCTION)


def scalar_functions_demo(spark: SparkSession, hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Apply both SQL functions to every employee for ``as_of``."""
    register_scalar_functions(spark)
    hr.employees.createOrReplaceTempView("employees")
    return spark.sql(
        "SELECT emp_no, age(birth_date, :as_of) AS age, years_of_service(hire_date, :as_of) AS years_of_service "
        "FROM employees",
        args={"as_of": as_of},
    )


SQL_SCALAR_FUNCTIONS_SQL = """
SELECT emp_no,
  CAST(year(DATE '2026-06-30') - year(birth_date) - CASE WHEN 630 < month(birth_date) * 100 + day(birth_date) THEN 1 ELSE 0 END AS INTEGER) AS age,
  CAST(CAST(sign(DATE '2026-06-30' - hire_date) * ((2 * abs(DATE '2026-06-30' - hire_date) * 400 + 1461) // 2922) AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) AS years_of_service
FROM employees
"""


TENURE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION tenure_distribution(as_of DATE)
RETURNS TABLE (tenure_range STRING, employee_count BIGINT)
RETURN SELECT CASE WHEN y < 1 THEN '0-1 years' WHEN y < 3 THEN '1-3 years' WHEN y < 5 THEN '3-5 years'
    WHEN y < 10 THEN '5-10 years' WHEN y < 15 THEN '10-15 years' WHEN y < 20 THEN '15-20 years'
    ELSE '20+ years' END AS tenure_range, count(*) AS employee_count
  FROM (SELECT years_of_service(hire_date, as_of) AS y FROM employees WHERE NOT is_deleted AND status = 'Active')
  GROUP BY 1
"""


def register_table_functions(spark: SparkSession, hr: HRTables) -> None:
    """``department_counts()``, ``payroll_statistics()`` and
    ``tenure_distribution(as_of)`` usable in FROM. The first two read report
    views built by the DataFrame code; the third is a SQL body over the
    employees view and the service function."""
    register_scalar_functions(spark)
    hr.employees.createOrReplaceTempView("employees")
    pay.department_counts(hr).createOrReplaceTempView("department_counts_report")
    pay.payroll_statistics(hr).createOrReplaceTempView("payroll_statistics_report")
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION department_counts() "
        "RETURNS TABLE (dept_no STRING, dept_name STRING, employee_count BIGINT, avg_salary DECIMAL(12,2)) "
        "RETURN SELECT * FROM department_counts_report"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION payroll_statistics() "
        "RETURNS TABLE (min_salary DECIMAL(12,2), max_salary DECIMAL(12,2), avg_salary DECIMAL(16,2), "
        "median_salary DECIMAL(16,2), total_payroll DECIMAL(22,2)) RETURN SELECT * FROM payroll_statistics_report"
    )
    spark.sql(TENURE_FUNCTION)


def stored_report_names() -> tuple[str, ...]:
    return stored.STORED_REPORTS
