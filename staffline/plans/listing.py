"""Paged listings: employees, departments, pay spells, a department's roster
and one employee's pay history."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.core import OPEN_DATE, is_live
from staffline.operators.relational import paginate, search_any
from staffline.sources.tables import HRTables

OPEN_SQL = "DATE '9999-12-31'"


def _paging_sql(inner: str, order: str, page: int, page_size: int) -> str:
    start = (page - 1) * page_size
    return f"""
WITH m AS ({inner}), t AS (SELECT count(*) AS total FROM m)
SELECT m.*, CAST(t.total AS BIGINT) AS total, CAST(ceil(t.total / {page_size}) AS BIGINT) AS total_pages,
  {page} < CAST(ceil(t.total / {page_size}) AS BIGINT) AS has_next, {str(page > 1).lower()} AS has_prev
FROM (SELECT * FROM m ORDER BY {order} LIMIT {page_size} OFFSET {start}) m CROSS JOIN t
"""


def list_employees(
    hr: HRTables, search: str | None = None, status: str | None = None, page: int = 1, page_size: int = 20
) -> DataFrame:
    """One page of live employees by ``emp_no``, optionally filtered by exact
    status and a case-insensitive search over names and email."""
    df = hr.employees.where(is_live())
    if status is not None:
        df = df.where(F.col("status") == F.lit(status))
    if search is not None:
        df = df.where(search_any(["first_name", "last_name", "email"], search))
    df = df.select("emp_no", "first_name", "last_name", "email", "status", "hire_date")
    return paginate(df, [F.col("emp_no").asc()], page, page_size)


LIST_EMPLOYEES_SQL = _paging_sql(
    "SELECT emp_no, first_name, last_name, email, status, hire_date FROM employees WHERE NOT is_deleted",
    "emp_no", 1, 20,
)


def list_departments(
    hr: HRTables, search: str | None = None, is_active: bool | None = None, page: int = 1, page_size: int = 20
) -> DataFrame:
    """One page of live departments by ``dept_no``, optionally filtered by
    the active flag and a search over name and description."""
    df = hr.departments.where(is_live())
    if is_active is not None:
        df = df.where(F.col("is_active") == F.lit(is_active))
    if search is not None:
        df = df.where(search_any(["dept_name", "description"], search))
    df = df.select("dept_no", "dept_name", "description", "budget", "location", "is_active")
    return paginate(df, [F.col("dept_no").asc()], page, page_size)


LIST_DEPARTMENTS_SQL = _paging_sql(
    "SELECT dept_no, dept_name, description, budget, location, is_active FROM departments WHERE NOT is_deleted",
    "dept_no", 1, 20,
)


def list_salaries(
    hr: HRTables,
    emp_no: int | None = None,
    min_salary: Decimal | float | None = None,
    max_salary: Decimal | float | None = None,
    current_only: bool = True,
    page: int = 1,
    page_size: int = 20,
) -> DataFrame:
    """One page of live pay spells, newest first, with optional employee,
    inclusive pay bounds (0 is a real bound) and current-only filters."""
    df = hr.salaries.where(is_live())
    if emp_no is not None:
        df = df.where(F.col("emp_no") == F.lit(emp_no))
    if min_salary is not None:
        df = df.where(F.col("salary") >= F.lit(Decimal(str(min_salary))))
    if max_salary is not None:
        df = df.where(F.col("salary") <= F.lit(Decimal(str(max_salary))))
    if current_only:
        df = df.where(F.col("to_date") == F.lit(OPEN_DATE))
    df = df.select("id", "emp_no", "salary", "currency", "from_date", "to_date", "bonus", "commission")
    return paginate(df, [F.col("from_date").desc(), F.col("id").asc()], page, page_size)


LIST_SALARIES_SQL = _paging_sql(
    "SELECT id, emp_no, salary, currency, from_date, to_date, bonus, commission FROM salaries "
    f"WHERE NOT is_deleted AND to_date = {OPEN_SQL}",
    "from_date DESC, id", 1, 20,
)

ROSTER_DEPT = "d001"


def department_roster(
    hr: HRTables, dept_no: str, current_only: bool = True, page: int = 1, page_size: int = 20
) -> DataFrame:
    """One page of a live department's live employees, one row per live
    assignment (current ones only by default)."""
    dept = hr.departments.where(is_live() & (F.col("dept_no") == F.lit(dept_no))).select("dept_no")
    spells = hr.dept_emp.where(is_live() & (F.col("dept_no") == F.lit(dept_no)))
    if current_only:
        spells = spells.where(F.col("to_date") == F.lit(OPEN_DATE))
    emp = hr.employees.where(is_live()).select("emp_no", "first_name", "last_name", "email", "status")
    rows = spells.join(F.broadcast(dept), "dept_no", "left_semi").join(emp, "emp_no").select(
        F.col("id").alias("assignment_id"), "emp_no", "first_name", "last_name", "email", "status",
        "from_date", "to_date", "is_primary", "title",
    )
    return paginate(rows, [F.col("emp_no").asc(), F.col("from_date").asc(), F.col("assignment_id").asc()], page, page_size)


DEPARTMENT_ROSTER_SQL = _paging_sql(
    "SELECT a.id AS assignment_id, a.emp_no, e.first_name, e.last_name, e.email, e.status, a.from_date, a.to_date, "
    "a.is_primary, a.title FROM dept_emp a JOIN employees e ON e.emp_no = a.emp_no AND NOT e.is_deleted "
    f"WHERE NOT a.is_deleted AND a.dept_no = '{ROSTER_DEPT}' AND a.to_date = {OPEN_SQL} "
    f"AND EXISTS (SELECT 1 FROM departments d WHERE d.dept_no = '{ROSTER_DEPT}' AND NOT d.is_deleted)",
    "emp_no, from_date, assignment_id", 1, 20,
)


def employee_salaries(
    hr: HRTables, emp_no: int, current_only: bool = False, page: int = 1, page_size: int = 20
) -> DataFrame:
    """A live employee's live pay spells, newest first and paged; or, with
    ``current_only``, only the open spell with the latest start."""
    emp = hr.employees.where(is_live() & (F.col("emp_no") == F.lit(emp_no))).select("emp_no")
    spells = hr.salaries.where(is_live() & (F.col("emp_no") == F.lit(emp_no))).join(emp, "emp_no", "left_semi")
    cols = ["id", "emp_no", "salary", "currency", "from_date", "to_date", "salary_type", "bonus", "commission"]
    if current_only:
        spells = spells.where(F.col("to_date") == F.lit(OPEN_DATE))
        return paginate(spells.select(*cols), [F.col("from_date").desc(), F.col("id").asc()], 1, 1).select(
            *cols, "total", "total_pages", "has_next", "has_prev"
        ).withColumn("total", F.least(F.col("total"), F.lit(1)).cast("long")).withColumn(
            "total_pages", F.least(F.col("total_pages"), F.lit(1)).cast("long")
        ).withColumn("has_next", F.lit(False))
    return paginate(spells.select(*cols), [F.col("from_date").desc(), F.col("id").asc()], page, page_size)


def busiest_employee(hr: HRTables) -> DataFrame:
    """One-row key table: the live employee with the most live pay spells
    (smallest ``emp_no`` on ties), used as the default subject of the
    per-employee pay listing."""
    live_emp = hr.employees.where(is_live()).select("emp_no")
    counts = hr.salaries.where(is_live()).join(live_emp, "emp_no", "left_semi").groupBy("emp_no").count()
    return counts.orderBy(F.col("count").desc(), F.col("emp_no").asc()).limit(1).select("emp_no")


EMPLOYEE_SALARIES_SQL = _paging_sql(
    "SELECT id, emp_no, salary, currency, from_date, to_date, salary_type, bonus, commission FROM salaries "
    "WHERE NOT is_deleted AND emp_no = (SELECT s.emp_no FROM salaries s JOIN employees e ON e.emp_no = s.emp_no "
    "AND NOT e.is_deleted WHERE NOT s.is_deleted GROUP BY s.emp_no ORDER BY count(*) DESC, s.emp_no LIMIT 1)",
    "from_date DESC, id", 1, 20,
)
