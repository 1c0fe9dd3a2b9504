"""Lookups and filters: key lookups, nested employee records, pattern, list,
range and NULL filters, distinct values, group sizes, top-k and domains."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffline.functions.core import as_date, is_current, is_live
from staffline.operators.relational import literal_backslashes, lookup_by_key
from staffline.sources.tables import HRTables

OPEN_SQL = "DATE '9999-12-31'"


def as_integer_key(c: F.Column) -> F.Column:
    """A text key read as an integer after trimming blanks; NULL if it is not
    one."""
    t = F.trim(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def employee_lookup(hr: HRTables, requests: DataFrame) -> DataFrame:
    """The live employee for each employee key named in the change feed."""
    keys = requests.where(F.col("target_table") == "employees").select(
        as_integer_key(F.col("record_key")).alias("emp_no")
    )
    return lookup_by_key(hr.employees, keys, "emp_no").select(
        "emp_no", "first_name", "last_name", "email", "status", "hire_date", "termination_date"
    )


EMPLOYEE_LOOKUP_SQL = """
SELECT emp_no, first_name, last_name, email, status, hire_date, termination_date FROM employees
WHERE NOT is_deleted AND emp_no IN (
  SELECT TRY_CAST(trim(record_key) AS BIGINT) FROM change_requests
  WHERE target_table = 'employees' AND regexp_full_match(trim(record_key), '[+-]?[0-9]+'))
"""


def _sorted_children(df: DataFrame, fields: Sequence[str], name: str) -> DataFrame:
    """Per ``emp_no``: the rows of ``df`` as a list of structs sorted by
    ``from_date`` then ``id``. One employee's rows are few, so collecting them
    per key is bounded."""
    item = F.struct(F.col("from_date").alias("_k1"), F.col("id").alias("_k2"), F.struct(*fields).alias("v"))
    return df.groupBy("emp_no").agg(
        F.transform(F.sort_array(F.collect_list(item)), lambda x: x["v"]).alias(name)
    )


def employee_records(hr: HRTables) -> DataFrame:
    """Each employee as one nested record with sorted lists of pay, title and
    assignment rows, deleted ones included; empty lists, never NULL."""
    specs = [
        (hr.salaries, ["id", "salary", "currency", "from_date", "to_date", "is_deleted"], "salaries"),
        (hr.titles, ["id", "title", "from_date", "to_date", "is_deleted"], "titles"),
        (hr.dept_emp, ["id", "dept_no", "from_date", "to_date", "is_primary", "is_deleted"], "assignments"),
    ]
    out = hr.employees.select("emp_no", "first_name", "last_name", "is_deleted")
    for df, fields, name in specs:
        out = out.join(_sorted_children(df, fields, name), "emp_no", "left")
    for df, fields, name in specs:
        elem = T.StructType([df.schema[f] for f in fields])
        out = out.withColumn(name, F.coalesce(F.col(name), F.array().cast(T.ArrayType(elem))))
    return out


EMPLOYEE_RECORDS_SQL = """
WITH s AS (SELECT emp_no, list({'id': id, 'salary': salary, 'currency': currency, 'from_date': from_date,
  'to_date': to_date, 'is_deleted': is_deleted} ORDER BY from_date, id) AS l FROM salaries GROUP BY emp_no),
t AS (SELECT emp_no, list({'id': id, 'title': title, 'from_date': from_date, 'to_date': to_date,
  'is_deleted': is_deleted} ORDER BY from_date, id) AS l FROM titles GROUP BY emp_no),
a AS (SELECT emp_no, list({'id': id, 'dept_no': dept_no, 'from_date': from_date, 'to_date': to_date,
  'is_primary': is_primary, 'is_deleted': is_deleted} ORDER BY from_date, id) AS l FROM dept_emp GROUP BY emp_no)
SELECT e.emp_no, e.first_name, e.last_name, e.is_deleted, coalesce(s.l, []) AS salaries, coalesce(t.l, []) AS titles,
  coalesce(a.l, []) AS assignments
FROM employees e LEFT JOIN s USING (emp_no) LEFT JOIN t USING (emp_no) LEFT JOIN a USING (emp_no)
"""


def name_pattern_search(hr: HRTables, pattern: str = "Ha%", negate: bool = False) -> DataFrame:
    """Employees (deleted too) whose last name matches a case-sensitive LIKE
    pattern, or with ``negate`` does not; NULL names never appear."""
    cond = F.col("last_name").like(literal_backslashes(pattern))
    if negate:
        cond = ~cond
    return hr.employees.where(F.col("last_name").isNotNull() & cond).select("emp_no", "first_name", "last_name")


NAME_PATTERN_SEARCH_SQL = "SELECT emp_no, first_name, last_name FROM employees WHERE last_name LIKE 'Ha%'"


def department_list_filter(
    hr: HRTables,
    depts: Sequence[str] = ("d001", "d005", "d010"),
    exclude: bool = False,
    statuses: Sequence[str] = ("Active", "OnLeave"),
) -> DataFrame:
    """Current assignments in (or outside) a department list whose
    employee's status is in a status list."""
    in_list = F.col("dept_no").isin(list(depts))
    cond = (~in_list) if exclude else in_list
    spells = hr.dept_emp.where(is_current() & cond).select("id", "emp_no", "dept_no")
    emp = hr.employees.where(F.col("status").isin(list(statuses))).select("emp_no", "status")
    return spells.join(emp, "emp_no").select("id", "emp_no", "dept_no", "status")


DEPARTMENT_LIST_FILTER_SQL = f"""
SELECT a.id, a.emp_no, a.dept_no, e.status FROM dept_emp a JOIN employees e ON e.emp_no = a.emp_no
WHERE NOT a.is_deleted AND a.to_date = {OPEN_SQL} AND a.dept_no IN ('d001', 'd005', 'd010')
  AND e.status IN ('Active', 'OnLeave')
"""


def hires_in_window(
    hr: HRTables,
    from_date: _dt.date | str = "2020-01-01",
    to_date: _dt.date | str = "2020-12-31",
    min_pay: Decimal | float | None = None,
    outside: bool = False,
) -> DataFrame:
    """Live employees hired inside (or outside) an inclusive window, with
    their largest current pay; with ``min_pay`` only those paid above it."""
    between = F.col("hire_date").between(F.lit(as_date(from_date)), F.lit(as_date(to_date)))
    emp = hr.employees.where(is_live() & ((~between) if outside else between)).select("emp_no", "hire_date")
    pay = hr.salaries.where(is_current())
    if min_pay is not None:
        pay = pay.where(F.col("salary") > F.lit(Decimal(str(min_pay))))
    top = pay.groupBy("emp_no").agg(F.max("salary").alias("max_current_salary"))
    how = "inner" if min_pay is not None else "left"
    return emp.join(top, "emp_no", how)


HIRES_IN_WINDOW_SQL = f"""
SELECT e.emp_no, e.hire_date, m.max_current_salary FROM employees e
LEFT JOIN (SELECT emp_no, max(salary) AS max_current_salary FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL}
  GROUP BY emp_no) m USING (emp_no)
WHERE NOT e.is_deleted AND e.hire_date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'
"""


def employees_missing_contact(hr: HRTables) -> DataFrame:
    """Live employees with no email or no phone (blank strings are values)."""
    return hr.employees.where(is_live() & (F.col("email").isNull() | F.col("phone").isNull())).select(
        "emp_no", F.col("email").isNull().alias("missing_email"), F.col("phone").isNull().alias("missing_phone")
    )


EMPLOYEES_MISSING_CONTACT_SQL = """
SELECT emp_no, email IS NULL AS missing_email, phone IS NULL AS missing_phone FROM employees
WHERE NOT is_deleted AND (email IS NULL OR phone IS NULL)
"""


def distinct_titles(hr: HRTables) -> DataFrame:
    """Distinct title texts ever held, compared exactly."""
    return hr.titles.select("title").distinct()


DISTINCT_TITLES_SQL = "SELECT DISTINCT title FROM titles"


def title_group_sizes(hr: HRTables) -> DataFrame:
    """The distinct numbers of rows per title, ascending, with how many
    titles have each."""
    per_title = hr.titles.groupBy("title").agg(F.count(F.lit(1)).alias("rows_per_title"))
    return per_title.groupBy("rows_per_title").agg(F.count(F.lit(1)).alias("titles_with_count")).orderBy(
        "rows_per_title"
    )


TITLE_GROUP_SIZES_SQL = """
SELECT rows_per_title, count(*) AS titles_with_count FROM (SELECT title, count(*) AS rows_per_title FROM titles GROUP BY title)
GROUP BY rows_per_title ORDER BY rows_per_title
"""


def top_paid_current(hr: HRTables, k: int = 10) -> DataFrame:
    """The ``k`` highest current pay spells, highest first (ties by id)."""
    top = hr.salaries.where(is_current()).orderBy(F.col("salary").desc(), F.col("id").asc()).limit(k)
    # At most k rows remain, so numbering them in one partition is bounded.
    w = Window.orderBy(F.col("salary").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "id", "emp_no", "salary", "currency")


TOP_PAID_CURRENT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY salary DESC, id) AS INTEGER) AS position, id, emp_no, salary, currency
FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL} ORDER BY salary DESC, id LIMIT 10
"""


def email_domain_counts(hr: HRTables) -> DataFrame:
    """Live employees per lower-cased email domain (text between the first
    and second ``@``; empty without one)."""
    domain = F.lower(F.split_part(F.col("email"), F.lit("@"), F.lit(2)))
    return hr.employees.where(is_live() & F.col("email").isNotNull()).groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("employees")
    )


EMAIL_DOMAIN_COUNTS_SQL = """
SELECT lower(split_part(email, '@', 2)) AS domain, count(*) AS employees FROM employees
WHERE NOT is_deleted AND email IS NOT NULL GROUP BY 1
"""
