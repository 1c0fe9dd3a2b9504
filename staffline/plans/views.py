"""Named views over the records tables: current staff, headcount, pay
history, career paths, assignments, pay tiles, demographics and search terms.

Joins between histories all share the key ``emp_no``, so Spark hash-partitions
each input once and the later joins reuse that partitioning. Departments are
a fixed, small table and are broadcast. Global and per-department ranks use
the distributed ranking in :mod:`staffline.operators.ranking`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.core import (
    DEFAULT_AS_OF,
    age_years,
    date_lit,
    full_name,
    is_active,
    is_current,
    is_live,
    mean_half_up,
    mean_of,
    ratio_half_up,
    years_of_service,
)
from staffline.functions.sqltext import age_sql, mean_sql, pct_change_sql, service_years_sql
from staffline.operators.ranking import ntile_from_position, positions
from staffline.sources.tables import HRTables

AS_OF_SQL = DEFAULT_AS_OF.isoformat()
OPEN_SQL = "DATE '9999-12-31'"


def _cur(df: DataFrame, *cols: str) -> DataFrame:
    return df.where(is_current()).select(*cols)


def _depts(hr: HRTables, live_only: bool = False) -> DataFrame:
    d = hr.departments.where(is_live()) if live_only else hr.departments
    return F.broadcast(d)


# ------------------------------------------------------------ current staff

def current_employees(hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active employees with each combination of current assignment, pay and
    title; the department shows only if it is live."""
    a = date_lit(as_of)
    emp = hr.employees.where(is_active())
    assign = _cur(hr.dept_emp, "emp_no", F.col("dept_no").alias("_dept"))
    pay = _cur(hr.salaries, "emp_no", F.col("salary").alias("current_salary"), "currency")
    title = _cur(hr.titles, "emp_no", F.col("title").alias("current_title"))
    depts = _depts(hr, live_only=True).select(F.col("dept_no"), "dept_name")
    rows = (
        emp.join(assign, "emp_no", "left")
        .join(pay, "emp_no", "left")
        .join(title, "emp_no", "left")
        .join(depts, F.col("_dept") == F.col("dept_no"), "left")
    )
    return rows.select(
        "emp_no", "first_name", "last_name", full_name().alias("full_name"), "gender", "birth_date",
        age_years(F.col("birth_date"), a).alias("age"), "hire_date",
        years_of_service(F.col("hire_date"), a).alias("years_of_service"), "email", "status",
        "dept_no", "dept_name", "current_salary", "currency", "current_title",
    )


CURRENT_EMPLOYEES_SQL = f"""
WITH e AS (SELECT * FROM employees WHERE NOT is_deleted AND status = 'Active'),
a AS (SELECT emp_no, dept_no FROM dept_emp WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
s AS (SELECT emp_no, salary, currency FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
t AS (SELECT emp_no, title FROM titles WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
d AS (SELECT dept_no, dept_name FROM departments WHERE NOT is_deleted)
SELECT e.emp_no, e.first_name, e.last_name, e.first_name || ' ' || e.last_name AS full_name, e.gender, e.birth_date,
  {age_sql('e.birth_date', AS_OF_SQL)} AS age, e.hire_date, {service_years_sql('e.hire_date', AS_OF_SQL)} AS years_of_service,
  e.email, e.status, d.dept_no, d.dept_name, s.salary AS current_salary, s.currency, t.title AS current_title
FROM e LEFT JOIN a ON a.emp_no = e.emp_no LEFT JOIN s ON s.emp_no = e.emp_no LEFT JOIN t ON t.emp_no = e.emp_no
LEFT JOIN d ON d.dept_no = a.dept_no
"""


def department_headcount(hr: HRTables) -> DataFrame:
    """Per live department: distinct current assignees, active men and women
    among them, and statistics of their current pay (repeats kept)."""
    assign = _cur(hr.dept_emp, "emp_no", "dept_no")
    emp = hr.employees.where(is_active()).select("emp_no", F.col("gender").alias("_g"))
    pay = _cur(hr.salaries, "emp_no", "salary").groupBy("emp_no").agg(
        F.sum("salary").alias("ps"), F.count("salary").alias("pn"),
        F.min("salary").alias("pmin"), F.max("salary").alias("pmax"),
    )
    # One row per (department, assignee): how many open spells they hold there.
    per_person = (
        assign.groupBy("dept_no", "emp_no").agg(F.count(F.lit(1)).alias("k"))
        .join(emp, "emp_no", "left")
        .join(pay, "emp_no", "left")
    )
    agg = per_person.groupBy("dept_no").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.count(F.when(F.col("_g") == "M", 1)).alias("male_count"),
        F.count(F.when(F.col("_g") == "F", 1)).alias("female_count"),
        F.sum(F.col("ps") * F.col("k")).alias("t"),
        F.sum(F.col("pn") * F.col("k")).alias("n"),
        F.min("pmin").alias("min_salary"),
        F.max("pmax").alias("max_salary"),
    )
    return _depts(hr, live_only=True).join(agg, "dept_no", "left").select(
        "dept_no", "dept_name", "description", "location",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("employee_count", "male_count", "female_count")],
        mean_of(F.col("t"), F.col("n")).alias("avg_salary"),
        "min_salary", "max_salary",
        F.col("t").cast("decimal(22,2)").alias("total_payroll"),
    )


DEPARTMENT_HEADCOUNT_SQL = f"""
WITH a AS (SELECT emp_no, dept_no FROM dept_emp WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
e AS (SELECT emp_no, gender FROM employees WHERE NOT is_deleted AND status = 'Active'),
s AS (SELECT emp_no, salary FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
c AS (SELECT a.dept_no, count(DISTINCT a.emp_no) AS employee_count,
  count(DISTINCT CASE WHEN e.gender = 'M' THEN a.emp_no END) AS male_count,
  count(DISTINCT CASE WHEN e.gender = 'F' THEN a.emp_no END) AS female_count
  FROM a LEFT JOIN e USING (emp_no) GROUP BY a.dept_no),
p AS (SELECT a.dept_no, {mean_sql('s.salary')} AS avg_salary, min(s.salary) AS min_salary, max(s.salary) AS max_salary,
  CAST(sum(s.salary) AS DECIMAL(22,2)) AS total_payroll FROM a JOIN s USING (emp_no) GROUP BY a.dept_no)
SELECT d.dept_no, d.dept_name, d.description, d.location, CAST(coalesce(c.employee_count, 0) AS BIGINT) AS employee_count,
  CAST(coalesce(c.male_count, 0) AS BIGINT) AS male_count, CAST(coalesce(c.female_count, 0) AS BIGINT) AS female_count,
  p.avg_salary, p.min_salary, p.max_salary, p.total_payroll
FROM departments d LEFT JOIN c USING (dept_no) LEFT JOIN p USING (dept_no) WHERE NOT d.is_deleted
"""


# -------------------------------------------------------------- pay history

def total_compensation(salary: str = "salary", bonus: str = "bonus", commission: str = "commission") -> F.Column:
    """Salary plus bonus plus commission, NULL extras counting as 0."""
    zero = F.lit(0).cast("decimal(12,2)")
    return (F.col(salary) + F.coalesce(F.col(bonus), zero) + F.coalesce(F.col(commission), zero)).cast(
        "decimal(14,2)"
    )


def salary_history(hr: HRTables) -> DataFrame:
    """Every live pay spell with names, total compensation, previous pay,
    percentage change and recency rank within the employee."""
    by_emp = Window.partitionBy("emp_no")
    spells = hr.salaries.where(is_live()).join(
        hr.employees.select("emp_no", "first_name", "last_name"), "emp_no"
    )
    prev = F.lag("salary").over(by_emp.orderBy(F.col("from_date").asc()))
    rank = F.row_number().over(by_emp.orderBy(F.col("from_date").desc()))
    out = spells.select(
        "id", "emp_no", "first_name", "last_name", "salary", "currency", "from_date", "to_date",
        "bonus", "commission", total_compensation().alias("total_compensation"),
        prev.alias("previous_salary"), rank.alias("salary_rank"),
    )
    return out.select(
        *out.columns[:12],
        ratio_half_up((F.col("salary") - F.col("previous_salary")) * 100, F.col("previous_salary"), precision=10)
        .alias("salary_increase_percentage"),
        F.col("salary_rank").cast("int"),
    )


SALARY_HISTORY_SQL = f"""
WITH s AS (SELECT s.*, e.first_name, e.last_name FROM salaries s JOIN employees e USING (emp_no) WHERE NOT s.is_deleted),
w AS (SELECT *, lag(salary) OVER (PARTITION BY emp_no ORDER BY from_date) AS previous_salary,
  row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC) AS salary_rank FROM s)
SELECT id, emp_no, first_name, last_name, salary, currency, from_date, to_date, bonus, commission,
  CAST(salary + coalesce(bonus, 0) + coalesce(commission, 0) AS DECIMAL(14,2)) AS total_compensation, previous_salary,
  {pct_change_sql('salary', 'previous_salary', precision=10)} AS salary_increase_percentage,
  CAST(salary_rank AS INTEGER) AS salary_rank
FROM w
"""


def career_path(hr: HRTables) -> DataFrame:
    """Each live employee's live title spells with the department and pay in
    force on each title's first day; employees without titles keep one row."""
    emp = hr.employees.where(is_live()).select("emp_no", full_name().alias("full_name"))
    t = hr.titles.where(is_live()).select(
        "emp_no", "title", F.col("from_date").alias("title_start_date"), F.col("to_date").alias("title_end_date")
    )
    d = hr.dept_emp.where(is_live()).select(
        F.col("emp_no").alias("d_emp"), "dept_no",
        F.col("from_date").alias("dept_start_date"), F.col("to_date").alias("dept_end_date"),
    )
    s = hr.salaries.where(is_live()).select(
        F.col("emp_no").alias("s_emp"), "salary", F.col("from_date").alias("s_from"), F.col("to_date").alias("s_to")
    )
    depts = _depts(hr).select(F.col("dept_no").alias("dd_no"), "dept_name")
    start = F.col("title_start_date")
    rows = (
        emp.join(t, "emp_no", "left")
        .join(d, (F.col("d_emp") == F.col("emp_no")) & (F.col("dept_start_date") <= start)
              & (start <= F.col("dept_end_date")), "left")
        .join(s, (F.col("s_emp") == F.col("emp_no")) & (F.col("s_from") <= start) & (start <= F.col("s_to")), "left")
        .join(depts, F.col("dd_no") == F.col("dept_no"), "left")
    )
    return rows.select(
        "emp_no", "full_name", "title", "title_start_date", "title_end_date", "dept_name",
        "dept_start_date", "dept_end_date", "salary",
        F.coalesce(F.col("title_end_date") == F.lit(_dt.date(9999, 12, 31)), F.lit(False)).alias("is_current"),
    )


CAREER_PATH_SQL = """
WITH e AS (SELECT emp_no, first_name || ' ' || last_name AS full_name FROM employees WHERE NOT is_deleted),
t AS (SELECT * FROM titles WHERE NOT is_deleted),
d AS (SELECT * FROM dept_emp WHERE NOT is_deleted),
s AS (SELECT * FROM salaries WHERE NOT is_deleted)
SELECT e.emp_no, e.full_name, t.title, t.from_date AS title_start_date, t.to_date AS title_end_date, dp.dept_name,
  d.from_date AS dept_start_date, d.to_date AS dept_end_date, s.salary,
  coalesce(t.to_date = DATE '9999-12-31', false) AS is_current
FROM e LEFT JOIN t ON t.emp_no = e.emp_no
LEFT JOIN d ON d.emp_no = e.emp_no AND d.from_date <= t.from_date AND t.from_date <= d.to_date
LEFT JOIN s ON s.emp_no = e.emp_no AND s.from_date <= t.from_date AND t.from_date <= s.to_date
LEFT JOIN departments dp ON dp.dept_no = d.dept_no
"""


def active_assignments(hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Current assignments of active employees in live departments, with each
    current pay spell (or NULL) and tenure."""
    emp = hr.employees.where(is_active()).select(
        "emp_no", full_name().alias("employee_name"), "hire_date"
    )
    assign = _cur(hr.dept_emp, "emp_no", "dept_no", "from_date", "is_primary", "title")
    pay = _cur(hr.salaries, "emp_no", F.col("salary").alias("current_salary"))
    depts = _depts(hr, live_only=True).select("dept_no", "dept_name")
    rows = assign.join(emp, "emp_no").join(depts, "dept_no").join(pay, "emp_no", "left")
    return rows.select(
        "emp_no", "employee_name", "dept_no", "dept_name", "from_date", "is_primary", "title",
        "current_salary", "hire_date", years_of_service(F.col("hire_date"), date_lit(as_of)).alias("tenure_years"),
    )


ACTIVE_ASSIGNMENTS_SQL = f"""
SELECT a.emp_no, e.first_name || ' ' || e.last_name AS employee_name, a.dept_no, d.dept_name, a.from_date, a.is_primary,
  a.title, s.salary AS current_salary, e.hire_date, {service_years_sql('e.hire_date', AS_OF_SQL)} AS tenure_years
FROM dept_emp a
JOIN employees e ON e.emp_no = a.emp_no AND NOT e.is_deleted AND e.status = 'Active'
JOIN departments d ON d.dept_no = a.dept_no AND NOT d.is_deleted
LEFT JOIN salaries s ON s.emp_no = a.emp_no AND NOT s.is_deleted AND s.to_date = {OPEN_SQL}
WHERE NOT a.is_deleted AND a.to_date = {OPEN_SQL}
"""


# ---------------------------------------------------------------- pay tiles

def salary_tier(pct: F.Column) -> F.Column:
    return (
        F.when(pct >= 90, "Top 10%").when(pct >= 75, "Top 25%").when(pct >= 50, "Top 50%").otherwise("Bottom 50%")
    )


def salary_percentiles(hr: HRTables) -> DataFrame:
    """Current pay of active employees in 100 tiles, overall and within each
    department (the unassigned form one group), with a tier label."""
    emp = hr.employees.where(is_active()).select("emp_no", full_name().alias("employee_name"))
    pay = _cur(hr.salaries, "emp_no", "salary")
    assign = _cur(hr.dept_emp, "emp_no", "dept_no")
    depts = _depts(hr).select(F.col("dept_no").alias("_d"), "dept_name")
    rows = (
        pay.join(emp, "emp_no").join(assign, "emp_no", "left")
        .join(depts, F.col("_d") == F.col("dept_no"), "left").drop("_d")
    )
    order = [F.col("salary").asc(), F.col("emp_no").asc(), F.col("dept_no").asc_nulls_first()]
    overall = positions(rows, order)
    overall = overall.withColumn(
        "overall_percentile", ntile_from_position(F.col("_pos"), F.col("_group_n"), 100)
    ).drop("_pos", "_group_n")
    within = positions(overall, [F.col("salary").asc(), F.col("emp_no").asc()], partition_by=["dept_no"])
    return within.select(
        "emp_no", "employee_name", "salary", "dept_no", "dept_name", "overall_percentile",
        ntile_from_position(F.col("_pos"), F.col("_group_n"), 100).alias("dept_percentile"),
        salary_tier(F.col("overall_percentile")).alias("salary_tier"),
    )


SALARY_PERCENTILES_SQL = f"""
WITH r AS (
  SELECT s.emp_no, e.first_name || ' ' || e.last_name AS employee_name, s.salary, a.dept_no, d.dept_name
  FROM salaries s JOIN employees e ON e.emp_no = s.emp_no AND NOT e.is_deleted AND e.status = 'Active'
  LEFT JOIN dept_emp a ON a.emp_no = s.emp_no AND NOT a.is_deleted AND a.to_date = {OPEN_SQL}
  LEFT JOIN departments d ON d.dept_no = a.dept_no
  WHERE NOT s.is_deleted AND s.to_date = {OPEN_SQL}),
t AS (SELECT *, CAST(ntile(100) OVER (ORDER BY salary, emp_no, dept_no NULLS FIRST) AS BIGINT) AS overall_percentile,
  CAST(ntile(100) OVER (PARTITION BY dept_no ORDER BY salary, emp_no) AS BIGINT) AS dept_percentile FROM r)
SELECT emp_no, employee_name, salary, dept_no, dept_name, overall_percentile, dept_percentile,
  CASE WHEN overall_percentile >= 90 THEN 'Top 10%' WHEN overall_percentile >= 75 THEN 'Top 25%'
    WHEN overall_percentile >= 50 THEN 'Top 50%' ELSE 'Bottom 50%' END AS salary_tier
FROM t
"""


def demographics(hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active employees by gender: rows, mean age and tenure, mean current pay
    and the hire-date range."""
    a = date_lit(as_of)
    emp = hr.employees.where(is_active()).select(
        "emp_no", "gender", "hire_date",
        age_years(F.col("birth_date"), a).alias("age"),
        years_of_service(F.col("hire_date"), a).alias("yos"),
    )
    rows = emp.join(_cur(hr.salaries, "emp_no", "salary"), "emp_no", "left")
    return rows.groupBy("gender").agg(
        F.count(F.lit(1)).alias("total_count"),
        mean_half_up(F.col("age"), value_scale=0, scale=1, precision=6).alias("avg_age"),
        mean_half_up(F.col("yos"), value_scale=2, scale=1, precision=6).alias("avg_tenure"),
        mean_half_up(F.col("salary")).alias("avg_salary"),
        F.min("hire_date").alias("earliest_hire_date"),
        F.max("hire_date").alias("latest_hire_date"),
    )


DEMOGRAPHICS_SQL = f"""
WITH e AS (SELECT emp_no, gender, hire_date, {age_sql('birth_date', AS_OF_SQL)} AS age,
  {service_years_sql('hire_date', AS_OF_SQL)} AS yos FROM employees WHERE NOT is_deleted AND status = 'Active'),
r AS (SELECT e.*, s.salary FROM e LEFT JOIN salaries s ON s.emp_no = e.emp_no AND NOT s.is_deleted AND s.to_date = {OPEN_SQL})
SELECT gender, count(*) AS total_count, {mean_sql('age', value_scale=0, scale=1, precision=6)} AS avg_age,
  {mean_sql('yos', value_scale=2, scale=1, precision=6)} AS avg_tenure, {mean_sql('salary')} AS avg_salary,
  min(hire_date) AS earliest_hire_date, max(hire_date) AS latest_hire_date
FROM r GROUP BY gender
"""

# Words left out of search terms.
STOP_WORDS = ["a", "an", "and", "at", "for", "in", "of", "on", "or", "the", "to"]
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def employee_search_terms(hr: HRTables) -> DataFrame:
    """Per live employee (and current assignment and title), the sorted set of
    lower-case terms from names, email, department and title."""
    emp = hr.employees.where(is_live()).select(
        "emp_no", "first_name", "last_name", full_name().alias("full_name"), "email"
    )
    assign = _cur(hr.dept_emp, "emp_no", F.col("dept_no").alias("_d"))
    title = _cur(hr.titles, "emp_no", "title")
    depts = _depts(hr).select(F.col("dept_no").alias("_dd"), "dept_name")
    rows = (
        emp.join(assign, "emp_no", "left").join(title, "emp_no", "left")
        .join(depts, F.col("_dd") == F.col("_d"), "left")
    )
    text = F.lower(F.concat_ws(" ", "first_name", "last_name", "email", "dept_name", "title"))
    words = F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    terms = F.array_sort(F.array_except(F.array_distinct(words), stop))
    return rows.select("emp_no", "full_name", "email", "dept_name", "title", terms.alias("terms"))


EMPLOYEE_SEARCH_TERMS_SQL = f"""
WITH r AS (
  SELECT e.emp_no, e.first_name || ' ' || e.last_name AS full_name, e.email, d.dept_name, t.title,
    lower(concat_ws(' ', e.first_name, e.last_name, e.email, d.dept_name, t.title)) AS txt
  FROM employees e
  LEFT JOIN dept_emp a ON a.emp_no = e.emp_no AND NOT a.is_deleted AND a.to_date = {OPEN_SQL}
  LEFT JOIN titles t ON t.emp_no = e.emp_no AND NOT t.is_deleted AND t.to_date = {OPEN_SQL}
  LEFT JOIN departments d ON d.dept_no = a.dept_no
  WHERE NOT e.is_deleted)
SELECT emp_no, full_name, email, dept_name, title,
  list_sort(list_distinct(list_filter(regexp_extract_all(txt, '[\\p{{L}}\\p{{Nd}}]+'),
    lambda x: x NOT IN ({", ".join("'" + w + "'" for w in STOP_WORDS)})))) AS terms
FROM r
"""
