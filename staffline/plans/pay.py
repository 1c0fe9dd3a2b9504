"""Pay and department reports: the per-key lookups, department aggregates,
payroll statistics and the analytics endpoints' figures.

Every report is one lazy plan. Pay is pre-aggregated per employee before it
meets the assignments, so the join carries one row per employee instead of
one per pay spell, and department aggregates combine map-side, so a hot
department never lands whole in one task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.core import (
    DEFAULT_AS_OF,
    OPEN_DATE,
    date_lit,
    days_between,
    is_active,
    is_current,
    is_live,
    mean_half_up,
    mean_of,
    pct_half_up,
    ratio_half_up,
    years_of_service,
)
from staffline.functions.sqltext import mean_of_sql, mean_sql, median_sql, pct_sql, ratio_sql, service_years_sql
from staffline.operators.ranking import exact_median
from staffline.sources.tables import HRTables

AS_OF_SQL = DEFAULT_AS_OF.isoformat()
OPEN_SQL = "DATE '9999-12-31'"


def current_pay(hr: HRTables) -> DataFrame:
    """Current pay spells (live and open)."""
    return hr.salaries.where(is_current())


def current_assignments(hr: HRTables) -> DataFrame:
    """Current assignment spells (live and open)."""
    return hr.dept_emp.where(is_current())


def pay_per_employee(hr: HRTables) -> DataFrame:
    """Sum and count of current pay per employee: one row per paid employee."""
    return current_pay(hr).groupBy("emp_no").agg(
        F.sum("salary").alias("pay_sum"), F.count("salary").alias("pay_n")
    )


def _live_departments(hr: HRTables) -> DataFrame:
    # Departments have a fixed, small size, so they are broadcast.
    return F.broadcast(hr.departments.where(is_live()))


# ------------------------------------------------------------------ lookups

def current_salary(hr: HRTables) -> DataFrame:
    """Every employee with the pay of their newest current spell, else 0.00."""
    newest = current_pay(hr).groupBy("emp_no").agg(F.max_by("salary", "from_date").alias("s"))
    return hr.employees.select("emp_no").join(newest, "emp_no", "left").select(
        "emp_no", F.coalesce("s", F.lit(0).cast("decimal(12,2)")).cast("decimal(12,2)").alias("current_salary")
    )


CURRENT_SALARY_SQL = f"""
SELECT e.emp_no, CAST(coalesce(s.salary, 0) AS DECIMAL(12,2)) AS current_salary
FROM employees e
LEFT JOIN (
  SELECT emp_no, arg_max(salary, from_date) AS salary FROM salaries
  WHERE NOT is_deleted AND to_date = {OPEN_SQL} GROUP BY emp_no
) s USING (emp_no)
"""


def current_department(hr: HRTables) -> DataFrame:
    """Every employee with the department of their newest current assignment
    (smallest ``dept_no`` among spells starting that day), else NULL."""
    newest = current_assignments(hr).groupBy("emp_no").agg(
        F.min_by("dept_no", F.struct(F.datediff(F.lit(OPEN_DATE), "from_date"), F.col("dept_no"))).alias("d")
    )
    return hr.employees.select("emp_no").join(newest, "emp_no", "left").select(
        "emp_no", F.col("d").alias("dept_no")
    )


CURRENT_DEPARTMENT_SQL = f"""
SELECT e.emp_no, d.dept_no
FROM employees e
LEFT JOIN (
  SELECT emp_no, dept_no FROM (
    SELECT emp_no, dept_no, row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, dept_no) AS rn
    FROM dept_emp WHERE NOT is_deleted AND to_date = {OPEN_SQL}
  ) WHERE rn = 1
) d USING (emp_no)
"""


def _dept_pay_rows(hr: HRTables) -> DataFrame:
    """One row per current assignment with its employee's current pay sum and
    count (NULL when unpaid)."""
    return current_assignments(hr).select("id", "emp_no", "dept_no").join(
        pay_per_employee(hr), "emp_no", "left"
    )


def department_avg_salary(hr: HRTables) -> DataFrame:
    """Every department with the rounded mean current pay of its current
    assignees, 0.00 when there is none."""
    agg = _dept_pay_rows(hr).groupBy("dept_no").agg(
        F.sum("pay_sum").alias("t"), F.sum("pay_n").alias("n")
    )
    return F.broadcast(hr.departments.select("dept_no")).join(agg, "dept_no", "left").select(
        "dept_no",
        F.coalesce(mean_of(F.col("t"), F.col("n"), precision=12), F.lit(0).cast("decimal(12,2)"))
        .cast("decimal(12,2)")
        .alias("avg_salary"),
    )


DEPARTMENT_AVG_SALARY_SQL = f"""
WITH a AS (SELECT emp_no, dept_no FROM dept_emp WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
s AS (SELECT emp_no, salary FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
p AS (SELECT a.dept_no, {mean_sql('s.salary', precision=12)} AS avg_salary FROM a JOIN s USING (emp_no) GROUP BY a.dept_no)
SELECT d.dept_no, CAST(coalesce(p.avg_salary, 0) AS DECIMAL(12,2)) AS avg_salary
FROM departments d LEFT JOIN p USING (dept_no)
"""


def department_counts(hr: HRTables) -> DataFrame:
    """Distinct current assignees and mean current pay per live department,
    largest first."""
    agg = _dept_pay_rows(hr).groupBy("dept_no").agg(
        F.count_distinct("emp_no").alias("employee_count"),
        F.sum("pay_sum").alias("t"),
        F.sum("pay_n").alias("n"),
    )
    return (
        _live_departments(hr)
        .join(agg, "dept_no", "left")
        .select(
            "dept_no",
            "dept_name",
            F.coalesce("employee_count", F.lit(0)).cast("long").alias("employee_count"),
            mean_of(F.col("t"), F.col("n"), precision=12).alias("avg_salary"),
        )
        .orderBy(F.col("employee_count").desc(), F.col("dept_no").asc())
    )


DEPARTMENT_COUNTS_SQL = f"""
WITH a AS (SELECT emp_no, dept_no FROM dept_emp WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
s AS (SELECT emp_no, salary FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
c AS (SELECT dept_no, count(DISTINCT emp_no) AS n FROM a GROUP BY dept_no),
p AS (SELECT a.dept_no, {mean_sql('s.salary', precision=12)} AS avg_salary FROM a JOIN s USING (emp_no) GROUP BY a.dept_no)
SELECT d.dept_no, d.dept_name, CAST(coalesce(c.n, 0) AS BIGINT) AS employee_count, p.avg_salary
FROM departments d LEFT JOIN c USING (dept_no) LEFT JOIN p USING (dept_no)
WHERE NOT d.is_deleted
ORDER BY employee_count DESC, dept_no
"""


# -------------------------------------------------------- global statistics

def _one_row_stats(values: DataFrame, value: str) -> DataFrame:
    """min, max, rounded mean, rounded exact median, sum, sample deviation and
    count of ``value``; exactly one row, also on empty input."""
    agg = values.agg(
        F.count(value).alias("n"),
        mean_half_up(F.col(value)).alias("avg_salary"),
        F.min(value).alias("min_salary"),
        F.max(value).alias("max_salary"),
        F.sum(value).cast("decimal(22,2)").alias("total_payroll"),
        F.stddev_samp(value).alias("std_deviation"),
    )
    med = exact_median(values.select((F.col(value) * 100).alias("_cents")), [], "_cents").select(
        (F.round(F.col("median"), 0).cast("decimal(38,0)") / 100).cast("decimal(16,2)").alias("median_salary")
    )
    # The median side has at most one row; a left join keeps the single
    # statistics row when there are no values.
    return agg.join(F.broadcast(med), F.lit(True), "left")


def payroll_statistics(hr: HRTables) -> DataFrame:
    """One row of min, max, mean, median and total of current pay."""
    return _one_row_stats(current_pay(hr).select("salary"), "salary").select(
        "min_salary", "max_salary", "avg_salary", "median_salary", "total_payroll"
    )


PAYROLL_STATISTICS_SQL = f"""
SELECT min(salary) AS min_salary, max(salary) AS max_salary, {mean_sql('salary')} AS avg_salary,
  {median_sql('salary')} AS median_salary, CAST(sum(salary) AS DECIMAL(22,2)) AS total_payroll
FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL}
"""


def salary_statistics(hr: HRTables, dept_no: str | None = None, current_only: bool = True) -> DataFrame:
    """Count, mean, range, median, total and deviation of live pay spells,
    optionally current only and paired with one department's assignments."""
    pay = hr.salaries.where(is_live())
    if current_only:
        pay = pay.where(F.col("to_date") == F.lit(OPEN_DATE))
    if dept_no is not None:
        assign = hr.dept_emp.where(is_live() & (F.col("dept_no") == F.lit(dept_no)))
        if current_only:
            assign = assign.where(F.col("to_date") == F.lit(OPEN_DATE))
        pay = pay.join(assign.select("emp_no"), "emp_no")
    stats = _one_row_stats(pay.select("salary"), "salary")
    return stats.select(
        F.col("n").cast("long").alias("total_employees"),
        "avg_salary", "min_salary", "max_salary", "median_salary", "total_payroll",
        F.col("std_deviation").cast("double").alias("std_deviation"),
    )


SALARY_STATISTICS_SQL = f"""
SELECT count(salary) AS total_employees, {mean_sql('salary')} AS avg_salary, min(salary) AS min_salary,
  max(salary) AS max_salary, {median_sql('salary')} AS median_salary,
  CAST(sum(salary) AS DECIMAL(22,2)) AS total_payroll, stddev_samp(CAST(salary AS DOUBLE)) AS std_deviation
FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL}
"""

# Pay bands of the distribution report: label and lower bound, in order.
PAY_BANDS = [
    ("< $40,000", None),
    ("$40,000 - $60,000", 40000),
    ("$60,000 - $80,000", 60000),
    ("$80,000 - $100,000", 80000),
    ("$100,000 - $150,000", 100000),
    ("> $150,000", 150000),
]


def salary_distribution(hr: HRTables, current_only: bool = True) -> DataFrame:
    """Pay spells in six fixed bands with their share; empty bands kept."""
    spark = hr.salaries.sparkSession
    pay = hr.salaries.where(is_live())
    if current_only:
        pay = pay.where(F.col("to_date") == F.lit(OPEN_DATE))
    band = F.lit(0)
    for i, (_, lo) in enumerate(PAY_BANDS):
        if lo is not None:
            band = F.when(F.col("salary") >= F.lit(lo), F.lit(i)).otherwise(band)
    counts = pay.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("c"))
    bands = spark.createDataFrame([(i, lbl) for i, (lbl, _) in enumerate(PAY_BANDS)], "band int, salary_range string")
    total = counts.agg(F.sum("c").alias("total"))
    return (
        F.broadcast(bands)
        .join(counts, "band", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "band",
            "salary_range",
            F.coalesce("c", F.lit(0)).cast("long").alias("count"),
            pct_half_up(
                F.coalesce("c", F.lit(0)), F.greatest(F.coalesce("total", F.lit(0)), F.lit(1)), precision=5
            ).alias("percentage"),
        )
        .orderBy("band")
        .drop("band")
    )


SALARY_DISTRIBUTION_SQL = f"""
WITH s AS (SELECT salary FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
b(band, salary_range) AS (VALUES (0, '< $40,000'), (1, '$40,000 - $60,000'), (2, '$60,000 - $80,000'),
  (3, '$80,000 - $100,000'), (4, '$100,000 - $150,000'), (5, '> $150,000')),
c AS (SELECT CASE WHEN salary >= 150000 THEN 5 WHEN salary >= 100000 THEN 4 WHEN salary >= 80000 THEN 3
  WHEN salary >= 60000 THEN 2 WHEN salary >= 40000 THEN 1 ELSE 0 END AS band, count(*) AS c FROM s GROUP BY 1),
t AS (SELECT greatest(count(*), 1) AS total FROM s)
SELECT b.salary_range, CAST(coalesce(c.c, 0) AS BIGINT) AS count, {pct_sql('coalesce(c.c, 0)', 't.total', precision=5)} AS percentage
FROM b LEFT JOIN c USING (band) CROSS JOIN t
"""

# Service-length bands: label and exclusive upper bound in years, in order.
TENURE_BANDS = [
    ("0-1 years", 1),
    ("1-3 years", 3),
    ("3-5 years", 5),
    ("5-10 years", 10),
    ("10-15 years", 15),
    ("15-20 years", 20),
    ("20+ years", None),
]


def tenure_band(years: F.Column) -> F.Column:
    out = F.lit(TENURE_BANDS[-1][0])
    for label, hi in reversed(TENURE_BANDS[:-1]):
        out = F.when(years < F.lit(hi), F.lit(label)).otherwise(out)
    return out


def tenure_distribution(hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Active employees per service-length band; empty bands are omitted."""
    years = years_of_service(F.col("hire_date"), date_lit(as_of))
    return (
        hr.employees.where(is_active())
        .groupBy(tenure_band(years).alias("tenure_range"))
        .agg(F.count(F.lit(1)).alias("employee_count"))
    )


TENURE_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN y < 1 THEN '0-1 years' WHEN y < 3 THEN '1-3 years' WHEN y < 5 THEN '3-5 years'
  WHEN y < 10 THEN '5-10 years' WHEN y < 15 THEN '10-15 years' WHEN y < 20 THEN '15-20 years'
  ELSE '20+ years' END AS tenure_range, count(*) AS employee_count
FROM (SELECT {service_years_sql('hire_date', AS_OF_SQL)} AS y FROM employees WHERE NOT is_deleted AND status = 'Active')
GROUP BY 1
"""


# ------------------------------------------------------ analytics endpoints

def department_performance(hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per live department: current assignment rows, mean and total current
    pay, budget, budget use and mean tenure in days of live assignees."""
    emp = hr.employees.where(is_live()).select("emp_no", "hire_date")
    rows = _dept_pay_rows(hr).join(emp, "emp_no", "left")
    agg = rows.groupBy("dept_no").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("pay_sum").alias("t"),
        F.sum("pay_n").alias("n"),
        mean_half_up(days_between(F.col("hire_date"), date_lit(as_of)), value_scale=0).alias("avg_tenure_days"),
    )
    total = F.col("t").cast("decimal(22,2)")
    usable = F.col("budget").isNotNull() & (F.col("budget") != 0) & F.col("t").isNotNull()
    return _live_departments(hr).join(agg, "dept_no", "left").select(
        "dept_no",
        "dept_name",
        F.coalesce("employee_count", F.lit(0)).cast("long").alias("employee_count"),
        mean_of(F.col("t"), F.col("n")).alias("avg_salary"),
        total.alias("total_payroll"),
        "budget",
        F.when(usable, ratio_half_up(total * 100, F.col("budget"), precision=20)).alias("budget_utilization"),
        F.col("avg_tenure_days").cast("decimal(16,2)").alias("avg_tenure_days"),
    )


DEPARTMENT_PERFORMANCE_SQL = f"""
WITH d AS (SELECT dept_no, dept_name, budget FROM departments WHERE NOT is_deleted),
a AS (SELECT emp_no, dept_no FROM dept_emp WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
s AS (SELECT emp_no, salary FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
cnt AS (SELECT dept_no, count(*) AS employee_count FROM a GROUP BY dept_no),
pay AS (SELECT a.dept_no, sum(s.salary) AS total, count(s.salary) AS n FROM a JOIN s USING (emp_no) GROUP BY a.dept_no),
ten AS (SELECT a.dept_no, {mean_sql(f"(DATE '{AS_OF_SQL}' - e.hire_date)", value_scale=0)} AS avg_tenure_days
  FROM a JOIN employees e ON e.emp_no = a.emp_no AND NOT e.is_deleted GROUP BY a.dept_no)
SELECT d.dept_no, d.dept_name, CAST(coalesce(cnt.employee_count, 0) AS BIGINT) AS employee_count,
  {mean_of_sql('pay.total', 'pay.n')} AS avg_salary, CAST(pay.total AS DECIMAL(22,2)) AS total_payroll, d.budget,
  {ratio_sql('pay.total * 100', 'd.budget', precision=20)} AS budget_utilization, ten.avg_tenure_days
FROM d LEFT JOIN cnt USING (dept_no) LEFT JOIN pay USING (dept_no) LEFT JOIN ten USING (dept_no)
"""


def department_statistics(hr: HRTables, dept_no: str | None = None) -> DataFrame:
    """Per live department: current assignment rows, mean current pay, budget
    and ``100 * mean * headcount / budget`` from the unrounded mean."""
    depts = _live_departments(hr)
    rows = _dept_pay_rows(hr)
    if dept_no is not None:
        depts = depts.where(F.col("dept_no") == F.lit(dept_no))
        rows = rows.where(F.col("dept_no") == F.lit(dept_no))
    agg = rows.groupBy("dept_no").agg(
        F.count(F.lit(1)).alias("employee_count"),
        F.sum("pay_sum").alias("t"),
        F.sum("pay_n").alias("n"),
    )
    cnt = F.coalesce("employee_count", F.lit(0))
    usable = (
        F.col("budget").isNotNull() & (F.col("budget") != 0) & (F.col("n") > 0) & (cnt > 0)
    )
    return depts.join(agg, "dept_no", "left").select(
        "dept_no",
        "dept_name",
        cnt.cast("long").alias("employee_count"),
        mean_of(F.col("t"), F.col("n")).alias("avg_salary"),
        "budget",
        F.when(
            usable, ratio_half_up(F.col("t") * 100 * cnt, F.col("n") * F.col("budget"), precision=20)
        ).alias("budget_utilization"),
        F.lit(None).cast("double").alias("avg_tenure_days"),
    )


DEPARTMENT_STATISTICS_SQL = f"""
WITH d AS (SELECT dept_no, dept_name, budget FROM departments WHERE NOT is_deleted),
a AS (SELECT emp_no, dept_no FROM dept_emp WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
s AS (SELECT emp_no, salary FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
cnt AS (SELECT dept_no, count(*) AS employee_count FROM a GROUP BY dept_no),
pay AS (SELECT a.dept_no, sum(s.salary) AS total, count(s.salary) AS n FROM a JOIN s USING (emp_no) GROUP BY a.dept_no)
SELECT d.dept_no, d.dept_name, CAST(coalesce(cnt.employee_count, 0) AS BIGINT) AS employee_count,
  {mean_of_sql('pay.total', 'pay.n')} AS avg_salary, d.budget,
  CASE WHEN coalesce(cnt.employee_count, 0) = 0 OR pay.n IS NULL THEN NULL
    ELSE {ratio_sql('pay.total * 100 * cnt.employee_count', 'pay.n * d.budget', precision=20)} END AS budget_utilization,
  CAST(NULL AS DOUBLE) AS avg_tenure_days
FROM d LEFT JOIN cnt USING (dept_no) LEFT JOIN pay USING (dept_no)
"""


def analytics_summary(hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row: active employees, live active departments, mean and total
    current pay, and mean tenure of active employees in days and 365-day
    years."""
    days = days_between(F.col("hire_date"), date_lit(as_of))
    emp = hr.employees.where(is_active()).agg(
        F.count(F.lit(1)).alias("total_employees"),
        F.sum(days).alias("d"),
        F.count(days).alias("dn"),
    )
    depts = hr.departments.where(is_live() & F.col("is_active")).agg(
        F.count(F.lit(1)).alias("total_departments")
    )
    pay = current_pay(hr).agg(
        mean_half_up(F.col("salary")).alias("avg_salary"),
        F.sum("salary").cast("decimal(22,2)").alias("total_payroll"),
    )
    return emp.crossJoin(depts).crossJoin(pay).select(
        F.col("total_employees").cast("long"),
        F.col("total_departments").cast("long"),
        "avg_salary",
        "total_payroll",
        mean_of(F.col("d"), F.col("dn"), value_scale=0).alias("avg_tenure_days"),
        mean_of(F.col("d"), F.col("dn") * 365, value_scale=0).alias("avg_tenure_years"),
    )


ANALYTICS_SUMMARY_SQL = f"""
WITH e AS (SELECT count(*) AS total_employees, sum(DATE '{AS_OF_SQL}' - hire_date) AS d, count(*) AS dn
  FROM employees WHERE NOT is_deleted AND status = 'Active'),
dd AS (SELECT count(*) AS total_departments FROM departments WHERE NOT is_deleted AND is_active),
p AS (SELECT {mean_sql('salary')} AS avg_salary, CAST(sum(salary) AS DECIMAL(22,2)) AS total_payroll
  FROM salaries WHERE NOT is_deleted AND to_date = {OPEN_SQL})
SELECT CAST(e.total_employees AS BIGINT) AS total_employees, CAST(dd.total_departments AS BIGINT) AS total_departments,
  p.avg_salary, p.total_payroll, {mean_of_sql('e.d', 'e.dn', value_scale=0)} AS avg_tenure_days,
  {mean_of_sql('e.d', 'e.dn * 365', value_scale=0)} AS avg_tenure_years
FROM e, dd, p
"""
