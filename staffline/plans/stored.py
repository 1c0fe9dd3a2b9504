"""The four stored reports and their refresh job.

Each report is a lazy DataFrame stamped with its refresh time. ``store`` and
``refresh_reports`` write each one as a new version folder and only then move
the report's pointer, so a failed run leaves the previous version readable.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staffline.functions.core import (
    DEFAULT_AS_OF,
    DEFAULT_AS_TS,
    age_years,
    date_lit,
    full_name,
    is_active,
    is_current,
    is_live,
    mean_half_up,
    ratio_half_up,
    ts_lit,
    years_of_service,
)
from staffline.functions.sqltext import age_sql, mean_sql, median_sql, pct_change_sql, service_years_sql
from staffline.operators.ranking import (
    exact_median, ntile_from_position, percent_rank_from_rank, positions, value_ranks,
)
from staffline.sources.tables import HRTables
from staffline.sources.versions import new_tag, read_current, write_version

AS_OF_SQL = DEFAULT_AS_OF.isoformat()
REFRESHED_SQL = "TIMESTAMP '2026-07-01 00:00:00'"
OPEN_SQL = "DATE '9999-12-31'"


def _cur(df: DataFrame, *cols) -> DataFrame:
    return df.where(is_current()).select(*cols)


def employee_summary(
    hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF, refreshed_at: _dt.datetime = DEFAULT_AS_TS
) -> DataFrame:
    """All live employees with current department, pay and title, age,
    service, pay rank in department (NULL pay ranks first) and global pay
    percentile (NULL pay highest)."""
    a = date_lit(as_of)
    emp = hr.employees.where(is_live()).select(
        "emp_no", "first_name", "last_name", "email", "gender", "birth_date", "hire_date", "status"
    )
    rows = (
        emp.join(_cur(hr.dept_emp, "emp_no", "dept_no"), "emp_no", "left")
        .join(_cur(hr.salaries, "emp_no", "salary"), "emp_no", "left")
        .join(_cur(hr.titles, "emp_no", "title"), "emp_no", "left")
        .join(F.broadcast(hr.departments.select(F.col("dept_no").alias("_d"), "dept_name")),
              F.col("_d") == F.col("dept_no"), "left")
        .drop("_d")
    )
    # Ranks with ties need only the distinct pay values of each group ordered.
    in_dept = value_ranks(rows, "salary", F.col("salary").desc_nulls_first(), ["dept_no"]).withColumnRenamed(
        "_rank", "salary_rank_in_dept").drop("_group_n")
    overall = value_ranks(in_dept, "salary", F.col("salary").asc_nulls_last())
    return overall.select(
        "emp_no", "first_name", "last_name", "email", "gender", "birth_date", "hire_date", "status",
        "dept_no", "dept_name", "salary", "title",
        age_years(F.col("birth_date"), a).alias("age"),
        years_of_service(F.col("hire_date"), a).alias("years_of_service"),
        F.col("salary_rank_in_dept").cast("int"),
        percent_rank_from_rank(F.col("_rank"), F.col("_group_n")).alias("salary_percentile"),
        ts_lit(refreshed_at).alias("last_refresh"),
    )


EMPLOYEE_SUMMARY_SQL = f"""
WITH r AS (
  SELECT e.emp_no, e.first_name, e.last_name, e.email, e.gender, e.birth_date, e.hire_date, e.status,
    a.dept_no, d.dept_name, s.salary, t.title
  FROM employees e
  LEFT JOIN dept_emp a ON a.emp_no = e.emp_no AND NOT a.is_deleted AND a.to_date = {OPEN_SQL}
  LEFT JOIN salaries s ON s.emp_no = e.emp_no AND NOT s.is_deleted AND s.to_date = {OPEN_SQL}
  LEFT JOIN titles t ON t.emp_no = e.emp_no AND NOT t.is_deleted AND t.to_date = {OPEN_SQL}
  LEFT JOIN departments d ON d.dept_no = a.dept_no
  WHERE NOT e.is_deleted)
SELECT *, {age_sql('birth_date', AS_OF_SQL)} AS age, {service_years_sql('hire_date', AS_OF_SQL)} AS years_of_service,
  CAST(rank() OVER (PARTITION BY dept_no ORDER BY salary DESC NULLS FIRST) AS INTEGER) AS salary_rank_in_dept,
  CASE WHEN count(*) OVER () = 1 THEN 0.0 ELSE percent_rank() OVER (ORDER BY salary ASC NULLS LAST) END AS salary_percentile,
  CAST({REFRESHED_SQL} AS TIMESTAMP) AS last_refresh
FROM r
"""


def department_summary(
    hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF, refreshed_at: _dt.datetime = DEFAULT_AS_TS
) -> DataFrame:
    """Per live department: headcount, active men and women, budget, pay mean,
    deviation, exact median, range, payroll and mean tenure of active staff."""
    a = date_lit(as_of)
    assign = _cur(hr.dept_emp, "emp_no", "dept_no")
    emp = hr.employees.where(is_active()).select(
        "emp_no", F.col("gender").alias("_g"), years_of_service(F.col("hire_date"), a).alias("_yos")
    )
    rows = assign.join(emp, "emp_no", "left").join(_cur(hr.salaries, "emp_no", "salary"), "emp_no", "left")
    agg = rows.groupBy("dept_no").agg(
        F.count_distinct("emp_no").alias("total_employees"),
        F.count_distinct(F.when(F.col("_g") == "M", F.col("emp_no"))).alias("male_employees"),
        F.count_distinct(F.when(F.col("_g") == "F", F.col("emp_no"))).alias("female_employees"),
        mean_half_up(F.col("salary")).alias("avg_salary"),
        F.round(F.stddev_samp("salary"), 2).alias("salary_stddev"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        F.sum("salary").cast("decimal(22,2)").alias("total_payroll"),
        mean_half_up(F.col("_yos"), value_scale=2, scale=2, precision=10).alias("avg_tenure"),
    )
    med = exact_median(rows.select("dept_no", (F.col("salary") * 100).alias("c")), ["dept_no"], "c").select(
        "dept_no", (F.col("median") / 100).alias("median_salary")
    )
    depts = F.broadcast(hr.departments.where(is_live()).select("dept_no", "dept_name", "location", "budget"))
    out = depts.join(agg, "dept_no", "left").join(med, "dept_no", "left")
    return out.select(
        "dept_no", "dept_name", "location", "budget",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("total_employees", "male_employees", "female_employees")],
        "avg_salary", F.col("salary_stddev").cast("double"), "min_salary", "max_salary",
        F.col("median_salary").cast("double"), "total_payroll", "avg_tenure",
        ts_lit(refreshed_at).alias("last_refresh"),
    )


DEPARTMENT_SUMMARY_SQL = f"""
WITH r AS (
  SELECT a.dept_no, a.emp_no, e.gender, e.yos, s.salary
  FROM dept_emp a
  LEFT JOIN (SELECT emp_no, gender, {service_years_sql('hire_date', AS_OF_SQL)} AS yos FROM employees
    WHERE NOT is_deleted AND status = 'Active') e ON e.emp_no = a.emp_no
  LEFT JOIN salaries s ON s.emp_no = a.emp_no AND NOT s.is_deleted AND s.to_date = {OPEN_SQL}
  WHERE NOT a.is_deleted AND a.to_date = {OPEN_SQL}),
g AS (SELECT dept_no, count(DISTINCT emp_no) AS total_employees,
  count(DISTINCT CASE WHEN gender = 'M' THEN emp_no END) AS male_employees,
  count(DISTINCT CASE WHEN gender = 'F' THEN emp_no END) AS female_employees,
  {mean_sql('salary')} AS avg_salary, round(stddev_samp(CAST(salary AS DOUBLE)), 2) AS salary_stddev,
  min(salary) AS min_salary, max(salary) AS max_salary, median(CAST(salary AS DOUBLE)) AS median_salary,
  CAST(sum(salary) AS DECIMAL(22,2)) AS total_payroll, {mean_sql('yos', value_scale=2, scale=2, precision=10)} AS avg_tenure
  FROM r GROUP BY dept_no)
SELECT d.dept_no, d.dept_name, d.location, d.budget, CAST(coalesce(g.total_employees, 0) AS BIGINT) AS total_employees,
  CAST(coalesce(g.male_employees, 0) AS BIGINT) AS male_employees, CAST(coalesce(g.female_employees, 0) AS BIGINT) AS female_employees,
  g.avg_salary, g.salary_stddev, g.min_salary, g.max_salary, g.median_salary, g.total_payroll, g.avg_tenure,
  CAST({REFRESHED_SQL} AS TIMESTAMP) AS last_refresh
FROM departments d LEFT JOIN g USING (dept_no) WHERE NOT d.is_deleted
"""


def salary_trends(hr: HRTables, refreshed_at: _dt.datetime = DEFAULT_AS_TS) -> DataFrame:
    """Live pay spells by start year and department (every live assignment of
    the employee, regardless of dates): distinct people, mean, range, exact
    median, the previous listed year's mean and growth between rounded means."""
    pay = hr.salaries.where(is_live()).select("emp_no", F.year("from_date").alias("year"), "salary")
    assign = hr.dept_emp.where(is_live()).select("emp_no", "dept_no")
    depts = F.broadcast(hr.departments.select("dept_no", "dept_name"))
    rows = pay.join(assign, "emp_no").join(depts, "dept_no")
    agg = rows.groupBy("year", "dept_no", "dept_name").agg(
        F.count_distinct("emp_no").alias("employee_count"),
        mean_half_up(F.col("salary")).alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )
    med = exact_median(rows.select("year", "dept_no", (F.col("salary") * 100).alias("c")), ["year", "dept_no"], "c")
    med = med.select(
        "year", "dept_no",
        (F.round(F.col("median"), 0).cast("decimal(38,0)") / 100).cast("decimal(16,2)").alias("median_salary"),
    )
    # One row per (department, year): the lag window runs over aggregated rows.
    prev = F.lag("avg_salary").over(Window.partitionBy("dept_no").orderBy("year"))
    out = agg.join(med, ["year", "dept_no"], "left").withColumn("prev_year_avg_salary", prev)
    return out.select(
        F.col("year").cast("int"), "dept_no", "dept_name", F.col("employee_count").cast("long"),
        "avg_salary", "min_salary", "max_salary", "median_salary",
        F.col("prev_year_avg_salary").cast("decimal(16,2)"),
        ratio_half_up(
            (F.col("avg_salary") - F.col("prev_year_avg_salary")) * 100, F.col("prev_year_avg_salary"), precision=12
        ).alias("yoy_growth_percentage"),
        ts_lit(refreshed_at).alias("last_refresh"),
    )


SALARY_TRENDS_SQL = f"""
WITH r AS (
  SELECT year(s.from_date) AS year, a.dept_no, d.dept_name, s.emp_no, s.salary
  FROM salaries s JOIN dept_emp a ON a.emp_no = s.emp_no AND NOT a.is_deleted
  JOIN departments d ON d.dept_no = a.dept_no WHERE NOT s.is_deleted),
g AS (SELECT year, dept_no, dept_name, count(DISTINCT emp_no) AS employee_count, {mean_sql('salary')} AS avg_salary,
  min(salary) AS min_salary, max(salary) AS max_salary, {median_sql('salary')} AS median_salary
  FROM r GROUP BY year, dept_no, dept_name),
w AS (SELECT *, lag(avg_salary) OVER (PARTITION BY dept_no ORDER BY year) AS prev_year_avg_salary FROM g)
SELECT CAST(year AS INTEGER) AS year, dept_no, dept_name, CAST(employee_count AS BIGINT) AS employee_count, avg_salary,
  min_salary, max_salary, median_salary, prev_year_avg_salary,
  {pct_change_sql('avg_salary', 'prev_year_avg_salary', precision=12)} AS yoy_growth_percentage,
  CAST({REFRESHED_SQL} AS TIMESTAMP) AS last_refresh
FROM w
"""


def high_performers(
    hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF, refreshed_at: _dt.datetime = DEFAULT_AS_TS
) -> DataFrame:
    """Active employees with current pay and assignment, at least a year of
    service and two live pay spells; growth from their lowest pay and the
    decile of that growth (1 highest) among the kept rows."""
    emp = hr.employees.where(is_active()).select(
        "emp_no", full_name().alias("employee_name"),
        years_of_service(F.col("hire_date"), date_lit(as_of)).alias("tenure"),
    )
    history = hr.salaries.where(is_live()).groupBy("emp_no").agg(
        F.count_distinct("id").alias("salary_increases"), F.min("salary").alias("_low")
    )
    depts = F.broadcast(hr.departments.select(F.col("dept_no").alias("_d"), "dept_name"))
    rows = (
        emp.join(_cur(hr.salaries, "emp_no", "salary"), "emp_no")
        .join(_cur(hr.dept_emp, "emp_no", "dept_no"), "emp_no")
        .join(depts, F.col("_d") == F.col("dept_no"))
        .join(history, "emp_no")
        .where((F.col("tenure") >= 1) & (F.col("salary_increases") >= 2))
        .select(
            "emp_no", "employee_name", "dept_name", "salary", "tenure",
            F.col("salary_increases").cast("long"),
            ratio_half_up((F.col("salary") - F.col("_low")) * 100, F.col("_low"), precision=12)
            .alias("total_salary_growth_pct"),
        )
        .distinct()
    )
    ranked = positions(
        rows,
        [F.col("total_salary_growth_pct").desc(), F.col("emp_no").asc(), F.col("dept_name").asc(),
         F.col("salary").asc()],
    )
    return ranked.select(
        *rows.columns,
        ntile_from_position(F.col("_pos"), F.col("_group_n"), 10).alias("performance_decile"),
        ts_lit(refreshed_at).alias("last_refresh"),
    )


HIGH_PERFORMERS_SQL = f"""
WITH h AS (SELECT emp_no, count(DISTINCT id) AS n, min(salary) AS low FROM salaries WHERE NOT is_deleted GROUP BY emp_no),
r AS (
  SELECT DISTINCT e.emp_no, e.first_name || ' ' || e.last_name AS employee_name, d.dept_name, s.salary,
    {service_years_sql('e.hire_date', AS_OF_SQL)} AS tenure, CAST(h.n AS BIGINT) AS salary_increases,
    {pct_change_sql('s.salary', 'h.low', precision=12)} AS total_salary_growth_pct
  FROM employees e
  JOIN salaries s ON s.emp_no = e.emp_no AND NOT s.is_deleted AND s.to_date = {OPEN_SQL}
  JOIN dept_emp a ON a.emp_no = e.emp_no AND NOT a.is_deleted AND a.to_date = {OPEN_SQL}
  JOIN departments d ON d.dept_no = a.dept_no
  JOIN h ON h.emp_no = e.emp_no
  WHERE NOT e.is_deleted AND e.status = 'Active')
SELECT *, CAST(ntile(10) OVER (ORDER BY total_salary_growth_pct DESC, emp_no, dept_name, salary) AS BIGINT) AS performance_decile,
  CAST({REFRESHED_SQL} AS TIMESTAMP) AS last_refresh
FROM r WHERE tenure >= 1 AND salary_increases >= 2
"""

STORED_REPORTS = ("employee_summary", "department_summary", "salary_trends", "high_performers")


def build_report(name: str, hr: HRTables, as_of: _dt.date, refreshed_at: _dt.datetime) -> DataFrame:
    if name == "salary_trends":
        return salary_trends(hr, refreshed_at)
    fn = {"employee_summary": employee_summary, "department_summary": department_summary,
          "high_performers": high_performers}[name]
    return fn(hr, as_of, refreshed_at)


def version_tag(refreshed_at: _dt.datetime) -> str:
    """Folder name of one refresh: the refresh time plus a unique run id."""
    return new_tag(refreshed_at)


def store(df: DataFrame, root: str, name: str, version: str) -> DataFrame:
    """Write ``df`` as a new version of stored report ``name`` and read it
    back; readers keep the previous version until this one is complete."""
    return df.sparkSession.read.parquet(write_version(df, root, name, version))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of a stored report."""
    return read_current(spark, root, name)


def refresh_reports(
    hr: HRTables,
    root: str,
    as_of: _dt.date = DEFAULT_AS_OF,
    refreshed_at: _dt.datetime = DEFAULT_AS_TS,
) -> DataFrame:
    """Recompute the four stored reports, write each as a new version and
    report one row per report: name, rows written and refresh time."""
    spark = hr.employees.sparkSession
    version = version_tag(refreshed_at)
    results = []
    for name in STORED_REPORTS:
        written = store(build_report(name, hr, as_of, refreshed_at), root, name, version)
        results.append(written.select(F.lit(name).alias("report"), F.count(F.lit(1)).alias("row_count")))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("report", F.col("row_count").cast("long"), ts_lit(refreshed_at).alias("last_refresh"))
