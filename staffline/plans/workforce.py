"""Headcount movements and mix: hires and exits per month, gender and title
mix with mean pay, and month-end headcount and payroll series.

Month boundaries come from the date parameters alone (no data reaches the
driver); each row is placed in its month by a CASE chain over those few
boundaries, so the series costs one scan and one small aggregate.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.core import DEFAULT_AS_OF, is_active, is_current, is_live, mean_half_up, pct_half_up
from staffline.functions.sqltext import mean_sql, pct_sql, ratio_sql
from staffline.functions.months import month_ends, shift_months
from staffline.sources.tables import HRTables

OPEN_SQL = "DATE '9999-12-31'"


def bucket_of(c: Column, bounds: list[_dt.date]) -> Column:
    """Number of ``bounds`` (ascending) that are <= ``c``: 0..len(bounds)."""
    out = F.lit(len(bounds))
    for i in range(len(bounds) - 1, -1, -1):
        out = F.when(c < F.lit(bounds[i]), F.lit(i)).otherwise(out)
    return F.when(c.isNotNull(), out)


# -------------------------------------------------------------- mix reports

def _share_report(base: DataFrame, hr: HRTables, key: list[str]) -> DataFrame:
    """Count, share of the base rows and mean current pay per ``key``; each
    base row joins every current pay spell of its employee, or stays once."""
    pay = hr.salaries.where(is_current()).select("emp_no", "salary")
    group_keys = key[:-1]
    if group_keys:
        totals = base.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("_total"))
    else:
        totals = base.agg(F.count(F.lit(1)).alias("_total"))
    counted = base.join(pay, "emp_no", "left").groupBy(*key).agg(
        F.count(F.lit(1)).alias("count"), mean_half_up(F.col("salary")).alias("avg_salary")
    )
    joined = counted.join(totals, group_keys) if group_keys else counted.crossJoin(F.broadcast(totals))
    return joined.select(
        *key, F.col("count").cast("long"),
        pct_half_up(F.col("count"), F.greatest(F.col("_total"), F.lit(1))).alias("percentage"),
        "avg_salary",
    )


def gender_diversity(hr: HRTables, dept_no: str | None = None) -> DataFrame:
    """Active employees by gender, optionally within one department's current
    staff: count, share and mean current pay."""
    base = hr.employees.where(is_active()).select("emp_no", "gender")
    if dept_no is not None:
        assign = hr.dept_emp.where(is_current() & (F.col("dept_no") == F.lit(dept_no))).select("emp_no")
        base = base.join(assign, "emp_no")
    return _share_report(base, hr, ["gender"])


GENDER_DIVERSITY_SQL = f"""
WITH b AS (SELECT emp_no, gender FROM employees WHERE NOT is_deleted AND status = 'Active'),
t AS (SELECT greatest(count(*), 1) AS total FROM b),
r AS (SELECT b.gender, s.salary FROM b LEFT JOIN salaries s ON s.emp_no = b.emp_no AND NOT s.is_deleted AND s.to_date = {OPEN_SQL}),
g AS (SELECT gender, count(*) AS count, {mean_sql('salary')} AS avg_salary FROM r GROUP BY gender)
SELECT g.gender, CAST(g.count AS BIGINT) AS count, {pct_sql('g.count', 't.total')} AS percentage, g.avg_salary FROM g, t
"""


def title_distribution(hr: HRTables, dept_no: str | None = None) -> DataFrame:
    """Current titles (any employee state) with holder rows, share and mean
    current pay, largest first; optionally within one department."""
    base = hr.titles.where(is_current()).select("emp_no", "title")
    if dept_no is not None:
        assign = hr.dept_emp.where(is_current() & (F.col("dept_no") == F.lit(dept_no))).select("emp_no")
        base = base.join(assign, "emp_no")
    return _share_report(base, hr, ["title"]).orderBy(F.col("count").desc(), F.col("title").asc())


TITLE_DISTRIBUTION_SQL = f"""
WITH b AS (SELECT emp_no, title FROM titles WHERE NOT is_deleted AND to_date = {OPEN_SQL}),
t AS (SELECT greatest(count(*), 1) AS total FROM b),
r AS (SELECT b.title, s.salary FROM b LEFT JOIN salaries s ON s.emp_no = b.emp_no AND NOT s.is_deleted AND s.to_date = {OPEN_SQL}),
g AS (SELECT title, count(*) AS count, {mean_sql('salary')} AS avg_salary FROM r GROUP BY title)
SELECT g.title, CAST(g.count AS BIGINT) AS count, {pct_sql('g.count', 't.total')} AS percentage, g.avg_salary FROM g, t
ORDER BY count DESC, title
"""


def gender_diversity_by_department(hr: HRTables) -> DataFrame:
    """Gender mix and mean current pay of active employees in every
    department at once."""
    base = hr.employees.where(is_active()).select("emp_no", "gender").join(
        hr.dept_emp.where(is_current()).select("emp_no", "dept_no"), "emp_no"
    )
    return _share_report(base, hr, ["dept_no", "gender"])


GENDER_DIVERSITY_BY_DEPARTMENT_SQL = f"""
WITH b AS (SELECT e.emp_no, e.gender, a.dept_no FROM employees e
  JOIN dept_emp a ON a.emp_no = e.emp_no AND NOT a.is_deleted AND a.to_date = {OPEN_SQL}
  WHERE NOT e.is_deleted AND e.status = 'Active'),
t AS (SELECT dept_no, count(*) AS total FROM b GROUP BY dept_no),
r AS (SELECT b.dept_no, b.gender, s.salary FROM b LEFT JOIN salaries s ON s.emp_no = b.emp_no AND NOT s.is_deleted AND s.to_date = {OPEN_SQL}),
g AS (SELECT dept_no, gender, count(*) AS count, {mean_sql('salary')} AS avg_salary FROM r GROUP BY dept_no, gender)
SELECT g.dept_no, g.gender, CAST(g.count AS BIGINT) AS count, {pct_sql('g.count', 't.total')} AS percentage, g.avg_salary
FROM g JOIN t USING (dept_no)
"""


# ------------------------------------------------------------ month series

def employee_trends(hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """For each of the ``months`` periods before ``as_of`` (each from
    ``as_of - i`` months up to ``as_of - (i - 1)`` months): hires, exits, net
    change and closing headcount of live employees."""
    if not 1 <= months <= 60:
        raise ValueError("months must be between 1 and 60")
    spark = hr.employees.sparkSession
    bounds = [shift_months(as_of, -(months - k)) for k in range(months + 1)]
    emp = hr.employees.where(is_live()).select(
        bucket_of(F.col("hire_date"), bounds).alias("h"), bucket_of(F.col("termination_date"), bounds).alias("t")
    )
    # h: first period whose end is after the hire; from then on the employee
    # counts at each close until the period t in which they left.
    hires = emp.where(F.col("h").isNotNull()).groupBy(F.col("h").alias("k")).agg(F.count(F.lit(1)).alias("new_hires"))
    exits = emp.where(F.col("t").isNotNull()).groupBy(F.col("t").alias("k")).agg(F.count(F.lit(1)).alias("terminations"))
    # Closing count of period k: hired in a period <= k, minus those also gone
    # by then (max(h, t) <= k).
    gone = emp.where(F.col("h").isNotNull() & F.col("t").isNotNull()).groupBy(
        F.greatest("h", "t").alias("k")
    ).agg(F.count(F.lit(1)).alias("gone"))
    periods = spark.createDataFrame(
        [(k, bounds[k - 1].strftime("%Y-%m")) for k in range(0, months + 1)
         if k >= 1] + [(0, None)], "k int, period string"
    )
    # Every side has at most months + 2 rows.
    series = (
        F.broadcast(periods).join(hires, "k", "left").join(exits, "k", "left").join(gone, "k", "left")
        .fillna(0, subset=["new_hires", "terminations", "gone"])
    )
    upto = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(F.col("new_hires")).over(upto) - F.sum(F.col("gone")).over(upto)
    return series.withColumn("total_employees", closing).where(F.col("k") >= 1).orderBy("k").select(
        "period",
        F.col("new_hires").cast("long"),
        F.col("terminations").cast("long"),
        (F.col("new_hires") - F.col("terminations")).cast("long").alias("net_change"),
        F.col("total_employees").cast("long"),
    )


def employee_trends_sql(as_of: _dt.date = DEFAULT_AS_OF, months: int = 12) -> str:
    rows = ", ".join(
        f"('{shift_months(as_of, -i).strftime('%Y-%m')}', DATE '{shift_months(as_of, -i)}', DATE '{shift_months(as_of, -(i - 1))}')"
        for i in range(months, 0, -1)
    )
    return f"""
WITH p(period, s, e) AS (VALUES {rows}),
emp AS (SELECT hire_date, termination_date FROM employees WHERE NOT is_deleted)
SELECT p.period,
  CAST(count(CASE WHEN hire_date >= p.s AND hire_date < p.e THEN 1 END) AS BIGINT) AS new_hires,
  CAST(count(CASE WHEN termination_date >= p.s AND termination_date < p.e THEN 1 END) AS BIGINT) AS terminations,
  CAST(count(CASE WHEN hire_date >= p.s AND hire_date < p.e THEN 1 END)
    - count(CASE WHEN termination_date >= p.s AND termination_date < p.e THEN 1 END) AS BIGINT) AS net_change,
  CAST(count(CASE WHEN hire_date < p.e AND (termination_date >= p.e OR termination_date IS NULL) THEN 1 END) AS BIGINT) AS total_employees
FROM p CROSS JOIN emp GROUP BY p.period, p.s ORDER BY p.s
"""


EMPLOYEE_TRENDS_SQL = employee_trends_sql()


def _month_index(c: Column, y0: int, m0: int) -> Column:
    return (F.year(c) - y0) * 12 + F.month(c) - m0


def covered_month_range(spells: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``_i1``/``_i2``: the first and last month (0-based from ``start``)
    whose last day D satisfies ``from_date <= D <= to_date``; spells covering
    no month end in the span are dropped. No arithmetic touches the sentinel
    end date: only its year and month are read."""
    y0, m0 = (int(x) for x in start.split("-"))
    months = len(month_ends(start, end))
    first = _month_index(F.col("from_date"), y0, m0)
    last = _month_index(F.col("to_date"), y0, m0) - F.when(
        F.col("to_date") == F.last_day(F.col("to_date")), 0
    ).otherwise(1)
    out = spells.withColumn("_i1", F.greatest(first, F.lit(0))).withColumn(
        "_i2", F.least(last, F.lit(months - 1))
    )
    return out.where(F.col("_i1") <= F.col("_i2"))


def merge_ranges(ranges: DataFrame, keys: list[str], adjacent: bool = False) -> DataFrame:
    """Union the ``[_i1, _i2]`` ranges within each ``keys`` group into
    disjoint ranges, so a person is counted once per month (with
    ``adjacent``, touching ranges merge too). Groups are one person's spells
    (bounded), so the window is cheap."""
    w = Window.partitionBy(*keys).orderBy("_i1", "_i2")
    prev_max = F.max("_i2").over(w.rowsBetween(Window.unboundedPreceding, -1))
    reach = prev_max + 1 if adjacent else prev_max
    starts = ranges.withColumn("_new", F.when(prev_max.isNull() | (F.col("_i1") > reach), 1).otherwise(0))
    grouped = starts.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*keys, "_g").agg(F.min("_i1").alias("_i1"), F.max("_i2").alias("_i2")).drop("_g")


def coverage_series(ranges: DataFrame, keys: list[str], weight: Column, months: int, name: str) -> DataFrame:
    """Per ``keys`` and month index ``_m``: the sum of ``weight`` over ranges
    covering that month, as a running sum of +weight at each range start and
    -weight after its end. Only months with a non-zero level are returned."""
    opens = ranges.select(*keys, F.col("_i1").alias("_idx"), weight.alias("_w"))
    closes = ranges.where(F.col("_i2") + 1 < months).select(
        *keys, (F.col("_i2") + 1).alias("_idx"), (-weight).alias("_w")
    )
    steps = opens.unionByName(closes).groupBy(*keys, "_idx").agg(F.sum("_w").alias("_dw"))
    w = Window.partitionBy(*keys).orderBy("_idx")
    levels = steps.select(
        *keys, "_idx",
        F.sum("_dw").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(name),
        F.coalesce(F.lead("_idx").over(w), F.lit(months)).alias("_next"),
    ).where(F.col(name) != 0)
    return levels.select(*keys, F.explode(F.sequence(F.col("_idx"), F.col("_next") - 1)).alias("_m"), name)


def _with_month_end(df: DataFrame, start: str) -> DataFrame:
    first = F.lit(_dt.date.fromisoformat(start + "-01"))
    return df.withColumn("month_end", F.last_day(F.add_months(first, F.col("_m")))).drop("_m")


def headcount_by_month(hr: HRTables, start: str = "2016-01", end: str = "2026-06") -> DataFrame:
    """Month-end headcount per department from live assignment spells of live
    employees in force on each month's last day."""
    months = len(month_ends(start, end))
    emp = hr.employees.where(is_live()).select("emp_no")
    spells = hr.dept_emp.where(is_live()).select("emp_no", "dept_no", "from_date", "to_date").join(
        emp, "emp_no", "left_semi"
    )
    people = merge_ranges(covered_month_range(spells, start, end), ["dept_no", "emp_no"])
    series = coverage_series(people, ["dept_no"], F.lit(1).cast("long"), months, "headcount")
    return _with_month_end(series, start).select("month_end", "dept_no", F.col("headcount").cast("long"))


def _month_ends_values(start: str, end: str) -> str:
    return ", ".join(f"(DATE '{d}')" for d in month_ends(start, end))


HEADCOUNT_BY_MONTH_SQL = f"""
WITH m(d) AS (VALUES {_month_ends_values('2016-01', '2026-06')})
SELECT m.d AS month_end, a.dept_no, CAST(count(DISTINCT a.emp_no) AS BIGINT) AS headcount
FROM dept_emp a JOIN employees e ON e.emp_no = a.emp_no AND NOT e.is_deleted
JOIN m ON a.from_date <= m.d AND m.d <= a.to_date
WHERE NOT a.is_deleted GROUP BY m.d, a.dept_no
"""


def monthly_payroll(hr: HRTables, start: str = "2016-01", end: str = "2026-06") -> DataFrame:
    """Month-end pay in force by currency: paid people and summed salary
    (overlapping spells of one person both count)."""
    months = len(month_ends(start, end))
    emp = hr.employees.where(is_live()).select("emp_no")
    spells = hr.salaries.where(is_live()).select("emp_no", "currency", "salary", "from_date", "to_date").join(
        emp, "emp_no", "left_semi"
    )
    ranged = covered_month_range(spells, start, end)
    people = coverage_series(
        merge_ranges(ranged, ["currency", "emp_no"]), ["currency"], F.lit(1).cast("long"), months, "paid_employees"
    )
    money = coverage_series(ranged, ["currency"], F.col("salary").cast("decimal(22,2)"), months, "total_salary")
    series = people.join(money, ["currency", "_m"], "left")
    return _with_month_end(series, start).select(
        "month_end", "currency", F.col("paid_employees").cast("long"), F.col("total_salary").cast("decimal(22,2)")
    )


MONTHLY_PAYROLL_SQL = f"""
WITH m(d) AS (VALUES {_month_ends_values('2016-01', '2026-06')})
SELECT m.d AS month_end, s.currency, CAST(count(DISTINCT s.emp_no) AS BIGINT) AS paid_employees,
  CAST(sum(s.salary) AS DECIMAL(22,2)) AS total_salary
FROM salaries s JOIN employees e ON e.emp_no = s.emp_no AND NOT e.is_deleted
JOIN m ON s.from_date <= m.d AND m.d <= s.to_date
WHERE NOT s.is_deleted GROUP BY m.d, s.currency
"""


def department_transfers(hr: HRTables) -> DataFrame:
    """Moves between departments per year: a live spell whose department
    differs from the employee's previous live spell (by start, then id)."""
    w = Window.partitionBy("emp_no").orderBy("from_date", "id")
    spells = hr.dept_emp.where(is_live()).select(
        "emp_no", "dept_no", "from_date", F.lag("dept_no").over(w).alias("from_dept")
    )
    moves = spells.where(F.col("from_dept").isNotNull() & (F.col("from_dept") != F.col("dept_no")))
    return moves.groupBy(F.year("from_date").cast("int").alias("year"), "from_dept", F.col("dept_no").alias("to_dept")).agg(
        F.count(F.lit(1)).alias("transfers")
    )


DEPARTMENT_TRANSFERS_SQL = """
WITH s AS (SELECT emp_no, dept_no, from_date, lag(dept_no) OVER (PARTITION BY emp_no ORDER BY from_date, id) AS from_dept
  FROM dept_emp WHERE NOT is_deleted)
SELECT CAST(year(from_date) AS INTEGER) AS year, from_dept, dept_no AS to_dept, count(*) AS transfers
FROM s WHERE from_dept IS NOT NULL AND from_dept <> dept_no GROUP BY 1, 2, 3
"""



# --------------------------------------------------------------- pay equity

def pay_equity_by_title(hr: HRTables) -> DataFrame:
    """Per current title: active women and men holding it with current pay,
    their mean and exact median pay, and the gap of the women's mean below the
    men's as a percentage of the men's mean (NULL unless both are present).

    Rows are (active employee, current title, current pay spell); the exact
    medians use distributed positions, so a title held by a large share of
    staff is split across tasks."""
    from staffline.functions.core import mean_of, ratio_half_up
    from staffline.operators.ranking import exact_median

    emp = hr.employees.where(is_active() & F.col("gender").isin("F", "M")).select("emp_no", "gender")
    titles = hr.titles.where(is_current()).select("emp_no", "title")
    pay = hr.salaries.where(is_current()).select("emp_no", "salary")
    rows = emp.join(titles, "emp_no").join(pay, "emp_no")
    stats = rows.groupBy("title").agg(
        *[F.count(F.when(F.col("gender") == g, 1)).alias(f"{g.lower()}_count") for g in ("F", "M")],
        *[F.sum(F.when(F.col("gender") == g, F.col("salary"))).alias(f"_t{g}") for g in ("F", "M")],
    )
    med = exact_median(rows.select("title", "gender", (F.col("salary") * 100).alias("c")), ["title", "gender"], "c")
    med = med.groupBy("title").agg(
        *[F.max(F.when(F.col("gender") == g, F.round(F.col("median"), 0))).alias(f"_m{g}") for g in ("F", "M")]
    )
    out = stats.join(med, "title", "left")
    mean = {g: mean_of(F.col(f"_t{g}"), F.col(f"{g.lower()}_count")) for g in ("F", "M")}
    medc = {g: (F.col(f"_m{g}").cast("decimal(38,0)") / 100).cast("decimal(16,2)") for g in ("F", "M")}
    gap = ratio_half_up((mean["M"] - mean["F"]) * 100, mean["M"], precision=12)
    return out.select(
        "title", F.col("f_count").cast("long"), F.col("m_count").cast("long"),
        mean["F"].alias("f_avg_salary"), mean["M"].alias("m_avg_salary"),
        medc["F"].alias("f_median_salary"), medc["M"].alias("m_median_salary"),
        F.when(mean["F"].isNotNull() & mean["M"].isNotNull(), gap).alias("gap_pct"),
    )


PAY_EQUITY_BY_TITLE_SQL = f"""
WITH r AS (SELECT t.title, e.gender, s.salary FROM employees e
  JOIN titles t ON t.emp_no = e.emp_no AND NOT t.is_deleted AND t.to_date = {OPEN_SQL}
  JOIN salaries s ON s.emp_no = e.emp_no AND NOT s.is_deleted AND s.to_date = {OPEN_SQL}
  WHERE NOT e.is_deleted AND e.status = 'Active' AND e.gender IN ('F', 'M')),
g AS (SELECT title,
  count(CASE WHEN gender = 'F' THEN 1 END) AS f_count, count(CASE WHEN gender = 'M' THEN 1 END) AS m_count,
  {mean_sql("CASE WHEN gender = 'F' THEN salary END")} AS f_avg_salary,
  {mean_sql("CASE WHEN gender = 'M' THEN salary END")} AS m_avg_salary,
  CAST(round(median(CASE WHEN gender = 'F' THEN CAST(salary * 100 AS DOUBLE) END)) / 100 AS DECIMAL(16,2)) AS f_median_salary,
  CAST(round(median(CASE WHEN gender = 'M' THEN CAST(salary * 100 AS DOUBLE) END)) / 100 AS DECIMAL(16,2)) AS m_median_salary
  FROM r GROUP BY title)
SELECT *, CASE WHEN f_avg_salary IS NULL OR m_avg_salary IS NULL THEN NULL
  ELSE {ratio_sql('(m_avg_salary - f_avg_salary) * 100', 'm_avg_salary', precision=12)} END AS gap_pct
FROM g
"""


def manager_spans(hr: HRTables) -> DataFrame:
    """Per live department: its manager (``manager_emp_no``), whether that
    names a live active employee, the manager's current department, and the
    department's distinct current assignees (the manager's span)."""
    depts = F.broadcast(hr.departments.where(is_live()).select("dept_no", "dept_name", "manager_emp_no"))
    staff = hr.dept_emp.where(is_current()).groupBy("dept_no").agg(F.count_distinct("emp_no").alias("span"))
    emp = hr.employees.select(
        F.col("emp_no").alias("manager_emp_no"), F.concat_ws(" ", "first_name", "last_name").alias("manager_name"),
        is_active().alias("manager_active"),
    )
    home = hr.dept_emp.where(is_current()).groupBy("emp_no").agg(
        F.min_by("dept_no", F.struct(F.datediff(F.lit(_dt.date(9999, 12, 31)), "from_date"), F.col("dept_no")))
        .alias("manager_dept_no")
    ).withColumnRenamed("emp_no", "manager_emp_no")
    rows = depts.join(staff, "dept_no", "left").join(emp, "manager_emp_no", "left").join(home, "manager_emp_no", "left")
    return rows.select(
        "dept_no", "dept_name", "manager_emp_no", "manager_name",
        F.coalesce(F.col("manager_active"), F.lit(False)).alias("manager_active"),
        "manager_dept_no", F.coalesce(F.col("span"), F.lit(0)).cast("long").alias("span"),
    )


MANAGER_SPANS_SQL = f"""
WITH s AS (SELECT dept_no, count(DISTINCT emp_no) AS span FROM dept_emp WHERE NOT is_deleted AND to_date = {OPEN_SQL}
  GROUP BY dept_no),
h AS (SELECT emp_no, dept_no FROM (SELECT emp_no, dept_no, row_number() OVER (PARTITION BY emp_no
  ORDER BY from_date DESC, dept_no) AS rn FROM dept_emp WHERE NOT is_deleted AND to_date = {OPEN_SQL}) WHERE rn = 1)
SELECT d.dept_no, d.dept_name, d.manager_emp_no,
  CASE WHEN e.emp_no IS NOT NULL THEN concat_ws(' ', e.first_name, e.last_name) END AS manager_name,
  coalesce(NOT e.is_deleted AND e.status = 'Active', false) AS manager_active, h.dept_no AS manager_dept_no,
  CAST(coalesce(s.span, 0) AS BIGINT) AS span
FROM departments d LEFT JOIN s USING (dept_no) LEFT JOIN employees e ON e.emp_no = d.manager_emp_no
LEFT JOIN h ON h.emp_no = d.manager_emp_no
WHERE NOT d.is_deleted
"""


def department_flows(hr: HRTables, start: str = "2016-01", end: str = "2026-06") -> DataFrame:
    """Per department and month: people in it at the previous and at this
    month end (live assignment spells of live employees in force on the last
    day), joiners and leavers between the two, and how many of those came from
    or went to another department. closing = opening + joiners - leavers."""
    y, m = (int(x) for x in start.split("-"))
    before = f"{y - 1}-12" if m == 1 else f"{y}-{m - 1:02d}"
    months = len(month_ends(before, end))
    emp = hr.employees.where(is_live()).select("emp_no")
    spells = hr.dept_emp.where(is_live()).select("emp_no", "dept_no", "from_date", "to_date").join(
        emp, "emp_no", "left_semi")
    stays = merge_ranges(covered_month_range(spells, before, end), ["dept_no", "emp_no"], adjacent=True)
    level = coverage_series(stays, ["dept_no"], F.lit(1).cast("long"), months, "closing")
    # Index 0 is the month before the span, so month m opens with level m - 1.
    opening = level.select("dept_no", (F.col("_m") + 1).alias("_m"), F.col("closing").alias("opening"))
    joins = stays.where(F.col("_i1") > 0).select("dept_no", "emp_no", F.col("_i1").alias("_m"))
    leaves = stays.where(F.col("_i2") < months - 1).select("dept_no", "emp_no", (F.col("_i2") + 1).alias("_m"))
    # Membership anywhere at a month end, to tell transfers from hires and exits.
    anywhere = stays.select(F.col("emp_no").alias("_e"), F.col("dept_no").alias("_d"), F.col("_i1").alias("_a"),
                            F.col("_i2").alias("_b"))

    def elsewhere(moves: DataFrame, at: Column) -> DataFrame:
        hit = moves.join(anywhere, (F.col("_e") == F.col("emp_no")) & (F.col("_d") != F.col("dept_no"))
                         & (F.col("_a") <= at) & (at <= F.col("_b")), "left_semi")
        return hit.groupBy("dept_no", "_m").agg(F.count(F.lit(1)).alias("n"))

    t_in = elsewhere(joins, F.col("_m") - 1).withColumnRenamed("n", "transfers_in")
    t_out = elsewhere(leaves, F.col("_m")).withColumnRenamed("n", "transfers_out")
    j = joins.groupBy("dept_no", "_m").agg(F.count(F.lit(1)).alias("joiners"))
    lv = leaves.groupBy("dept_no", "_m").agg(F.count(F.lit(1)).alias("leavers"))
    keys = ["dept_no", "_m"]
    rows = (level.join(opening, keys, "full_outer").join(j, keys, "full_outer").join(lv, keys, "full_outer")
            .join(t_in, keys, "left").join(t_out, keys, "left")
            .where((F.col("_m") >= 1) & (F.col("_m") <= months - 1)))
    counts = ["opening", "joiners", "leavers", "closing", "transfers_in", "transfers_out"]
    return _with_month_end(rows.fillna(0, subset=counts), before).select(
        "month_end", "dept_no", *[F.col(c).cast("long").alias(c) for c in counts])


def _department_flows_sql(start: str = "2016-01", end: str = "2026-06") -> str:
    y, m = (int(x) for x in start.split("-"))
    before = f"{y - 1}-12" if m == 1 else f"{y}-{m - 1:02d}"
    ends = month_ends(before, end)
    values = ", ".join(f"({i}, DATE '{d}')" for i, d in enumerate(ends))
    return f"""
WITH m(i, d) AS (VALUES {values}),
s AS (SELECT a.emp_no, a.dept_no, a.from_date, a.to_date FROM dept_emp a
  JOIN employees e ON e.emp_no = a.emp_no AND NOT e.is_deleted WHERE NOT a.is_deleted),
inn AS (SELECT DISTINCT m.i, s.dept_no, s.emp_no FROM s JOIN m ON s.from_date <= m.d AND m.d <= s.to_date),
pairs AS (SELECT m.i, d.dept_no FROM m CROSS JOIN (SELECT DISTINCT dept_no FROM inn) d WHERE m.i >= 1),
c AS (SELECT p.i, p.dept_no,
  (SELECT count(*) FROM inn x WHERE x.i = p.i - 1 AND x.dept_no = p.dept_no) AS opening,
  (SELECT count(*) FROM inn x WHERE x.i = p.i AND x.dept_no = p.dept_no
     AND NOT EXISTS (SELECT 1 FROM inn y WHERE y.i = p.i - 1 AND y.dept_no = p.dept_no AND y.emp_no = x.emp_no)) AS joiners,
  (SELECT count(*) FROM inn x WHERE x.i = p.i - 1 AND x.dept_no = p.dept_no
     AND NOT EXISTS (SELECT 1 FROM inn y WHERE y.i = p.i AND y.dept_no = p.dept_no AND y.emp_no = x.emp_no)) AS leavers,
  (SELECT count(*) FROM inn x WHERE x.i = p.i AND x.dept_no = p.dept_no) AS closing,
  (SELECT count(*) FROM inn x WHERE x.i = p.i AND x.dept_no = p.dept_no
     AND NOT EXISTS (SELECT 1 FROM inn y WHERE y.i = p.i - 1 AND y.dept_no = p.dept_no AND y.emp_no = x.emp_no)
     AND EXISTS (SELECT 1 FROM inn z WHERE z.i = p.i - 1 AND z.dept_no <> p.dept_no AND z.emp_no = x.emp_no)) AS transfers_in,
  (SELECT count(*) FROM inn x WHERE x.i = p.i - 1 AND x.dept_no = p.dept_no
     AND NOT EXISTS (SELECT 1 FROM inn y WHERE y.i = p.i AND y.dept_no = p.dept_no AND y.emp_no = x.emp_no)
     AND EXISTS (SELECT 1 FROM inn z WHERE z.i = p.i AND z.dept_no <> p.dept_no AND z.emp_no = x.emp_no)) AS transfers_out
  FROM pairs p)
SELECT m.d AS month_end, c.dept_no, opening, joiners, leavers, closing, transfers_in, transfers_out
FROM c JOIN m USING (i) WHERE opening + joiners + leavers + closing > 0
"""


DEPARTMENT_FLOWS_SQL = _department_flows_sql()


def salary_band_history(hr: HRTables, start: str = "2016-01", end: str = "2026-06") -> DataFrame:
    """Per month end and pay band (the six bands of the pay distribution):
    live employees with a live pay spell in force on that day whose salary
    falls in the band. A person with overlapping spells in two bands counts
    in both; currency is not converted."""
    from staffline.plans.pay import PAY_BANDS

    band = F.lit(PAY_BANDS[0][0])
    for label, lo in PAY_BANDS[1:]:
        band = F.when(F.col("salary") >= F.lit(lo), F.lit(label)).otherwise(band)
    months = len(month_ends(start, end))
    emp = hr.employees.where(is_live()).select("emp_no")
    spells = hr.salaries.where(is_live()).select("emp_no", band.alias("salary_range"), "from_date", "to_date").join(
        emp, "emp_no", "left_semi")
    people = merge_ranges(covered_month_range(spells, start, end), ["salary_range", "emp_no"])
    series = coverage_series(people, ["salary_range"], F.lit(1).cast("long"), months, "people")
    return _with_month_end(series, start).select("month_end", "salary_range", F.col("people").cast("long"))


SALARY_BAND_HISTORY_SQL = f"""
WITH m(d) AS (VALUES {_month_ends_values('2016-01', '2026-06')})
SELECT m.d AS month_end, CASE WHEN s.salary >= 150000 THEN '> $150,000' WHEN s.salary >= 100000 THEN '$100,000 - $150,000'
  WHEN s.salary >= 80000 THEN '$80,000 - $100,000' WHEN s.salary >= 60000 THEN '$60,000 - $80,000'
  WHEN s.salary >= 40000 THEN '$40,000 - $60,000' ELSE '< $40,000' END AS salary_range,
  CAST(count(DISTINCT s.emp_no) AS BIGINT) AS people
FROM salaries s JOIN employees e ON e.emp_no = s.emp_no AND NOT e.is_deleted
JOIN m ON s.from_date <= m.d AND m.d <= s.to_date
WHERE NOT s.is_deleted GROUP BY 1, 2
"""
