"""What held for a person from day to day: the timeline of all histories, and
pay earned by the day."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.core import DEFAULT_AS_OF, as_date, date_lit, div_half_up, full_name, is_live
from staffline.operators.spells import cut, joined
from staffline.sources.tables import HRTables


def employee_timeline(hr: HRTables) -> DataFrame:
    """One row per person and longest run of days on which department, title,
    salary and currency all stay the same. Days that no live spell covers are
    left out, so periods never overlap and hold exactly the covered days."""
    periods = cut({
        "work": (hr.dept_emp.where(is_live()), ["dept_no"]),
        "job": (hr.titles.where(is_live()), ["title"]),
        "pay": (hr.salaries.where(is_live()), ["salary", "currency"]),
    })
    periods = periods.select("emp_no", "valid_from", "valid_to", "work.dept_no", "job.title", "pay.salary", "pay.currency")
    return joined(periods, "emp_no", ["dept_no", "title", "salary", "currency"])


def annual_pay_statements(hr: HRTables, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Pay that each live employee earned per year and currency, up to ``as_of``
    and the last day of employment. A day earns the amount in force divided by the
    days of its year. Sums are exact and rounded once, so a full year at one
    salary gives that salary."""
    people = hr.employees.where(is_live()).select("emp_no", full_name(middle="middle_name").alias("full_name"), "termination_date")
    pay = cut({"pay": (hr.salaries.where(is_live()), ["salary", "bonus", "commission", "currency"])}).select(
        "emp_no", "valid_from", "valid_to", "pay.*")
    last = F.least("valid_to", F.coalesce("termination_date", date_lit(as_of)), date_lit(as_of))
    paid = pay.join(people, "emp_no").withColumn("last", last).where("valid_from <= last")
    by_year = paid.withColumn("year", F.explode(F.sequence(F.year("valid_from"), F.year("last"))))
    first_day, last_day = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31))
    days = F.datediff(F.least("last", last_day), F.greatest("valid_from", first_day)) + 1
    cents = lambda amount: (F.col("days") * amount * 100).cast("decimal(38,0)")
    extra = F.coalesce("bonus", F.lit(0)) + F.coalesce("commission", F.lit(0))
    summed = by_year.withColumn("days", days).groupBy("emp_no", "year", "currency", "full_name").agg(
        F.sum("days").cast("int").alias("paid_days"), F.sum(cents(F.col("salary"))).alias("base"),
        F.sum(cents(F.col("salary") + extra)).alias("total"))
    in_year = F.datediff(last_day, first_day) + 1
    money = lambda c: (div_half_up(F.col(c), in_year).cast("decimal(14,0)") / 100).cast("decimal(14,2)")
    return summed.select("emp_no", "year", "currency", "full_name", "paid_days",
                         money("base").alias("base_pay"), money("total").alias("total_pay"))


#: The same by laying out every paid day.
ANNUAL_PAY_STATEMENTS_SQL = f"""
WITH d AS (SELECT s.*, CAST(unnest(generate_series(from_date, least(to_date, DATE '{DEFAULT_AS_OF}'), INTERVAL 1 DAY)) AS DATE) AS day
    FROM salaries s WHERE NOT is_deleted),
  w AS (SELECT *, row_number() OVER (PARTITION BY emp_no, day ORDER BY from_date DESC, id DESC) AS rn FROM d),
  p AS (SELECT w.emp_no, year(day) AS year, w.currency, e.first_name || ' ' || CASE WHEN coalesce(e.middle_name, '') = '' THEN ''
      ELSE e.middle_name || ' ' END || e.last_name AS full_name, w.salary, coalesce(w.bonus, 0) + coalesce(w.commission, 0) AS extra
    FROM w JOIN employees e ON e.emp_no = w.emp_no AND NOT e.is_deleted
    WHERE rn = 1 AND (e.termination_date IS NULL OR day <= e.termination_date)),
  s AS (SELECT emp_no, year, currency, full_name, count(*) AS paid_days, CAST(sum(salary) * 100 AS HUGEINT) AS base,
      CAST(sum(salary + extra) * 100 AS HUGEINT) AS total, dayofyear(make_date(year, 12, 31)) AS n FROM p GROUP BY ALL)
SELECT emp_no, year, currency, full_name, paid_days,
  CAST(CAST((2 * base + n) // (2 * n) AS DECIMAL(38,0)) / 100 AS DECIMAL(14,2)) AS base_pay,
  CAST(CAST((2 * total + n) // (2 * n) AS DECIMAL(38,0)) / 100 AS DECIMAL(14,2)) AS total_pay FROM s
"""
