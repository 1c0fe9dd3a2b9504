"""Extracts for people who may not learn who is in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.core import div_half_up, is_active, is_current
from staffline.sources.tables import HRTables

#: What each level still shows. The more is hidden, the more people look alike.
LEVELS = (("dept_no", "gender", "birth_decade"), ("dept_no", "gender"), ("gender",), ())


def deidentified_extract(hr: HRTables, k: int = 5) -> DataFrame:
    """Pay of active employees, each shown with department, gender and decade of
    birth only as far as at least ``k`` of them look alike.

    People are released at the first level where enough of those still waiting share
    what is shown; who never gets company is left out. The levels are worked out on counts per combination,
    so people are only counted once and then joined to their combination's level."""
    newest = lambda df, value: df.where(is_current()).groupBy("emp_no").agg(
        F.max_by(value, F.struct("from_date", "id")).alias(value))
    people = (hr.employees.where(is_active()).select("emp_no", "gender", (F.floor(F.year("birth_date") / 10) * 10).cast("int").alias("birth_decade"))
              .join(newest(hr.dept_emp, "dept_no"), "emp_no", "left").join(newest(hr.salaries, "salary"), "emp_no", "left"))
    keys = LEVELS[0]
    kinds = people.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).withColumn("level", F.lit(None).cast("int"))
    for level, shown in enumerate(LEVELS):
        waiting = F.sum(F.when(F.col("level").isNull(), F.col("n"))).over(Window.partitionBy(*(shown or [F.lit(0)])))
        kinds = kinds.withColumn("level", F.coalesce("level", F.when(waiting >= k, level)))
    released = kinds.where("level is not null").select("level", *[F.col(c).alias(f"_{c}") for c in keys])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    hidden = lambda c: F.when(F.col("level").isin([n for n, shown in enumerate(LEVELS) if c in shown]), F.col(c)).alias(c)
    thousands = div_half_up((F.col("salary") * 100).cast("decimal(20,0)"), 100_000) * 1000
    return people.join(released, same).select("level", *[hidden(c) for c in keys], thousands.cast("long").alias("salary"))


def _level_sql(level: int, shown: str, before: str) -> str:
    own = ", ".join(f"CASE WHEN '{c}' IN ({shown}) THEN {c} END AS {c}" for c in LEVELS[0])
    part = ", ".join(LEVELS[level]) or "1"
    return f"""c{level} AS (SELECT *, count(*) OVER (PARTITION BY {part}) AS n{level} FROM {before}),
  r{level} AS (SELECT {level} AS level, {own}, salary FROM c{level} WHERE n{level} >= 5),
  w{level} AS (SELECT emp_no, dept_no, gender, birth_decade, salary FROM c{level} WHERE n{level} < 5)"""


DEIDENTIFIED_EXTRACT_SQL = """
WITH d AS (SELECT emp_no, arg_max(dept_no, (from_date, id)) AS dept_no FROM dept_emp WHERE NOT is_deleted AND to_date = DATE '9999-12-31' GROUP BY 1),
  s AS (SELECT emp_no, arg_max(salary, (from_date, id)) AS salary FROM salaries WHERE NOT is_deleted AND to_date = DATE '9999-12-31' GROUP BY 1),
  p AS (SELECT emp_no, dept_no, gender, CAST(year(birth_date) // 10 * 10 AS INT) AS birth_decade, CAST(round(salary / 1000) * 1000 AS BIGINT) AS salary
    FROM employees e LEFT JOIN d USING (emp_no) LEFT JOIN s USING (emp_no) WHERE status = 'Active' AND NOT is_deleted),
  """ + ",\n  ".join(_level_sql(n, ", ".join(f"'{c}'" for c in (*shown, "")), f"w{n - 1}" if n else "p") for n, shown in enumerate(LEVELS)) + """
SELECT * FROM r0 UNION ALL SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3
"""
