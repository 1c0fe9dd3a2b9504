"""Where people go next: titles that follow a title, and how long a year's hires stay."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.core import DEFAULT_AS_OF, date_lit, is_active, is_live, is_open, pct_half_up
from staffline.functions.sqltext import pct_sql
from staffline.sources.tables import HRTables


def next_title_recommendations(hr: HRTables, k: int = 3) -> DataFrame:
    """For each active employee the ``k`` titles that holders of the same title
    most often moved to, without those they ever held.

    Moves are counted per pair of titles first, so employees only meet the few
    titles that follow their own."""
    held = hr.titles.where(is_live()).withColumn("title", F.lower(F.trim("title")))
    previous = F.lag("title").over(Window.partitionBy("emp_no").orderBy("from_date", "id"))
    moves = (held.withColumn("current_title", previous).where("current_title <> title")
             .groupBy("current_title", F.col("title").alias("next_title")).agg(F.count(F.lit(1)).alias("moves")))
    moves = moves.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("current_title")))
    current = (held.groupBy("emp_no").agg(
        F.max_by(F.when(is_open(), F.col("title")), F.when(is_open(), F.struct("from_date", "id"))).alias("current_title"),
        F.collect_set("title").alias("known"))
        .join(hr.employees.where(is_active()).select("emp_no"), "emp_no", "left_semi"))
    rank = F.row_number().over(Window.partitionBy("emp_no").orderBy(F.col("moves").desc(), "next_title"))
    return (current.join(moves, "current_title").where(~F.array_contains("known", F.col("next_title")))
            .withColumn("rank", rank).where(F.col("rank") <= k)
            .select("emp_no", "rank", "current_title", "next_title", "moves", "share"))


NEXT_TITLE_RECOMMENDATIONS_SQL = """
WITH t AS (SELECT emp_no, id, from_date, to_date, lower(trim(title, ' ')) AS title FROM titles WHERE NOT is_deleted),
  l AS (SELECT *, lag(title) OVER (PARTITION BY emp_no ORDER BY from_date, id) AS prev FROM t),
  m AS (SELECT prev AS current_title, title AS next_title, count(*) AS moves FROM l WHERE prev <> title GROUP BY ALL),
  c AS (SELECT emp_no, title AS current_title, row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC, id DESC) AS rn
    FROM t WHERE to_date = DATE '9999-12-31'),
  r AS (SELECT c.emp_no, row_number() OVER (PARTITION BY c.emp_no ORDER BY m.moves DESC, m.next_title) AS rank, m.*,
      m.moves / (SELECT sum(moves) FROM m x WHERE x.current_title = m.current_title) AS share
    FROM c JOIN m USING (current_title) JOIN employees e ON e.emp_no = c.emp_no AND e.status = 'Active' AND NOT e.is_deleted
    WHERE c.rn = 1 AND NOT EXISTS (SELECT 1 FROM t WHERE t.emp_no = c.emp_no AND t.title = m.next_title))
SELECT emp_no, CAST(rank AS INT) AS rank, current_title, next_title, moves, CAST(share AS DOUBLE) AS share FROM r WHERE rank <= 3
"""


def _anniversaries(hired: Column, until: Column) -> Column:
    """How many anniversaries of ``hired`` lie on or before ``until``. That of 29
    February is 28 February in common years."""
    years = F.year(until) - F.year(hired)
    return F.greatest(F.lit(0), years - F.when(F.add_months(hired, years * 12) > until, 1).otherwise(0))


def hire_cohort_retention(employees: DataFrame, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Per hire year and anniversary, how many of those who could reach it by
    ``as_of`` were still employed. People are counted once per hire year and number of
    anniversaries; sums over the higher numbers give each anniversary's people."""
    people = employees.where(is_live() & ~((F.col("status") == "Terminated") & F.col("termination_date").isNull()))
    due = _anniversaries(F.col("hire_date"), date_lit(as_of))
    served = F.when(F.col("termination_date").isNull(), due).otherwise(_anniversaries(F.col("hire_date"), F.col("termination_date")))
    counts = people.select(F.year("hire_date").alias("hire_year"), F.explode(F.array(
        F.struct(due.alias("years"), F.lit(1).alias("due"), F.lit(0).alias("served")),
        F.struct(F.least(due, served).alias("years"), F.lit(0).alias("due"), F.lit(1).alias("served")))).alias("x"))
    counts = counts.select("hire_year", "x.*").groupBy("hire_year", "years").agg(F.sum("due").alias("due"), F.sum("served").alias("served"))
    # A year's anniversaries without own counts belong in the result too.
    every = counts.where("due > 0").groupBy("hire_year").agg(F.max("years").alias("most")).where("most > 0").select(
        "hire_year", F.explode(F.sequence(F.lit(1), F.col("most"))).alias("years"))
    later = Window.partitionBy("hire_year").orderBy(F.col("years").desc())
    filled = counts.where("years > 0").join(every, ["hire_year", "years"], "full_outer").select(
        "hire_year", "years", F.coalesce(F.sum("due").over(later), F.lit(0)).alias("people"),
        F.coalesce(F.sum("served").over(later), F.lit(0)).alias("stayed"))
    return filled.select("hire_year", "years", "people", "stayed",
                         pct_half_up(F.col("stayed"), F.col("people")).cast("decimal(5,2)").alias("retention_pct"))


HIRE_COHORT_RETENTION_SQL = f"""
WITH p AS (SELECT hire_date, termination_date FROM employees
    WHERE NOT is_deleted AND NOT (status = 'Terminated' AND termination_date IS NULL)),
  a AS (SELECT year(hire_date) AS hire_year, CAST(n AS INT) AS years, termination_date,
      CAST(hire_date + to_years(CAST(n AS INT)) AS DATE) AS anniversary FROM p, range(1, 100) r(n))
SELECT hire_year, years, count(*) AS people, count(CASE WHEN termination_date IS NULL OR termination_date >= anniversary THEN 1 END) AS stayed,
  CAST({pct_sql("count(CASE WHEN termination_date IS NULL OR termination_date >= anniversary THEN 1 END)", "count(*)")} AS DECIMAL(5,2)) AS retention_pct
FROM a WHERE anniversary <= DATE '{DEFAULT_AS_OF}' GROUP BY 1, 2
"""
