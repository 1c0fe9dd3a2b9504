"""Approximate pay quantiles for banding at scale without a full sort.

``percentile_approx`` keeps a fixed-size quantile sketch per group and
merges sketches map-side, so a hot department costs no more memory than a
small one. ``accuracy`` 10,000 bounds the rank error near 1/10,000 of n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffline.functions.core import is_current, is_live
from staffline.sources.tables import HRTables

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_pay_deciles(hr: HRTables, accuracy: int = 10_000) -> DataFrame:
    """Approximate decile boundaries 1..9 of all current pay; no rows when
    there is no current pay."""
    pay = hr.salaries.where(is_current()).select(F.col("salary").cast("double").alias("v"))
    q = pay.agg(F.percentile_approx("v", DECILES, accuracy).alias("q"))
    return q.where(F.col("q").isNotNull()).select(
        F.posexplode("q").alias("i", "value")
    ).select((F.col("i") + 1).cast("int").alias("decile"), F.col("value").cast("double"))


def approx_department_median_pay(hr: HRTables, accuracy: int = 10_000) -> DataFrame:
    """Per live department with current assignees who are paid: the number
    of (assignment, pay) values and their approximate median."""
    live = F.broadcast(hr.departments.where(is_live()).select("dept_no"))
    assign = hr.dept_emp.where(is_current()).select("emp_no", "dept_no").join(live, "dept_no", "left_semi")
    pay = hr.salaries.where(is_current()).select("emp_no", F.col("salary").cast("double").alias("v"))
    rows = assign.join(pay, "emp_no")
    return rows.groupBy("dept_no").agg(
        F.count(F.lit(1)).alias("pay_values"), F.percentile_approx("v", 0.5, accuracy).cast("double").alias("approx_median")
    )
