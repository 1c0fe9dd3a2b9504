"""Hand-computed cases on small made-up tables (all rows below are invented
for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from staffline.functions.core import age_years, years_of_service
from staffline.plans import pay, stored, views
from staffline.sources.tables import SCHEMAS, HRTables

OPEN = dt.date(9999, 12, 31)
TS = dt.datetime(2020, 1, 1)


def table(spark, name, rows):
    schema = SCHEMAS[name]
    defaults = {"is_deleted": False, "version": 1, "created_at": TS, "updated_at": TS, "uuid": "u"}
    data = [tuple(r.get(f.name, defaults.get(f.name)) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def hr(spark, employees=(), departments=(), salaries=(), dept_emp=(), titles=()):
    return HRTables(table(spark, "employees", employees), table(spark, "departments", departments),
                    table(spark, "salaries", salaries), table(spark, "dept_emp", dept_emp),
                    table(spark, "titles", titles))


def emp(n, **kw):
    base = {"emp_no": n, "first_name": f"F{n}", "last_name": f"L{n}", "gender": "M", "status": "Active",
            "birth_date": dt.date(1990, 1, 1), "hire_date": dt.date(2020, 1, 1)}
    return {**base, **kw}


def sal(i, n, amount, frm=dt.date(2020, 1, 1), to=OPEN, **kw):
    return {"id": i, "emp_no": n, "salary": Decimal(amount), "currency": "USD", "from_date": frm, "to_date": to, **kw}


def test_leap_day_birthday(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2001, 2, 28)), (dt.date(2000, 2, 29), dt.date(2001, 3, 1))],
                               "b date, a date")
    assert [r.age for r in df.select(age_years(F.col("b"), F.col("a")).alias("age")).collect()] == [0, 1]


def test_service_years_rounding(spark):
    df = spark.createDataFrame([(dt.date(2020, 1, 1), dt.date(2025, 1, 1))], "h date, a date")
    assert df.select(years_of_service(F.col("h"), F.col("a")).alias("y")).first().y == Decimal("5.00")


def test_band_boundaries_and_empty_pay(spark):
    t = hr(spark, employees=[emp(1), emp(2)], salaries=[sal(1, 1, "40000.00"), sal(2, 2, "150000.00")])
    rows = {r.salary_range: (r["count"], r.percentage) for r in pay.salary_distribution(t).collect()}
    assert rows["$40,000 - $60,000"] == (1, Decimal("50.00")) and rows["> $150,000"] == (1, Decimal("50.00"))
    empty = hr(spark, employees=[emp(1)])
    rows = pay.salary_distribution(empty).collect()
    assert len(rows) == 6 and all(r["count"] == 0 and r.percentage == 0 for r in rows)
    stats = pay.salary_statistics(empty).first()
    assert stats.total_employees == 0 and stats.avg_salary is None and stats.median_salary is None


def test_null_pay_ranks_first_in_department(spark):
    emps = [emp(i) for i in range(1, 5)]
    assign = [{"id": i, "emp_no": i, "dept_no": "d001", "from_date": dt.date(2020, 1, 1), "to_date": OPEN,
               "is_primary": True} for i in range(1, 5)]
    pays = [sal(2, 2, "200.00"), sal(3, 3, "200.00"), sal(4, 4, "100.00")]
    t = hr(spark, employees=emps, dept_emp=assign, salaries=pays,
           departments=[{"dept_no": "d001", "dept_name": "X", "is_active": True}])
    ranks = {r.emp_no: r.salary_rank_in_dept for r in stored.employee_summary(t).collect()}
    assert ranks == {1: 1, 2: 2, 3: 2, 4: 4}


def test_equal_pay_tiles_follow_key(spark):
    emps = [emp(i) for i in (7, 8, 9)]
    t = hr(spark, employees=emps, salaries=[sal(i, i, "500.00") for i in (7, 8, 9)])
    tiles = {r.emp_no: r.overall_percentile for r in views.salary_percentiles(t).collect()}
    assert tiles == {7: 1, 8: 2, 9: 3}


def test_two_budget_use_formulas(spark):
    emps = [emp(1), emp(2)]
    assign = [{"id": i, "emp_no": i, "dept_no": "d001", "from_date": dt.date(2020, 1, 1), "to_date": OPEN,
               "is_primary": True} for i in (1, 2)]
    t = hr(spark, employees=emps, dept_emp=assign, salaries=[sal(1, 1, "100.00")],
           departments=[{"dept_no": "d001", "dept_name": "X", "is_active": True, "budget": Decimal("1000.00")}])
    perf = pay.department_performance(t).first()
    st = pay.department_statistics(t).first()
    assert perf.budget_utilization == Decimal("10.00") and st.budget_utilization == Decimal("20.00")


def test_on_leave_counts_in_headcount_not_in_gender(spark):
    emps = [emp(1, status="OnLeave"), emp(2, gender="F")]
    assign = [{"id": i, "emp_no": i, "dept_no": "d001", "from_date": dt.date(2020, 1, 1), "to_date": OPEN,
               "is_primary": True} for i in (1, 2)]
    t = hr(spark, employees=emps, dept_emp=assign,
           departments=[{"dept_no": "d001", "dept_name": "X", "is_active": True}])
    r = views.department_headcount(t).first()
    assert (r.employee_count, r.male_count, r.female_count) == (2, 0, 1)
