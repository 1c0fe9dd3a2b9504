"""Reports over whole histories: against reference SQL, and day by day on made-up spells."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffline.jobs import activity, views
from staffline.plans import audit, careers, privacy, timeline
from staffline.sources.tables import SCHEMAS, HRTables, load_hr, read_table
from staffline.sources.versions import read_current
from tests.oracle import assert_matches

CASES = [
    (views.annual_pay_statements, timeline.ANNUAL_PAY_STATEMENTS_SQL),
    (views.deidentified_extract, privacy.DEIDENTIFIED_EXTRACT_SQL),
    (views.next_title_recommendations, careers.NEXT_TITLE_RECOMMENDATIONS_SQL),
    (views.hire_cohort_retention, careers.HIRE_COHORT_RETENTION_SQL),
    (activity.retention_sweep, audit.RETENTION_SWEEP_SQL),
    (activity.pay_change_audit, audit.PAY_CHANGE_AUDIT_SQL),
]
OPEN = dt.date(9999, 12, 31)
DAY = dt.timedelta(1)


@pytest.fixture()
def store(spark, scratch):
    spark.conf.set("spark.staffline.store", scratch)
    yield scratch
    spark.conf.unset("spark.staffline.store")


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf01, odd, store, job, sql):
    assert_matches(job(spark, sf01), sf01, sql)
    assert_matches(job(spark, odd), odd, sql)


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def winners(rows, day):
    """The newest of one person's live spells that cover a day."""
    fits = [r for r in rows if not r["is_deleted"] and r["to_date"] is not None and r["from_date"] <= day <= r["to_date"]]
    return max(fits, key=lambda r: (r["from_date"], r["id"]), default=None)


def test_timeline_holds_every_covered_day(spark):
    # Made-up spells of a few weeks that overlap, leave gaps, stay open or end before they start.
    rng = np.random.default_rng(7)
    first = dt.date(2024, 1, 20)
    made = {"dept_emp": [], "titles": [], "salaries": []}
    for person in range(30):
        for name, rows in made.items():
            for _ in range(int(rng.integers(0, 5))):
                start = first + DAY * int(rng.integers(0, 60))
                end = [OPEN, None, start + DAY * int(rng.integers(-2, 30)), start + DAY * int(rng.integers(0, 30))][int(rng.integers(0, 4))]
                rows.append({"id": len(rows), "emp_no": person, "from_date": start, "to_date": end, "is_deleted": bool(rng.random() < 0.1),
                             "dept_no": f"d00{rng.integers(1, 3)}", "title": str(rng.choice(["a", "A", "b"])),
                             "salary": Decimal(int(rng.integers(1, 3))), "currency": str(rng.choice(["USD", "EUR"]))})
    frames = {name: table(spark, name, rows) for name, rows in made.items()}
    hr = HRTables(table(spark, "employees", []), table(spark, "departments", []), frames["salaries"], frames["dept_emp"], frames["titles"])
    # An open end can't be collected as a day after it, but its own date can.
    got = timeline.employee_timeline(hr).orderBy("emp_no", "valid_from").collect()
    days, horizon = {}, first + DAY * 120
    for before, row in zip([None, *got], got):
        if before is not None and before.emp_no == row.emp_no:
            assert before.valid_to < row.valid_from
            assert before.valid_to + DAY < row.valid_from or before[3:] != row[3:]
        day = row.valid_from
        while day <= min(row.valid_to, horizon):
            days[row.emp_no, day] = row[3:]
            day += DAY
    want = {}
    for person in range(30):
        own = {name: [r for r in rows if r["emp_no"] == person] for name, rows in made.items()}
        for n in range(121):
            day = first + DAY * n
            work, job, pay = (winners(own[name], day) for name in made)
            if work or job or pay:
                want[person, day] = (work and work["dept_no"], job and job["title"], pay and pay["salary"], pay and pay["currency"])
    assert days == want


def test_timeline_is_stored(spark, sf001, store):
    rows = views.employee_timeline(spark, sf001)
    assert sorted(rows.collect(), key=str) == sorted(read_current(spark, f"{store}/reports", "employee_timeline").collect(), key=str)


def test_full_year_earns_the_salary(spark):
    person = {"emp_no": 1, "first_name": "Ann", "middle_name": "B.", "last_name": "Cole", "is_deleted": False}
    spell = {"id": 1, "emp_no": 1, "salary": Decimal("50000.01"), "currency": "USD", "from_date": dt.date(2023, 7, 1), "to_date": OPEN, "is_deleted": False}
    empty = {n: table(spark, n, []) for n in ("departments", "dept_emp", "titles")}
    hr = HRTables(table(spark, "employees", [person]), empty["departments"], table(spark, "salaries", [spell]), empty["dept_emp"], empty["titles"])
    got = {r.year: r for r in timeline.annual_pay_statements(hr, "2025-12-31").collect()}
    assert [got[y].paid_days for y in (2023, 2024, 2025)] == [184, 366, 365]
    assert got[2024].base_pay == got[2025].total_pay == Decimal("50000.01")
    assert got[2024].full_name == "Ann B. Cole"


def test_extract_singles_nobody_out(spark, sf01):
    rows = privacy.deidentified_extract(load_hr(spark, sf01), k=7)
    shown = rows.groupBy("level", "dept_no", "gender", "birth_decade").count()
    assert shown.agg(F.min("count")).first()[0] >= 7


def test_second_sweep_purges_nothing(spark, sf01):
    tables = {name: read_table(spark, sf01, name) for name, _, _ in audit.RETENTION_RULES}
    rules = [*audit.RETENTION_RULES, ("api_keys", "created_at", 18)]
    kept, first = audit.retention_sweep(tables, rules)
    assert all(r.purged > 0 for r in first.collect())
    assert all(r.purged == 0 for r in audit.retention_sweep(kept, rules)[1].collect())
