"""Non-default parameters: complements add up, and filtered variants equal
the same report over pre-filtered rows."""

from decimal import Decimal

from pyspark.sql import functions as F

from staffline.functions.core import is_current, is_live
from staffline.plans import listing, lookups, pay, workforce
from staffline.sources.tables import load_hr


def test_pattern_and_its_negation_cover_all_names(spark, sf01):
    hr = load_hr(spark, sf01)
    a = lookups.name_pattern_search(hr, "%a_%").count()
    b = lookups.name_pattern_search(hr, "%a_%", negate=True).count()
    assert a + b == hr.employees.where(F.col("last_name").isNotNull()).count() and a > 0


def test_department_list_and_its_exclusion(spark, sf01):
    hr = load_hr(spark, sf01)
    inside = lookups.department_list_filter(hr).count()
    outside = lookups.department_list_filter(hr, exclude=True).count()
    everyone = lookups.department_list_filter(hr, depts=[], exclude=True).count()
    assert inside + outside == everyone and inside > 0


def test_hire_window_and_its_complement(spark, sf01):
    hr = load_hr(spark, sf01)
    inside = lookups.hires_in_window(hr).count()
    outside = lookups.hires_in_window(hr, outside=True).count()
    assert inside + outside == hr.employees.where(is_live()).count()
    paid = lookups.hires_in_window(hr, min_pay=Decimal("100000")).collect()
    assert all(r.max_current_salary > 100000 for r in paid)


def test_department_filtered_statistics(spark, sf01):
    hr = load_hr(spark, sf01)
    stats = pay.salary_statistics(hr, dept_no="d001").first()
    pairs = hr.salaries.where(is_current()).join(
        hr.dept_emp.where(is_current() & (F.col("dept_no") == "d001")).select("emp_no"), "emp_no")
    assert stats.total_employees == pairs.count()
    history = pay.salary_statistics(hr, dept_no="d001", current_only=False).first()
    assert history.total_employees >= stats.total_employees


def test_gender_mix_within_one_department(spark, sf01):
    hr = load_hr(spark, sf01)
    one = {r.gender: r["count"] for r in workforce.gender_diversity(hr, dept_no="d001").collect()}
    every = {r.gender: r["count"] for r in workforce.gender_diversity_by_department(hr).where(
        F.col("dept_no") == "d001").collect()}
    assert one == every


def test_search_and_status_filters(spark, sf01):
    hr = load_hr(spark, sf01)
    rows = listing.list_employees(hr, status="Active", search="ar", page_size=100).collect()
    assert rows and all(r.status == "Active" for r in rows)
    assert all("ar" in ((r.first_name or "") + (r.last_name or "") + (r.email or "")).lower() for r in rows)
    total = rows[0].total
    pages = [listing.list_employees(hr, status="Active", search="ar", page=p, page_size=7).collect()
             for p in range(1, -(-total // 7) + 1)]
    assert sum(len(p) for p in pages) == total and pages[-1][0].has_next is False
