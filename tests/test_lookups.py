import pytest

from staffline.jobs import lookups as jobs
from staffline.plans import listing, lookups
from staffline.sources.tables import load_hr
from tests.oracle import assert_matches

CASES = [
    ("list_employees", listing.LIST_EMPLOYEES_SQL, True),
    ("list_departments", listing.LIST_DEPARTMENTS_SQL, True),
    ("list_salaries", listing.LIST_SALARIES_SQL, True),
    ("department_roster", listing.DEPARTMENT_ROSTER_SQL, True),
    ("employee_salaries", listing.EMPLOYEE_SALARIES_SQL, True),
    ("employee_lookup", lookups.EMPLOYEE_LOOKUP_SQL, False),
    ("employee_records", lookups.EMPLOYEE_RECORDS_SQL, False),
    ("name_pattern_search", lookups.NAME_PATTERN_SEARCH_SQL, False),
    ("department_list_filter", lookups.DEPARTMENT_LIST_FILTER_SQL, False),
    ("hires_in_window", lookups.HIRES_IN_WINDOW_SQL, False),
    ("employees_missing_contact", lookups.EMPLOYEES_MISSING_CONTACT_SQL, False),
    ("distinct_titles", lookups.DISTINCT_TITLES_SQL, False),
    ("title_group_sizes", lookups.TITLE_GROUP_SIZES_SQL, True),
    ("top_paid_current", lookups.TOP_PAID_CURRENT_SQL, True),
    ("email_domain_counts", lookups.EMAIL_DOMAIN_COUNTS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql, ordered):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql, ordered):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql, ordered=ordered)


def test_deep_page_uses_exact_positions(spark, sf01, monkeypatch):
    from staffline.operators import relational

    hr = load_hr(spark, sf01)
    shallow = [r.asDict() for r in listing.list_salaries(hr, current_only=False, page=7, page_size=13).collect()]
    monkeypatch.setattr(relational, "TOP_K_PAGE_LIMIT", 0)
    deep = [r.asDict() for r in listing.list_salaries(hr, current_only=False, page=7, page_size=13).collect()]
    assert shallow == deep and len(deep) == 13


def test_search_keeps_wildcards_and_ignores_case(spark, sf01):
    hr = load_hr(spark, sf01)
    a = listing.list_employees(hr, search="M_R", page_size=100).collect()
    assert a and all(
        any(c for c in (r.first_name, r.last_name, r.email or "") if __import__("re").search("m.r", c.lower()))
        for r in a
    )
