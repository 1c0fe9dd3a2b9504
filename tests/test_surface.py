import datetime as dt

import pytest

from staffline.jobs import surface as jobs
from staffline.plans import pay, quality, sqlapi
from staffline.sources import snapshot
from staffline.sources.tables import ALL_TABLE_NAMES, load_hr, read_table
from tests.oracle import assert_matches

CASES = [
    ("spell_integrity", quality.SPELL_INTEGRITY_SQL),
    ("sql_scalar_functions", sqlapi.SQL_SCALAR_FUNCTIONS_SQL),
    ("sql_table_functions", pay.TENURE_DISTRIBUTION_SQL),
    ("sql_query", sqlapi.STAFF_SINCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, sql):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, name, sql):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql)


def test_table_functions_equal_dataframe_reports(spark, sf01):
    hr = load_hr(spark, sf01)
    sqlapi.register_table_functions(spark, hr)
    assert sorted(spark.sql("SELECT * FROM department_counts()").collect()) == sorted(
        pay.department_counts(hr).collect())
    assert spark.sql("SELECT * FROM payroll_statistics()").collect() == pay.payroll_statistics(hr).collect()


def test_views_compose_with_sql(spark, sf01):
    sizes = {r.view_name: r.row_count for r in jobs.sql_views(spark, sf01).collect()}
    hr = load_hr(spark, sf01)
    assert sizes["employees"] == hr.employees.count()
    n = spark.sql("WITH a AS (SELECT dept_no FROM current_employees) SELECT count(*) AS n FROM a").first().n
    assert n == sizes["current_employees"]


def test_snapshot_round_trip_and_refusal(spark, sf01, scratch):
    ts = dt.datetime(2026, 7, 1)
    tables = {n: read_table(spark, sf01, n) for n in ALL_TABLE_NAMES}
    manifest = {r.table_name: r for r in snapshot.snapshot_export(tables, scratch, ts).collect()}
    assert {n: manifest[n].row_count for n in tables} == {n: df.count() for n, df in tables.items()}
    _, check = snapshot.snapshot_restore(spark, snapshot.snapshot_folder(scratch, ts))
    assert all(r.matches for r in check.collect())
    assert manifest["login_attempts"].checksum == snapshot.digest(tables["login_attempts"].repartition(3)).first().checksum

    # A made-up snapshot whose only employee is deleted must be refused.
    emp = tables["employees"].limit(1).withColumn("is_deleted", tables["employees"].is_deleted | True)
    other = scratch + "/refused"
    snapshot.snapshot_export({"employees": emp}, other, ts)
    with pytest.raises(snapshot.SnapshotRefused):
        snapshot.snapshot_restore(spark, snapshot.snapshot_folder(other, ts))
