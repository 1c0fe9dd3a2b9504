import datetime as dt
import math
import re

import duckdb
import pytest

from staffline.jobs import activity as jobs
from staffline.plans import access, audit, logs
from staffline.sources.tables import read_table
from tests.oracle import assert_matches

CASES = [
    ("permission_review", access.PERMISSION_REVIEW_SQL, False),
    ("role_review", access.ROLE_REVIEW_SQL, False),
    ("credential_status", access.CREDENTIAL_STATUS_SQL, False),
    ("grant_roles_by_name", access.GRANT_ROLES_BY_NAME_SQL, False),
    ("slow_requests", logs.SLOW_REQUESTS_SQL, False),
    ("endpoint_error_rates", logs.ENDPOINT_ERROR_RATES_SQL, False),
    ("login_daily_summary", logs.LOGIN_DAILY_SUMMARY_SQL, False),
    ("audit_activity", audit.AUDIT_ACTIVITY_SQL, False),
    ("audit_latest_images", audit.AUDIT_LATEST_IMAGES_SQL, False),
    ("retention_purge", audit.RETENTION_PURGE_SQL, False),
]


@pytest.fixture()
def store(spark, scratch):
    spark.conf.set("spark.staffline.store", scratch)
    yield scratch
    spark.conf.unset("spark.staffline.store")


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, store, name, sql, ordered):
    assert_matches(getattr(jobs, name)(spark, sf01), sf01, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, store, name, sql, ordered):
    assert_matches(getattr(jobs, name)(spark, odd), odd, sql, ordered=ordered)


def _brute_force_lockouts(folder):
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT u.id, u.username, u.is_active, a.attempted_at, a.password_ok
        FROM (SELECT DISTINCT * FROM read_parquet('{folder}/login_attempts.parquet')) a
        JOIN read_parquet('{folder}/users.parquet') u ON u.username = a.username ORDER BY u.id, a.attempted_at, a.id"""
    ).fetchall()
    out, cur = {}, None
    by_user = {}
    for uid, name, active, ts, ok in rows:
        by_user.setdefault((uid, name, active), []).append((ts, ok))
    for (uid, name, active), events in by_user.items():
        st = access.replay_lockouts(events, active)
        out[uid] = (name, st["attempts"], st["failures"], st["count"], st["locked_until"], st["last_login"],
                    st["lock_events"])
    return out


@pytest.mark.parametrize("folder_fixture", ["sf01", "odd"])
def test_lockout_closed_form_equals_sequential_replay(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = {r.user_id: (r.username, r.attempts, r.failures, r.failed_login_attempts, r.locked_until, r.last_login,
                       r.lock_events) for r in jobs.login_lockouts(spark, folder).collect()}
    assert got == _brute_force_lockouts(folder)


def test_lockout_rules_on_made_up_attempts(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1, 9, 0)
    # Made-up accounts and attempts for the test.
    users = spark.createDataFrame(
        [(1, "ana", True), (2, "ben", True), (3, "cy", False)], "id long, username string, is_active boolean"
    )

    def m(k):
        return t0 + dt.timedelta(minutes=k)

    attempts = [(i, "ana", m(i), False) for i in range(1, 6)] + [(6, "ana", m(15), True)]
    attempts += [(10 + i, "ben", m(i), False) for i in range(1, 6)] + [(20, "ben", m(40), False)]
    attempts += [(30, "cy", m(1), True)]
    df = spark.createDataFrame(attempts, "id long, username string, attempted_at timestamp_ntz, password_ok boolean")
    got = {r.username: r for r in access.login_lockouts(df, users).collect()}
    assert got["ana"].failed_login_attempts == 5 and got["ana"].last_login is None
    assert got["ben"].failed_login_attempts == 6 and got["ben"].locked_until == m(70)
    assert got["cy"].last_login is None


def _rank_ok(values, v, q, tol):
    n = len(values)
    less = sum(1 for x in values if x < v)
    leq = sum(1 for x in values if x <= v)
    return less <= math.ceil((q + tol) * n) and leq >= math.floor((q - tol) * n)


def test_latency_percentiles_within_rank_error(spark, sf01):
    df = jobs.endpoint_latency_percentiles(spark, sf01).collect()
    metrics = read_table(spark, sf01, "performance_metrics")
    rows = logs.response_times(metrics).select(logs.route_of(metrics.endpoint).alias("route"), "metric_value").collect()
    by_route = {}
    for r in rows:
        by_route.setdefault(r.route, []).append(float(r.metric_value))
    assert len(df) == len(by_route)
    for r in df:
        vals = by_route[r.route]
        assert r.requests == len(vals)
        for q, v in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            assert _rank_ok(vals, v, q, 0.01)


def test_pay_deciles_within_rank_error(spark, sf01):
    out = jobs.approx_pay_deciles(spark, sf01).orderBy("decile").collect()
    vals = [float(x[0]) for x in duckdb.sql(
        f"SELECT salary FROM '{sf01}/salaries.parquet' WHERE NOT is_deleted AND to_date = DATE '9999-12-31'").fetchall()]
    assert [r.decile for r in out] == list(range(1, 10))
    assert all(a.value <= b.value for a, b in zip(out, out[1:]))
    for r in out:
        assert _rank_ok(vals, r.value, r.decile / 10, 0.005)


def test_department_median_within_rank_error(spark, sf01):
    out = {r.dept_no: r for r in jobs.approx_department_median_pay(spark, sf01).collect()}
    rows = duckdb.sql(f"""SELECT a.dept_no, s.salary FROM '{sf01}/dept_emp.parquet' a
      JOIN '{sf01}/salaries.parquet' s ON s.emp_no = a.emp_no AND NOT s.is_deleted AND s.to_date = DATE '9999-12-31'
      JOIN '{sf01}/departments.parquet' d ON d.dept_no = a.dept_no AND NOT d.is_deleted
      WHERE NOT a.is_deleted AND a.to_date = DATE '9999-12-31'""").fetchall()
    by = {}
    for d, s in rows:
        by.setdefault(d, []).append(float(s))
    assert set(out) == set(by)
    for d, vals in by.items():
        assert out[d].pay_values == len(vals)
        assert _rank_ok(vals, out[d].approx_median, 0.5, 0.01)


def test_daily_login_names_within_five_percent(spark, sf01):
    out = jobs.approx_daily_login_names(spark, sf01).collect()
    exact = dict(duckdb.sql(
        f"SELECT CAST(attempted_at AS DATE), count(DISTINCT username) FROM '{sf01}/login_attempts.parquet' GROUP BY 1"
    ).fetchall())
    assert len(out) == len(exact)
    for r in out:
        assert abs(r.approx_names - exact[r.day]) <= 0.05 * exact[r.day] and r.approx_names <= r.attempts


def test_daily_names_keep_a_sketch_for_each_day_only(spark):
    rows = [(1, "a", None), (2, "b", dt.datetime(2026, 1, 1)), (2, "b", dt.datetime(2026, 1, 1)), (3, None, dt.datetime(2026, 1, 2))]
    out = logs.approx_daily_login_names(spark.createDataFrame(rows, "id long, username string, attempted_at timestamp_ntz"))
    assert {tuple(r) for r in out.collect()} == {(None, 1, 1), (dt.date(2026, 1, 1), 1, 1), (dt.date(2026, 1, 2), 1, 0)}
    plan = out._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any(re.search(r"keys=\[[^\]]*\bid#", line) for line in sketches)


def test_lockouts_split_path_equals_replay(spark, odd):
    users, attempts = read_table(spark, odd, "users"), read_table(spark, odd, "login_attempts")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = access.login_lockouts(attempts, users, max_rows_per_task=0).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = {r.user_id: (r.username, r.attempts, r.failures, r.failed_login_attempts, r.locked_until, r.last_login,
                       r.lock_events) for r in rows}
    assert got == _brute_force_lockouts(odd)
