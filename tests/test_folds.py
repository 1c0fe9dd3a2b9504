"""Ordered change checks against plain-Python replays, and hand-made cases."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from staffline.jobs import changes as jobs
from staffline.plans import changes
from tests.oracle import assert_matches, duck_rows

OPEN = dt.date(9999, 12, 31)


def _requests(folder, table):
    rows = duckdb.sql(f"SELECT DISTINCT seq, payload FROM '{folder}/change_requests.parquet' "
                      f"WHERE target_table = '{table}' AND upper(op) = 'INSERT' ORDER BY seq").fetchall()
    out = []
    for seq, payload in rows:
        try:
            body = json.loads(payload) if payload is not None else None
        except ValueError:
            body = None
        if isinstance(body, dict):
            out.append((seq, body))
    return out


def _int(v):
    if v is None:
        return None
    s = str(v).strip()
    return int(s) if re.fullmatch(r"[+-]?[0-9]+", s) else None


def _date(v):
    if not isinstance(v, str) or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def _amount(v):
    if v is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", str(v)):
        return None
    return Decimal(str(v))


def brute_salary_change(folder):
    stored = {}
    for emp, frm, sal in duckdb.sql(
        f"SELECT emp_no, from_date, salary FROM '{folder}/salaries.parquet' WHERE NOT is_deleted"
    ).fetchall():
        if emp not in stored or frm > stored[emp][0]:
            stored[emp] = (frm, sal)
    out = {}
    for seq, b in _requests(folder, "salaries"):
        emp, sal, frm = _int(b.get("emp_no")), _amount(b.get("salary")), _date(b.get("from_date"))
        if emp is None or sal is None or frm is None:
            continue
        prev = stored.get(emp)
        if prev is None:
            out[seq] = (emp, None, None, True, None)
            stored[emp] = (frm, sal)
            continue
        pct = (100 * (sal - prev[1]) / prev[1]).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        reason = "increase" if pct > 30 else ("decrease" if sal < prev[1] * Decimal("0.5") else None)
        out[seq] = (emp, prev[1].quantize(Decimal("0.01")), pct, reason is None, reason)
        if reason is None and frm >= prev[0]:
            stored[emp] = (frm, sal)
    return out


def brute_overlap(folder, table):
    spells = {}
    for emp, f, t in duckdb.sql(
        f"SELECT emp_no, from_date, to_date FROM '{folder}/{table}.parquet' WHERE NOT is_deleted"
    ).fetchall():
        spells.setdefault(emp, []).append((f, t))
    accepted, out = {}, {}
    for seq, b in _requests(folder, table):
        emp, f = _int(b.get("emp_no")), _date(b.get("from_date"))
        if emp is None or f is None:
            continue
        t = _date(b.get("to_date")) or OPEN
        n = sum(1 for a, z in spells.get(emp, []) + accepted.get(emp, []) if a <= t and f <= z)
        if n == 0:
            accepted.setdefault(emp, []).append((f, t))
        out[seq] = (emp, n, n == 0)
    return out


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_salary_change_equals_replay(spark, request, where):
    folder = request.getfixturevalue(where)
    got = {r.seq: (r.emp_no, r.previous_salary, r.pct, r.accepted, r.reason)
           for r in jobs.validate_salary_change(spark, folder).collect()}
    assert got == brute_salary_change(folder)


@pytest.mark.parametrize("where", ["sf01", "odd"])
@pytest.mark.parametrize("table", ["dept_emp", "salaries"])
def test_overlap_equals_replay(spark, request, where, table):
    folder = request.getfixturevalue(where)
    job = jobs.validate_assignment_overlap if table == "dept_emp" else jobs.validate_salary_overlap
    got = {r.seq: (r.emp_no, r.overlaps, r.accepted) for r in job(spark, folder).collect()}
    assert got == brute_overlap(folder, table)


def _feed(spark, rows):
    """Made-up change requests: (seq, target_table, op, record_key, payload dict or text)."""
    data = [(s, 1, dt.datetime(2026, 1, 1), t, op, k, [], p if isinstance(p, str) or p is None else json.dumps(p), None)
            for s, t, op, k, p in rows]
    return spark.createDataFrame(
        data, "seq long, batch_id long, received_at timestamp_ntz, target_table string, op string, record_key string, "
        "set_fields array<string>, payload string, requested_by long")


def _salaries(spark, rows):
    """Made-up stored pay spells: (id, emp_no, salary, from, to)."""
    data = [(i, e, Decimal(s), f, t, False) for i, e, s, f, t in rows]
    return spark.createDataFrame(data, "id long, emp_no long, salary decimal(12,2), from_date date, to_date date, "
                                       "is_deleted boolean")


def test_insert_rows_match_reference_except_uuid(spark, sf01, scratch):
    spark.conf.set("spark.staffline.store", scratch)
    try:
        df = jobs.insert_rows(spark, sf01)
        uuids = [r.uuid for r in df.collect()]
        assert len(set(uuids)) == len(uuids)
        assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", u) for u in uuids)
        assert_matches(df.drop("uuid"), sf01, changes.INSERT_ROWS_WITHOUT_UUID_SQL)
    finally:
        spark.conf.unset("spark.staffline.store")


def test_audit_images_hold_every_column(spark, sf01, scratch):
    spark.conf.set("spark.staffline.store", scratch)
    try:
        rows = jobs.audit_changes(spark, sf01).collect()
    finally:
        spark.conf.unset("spark.staffline.store")
    patched = {r.emp_no: r for r in jobs.patch_rows(spark, sf01).collect()}
    assert rows and all(r.action == "UPDATE" for r in rows)
    cols, _ = duck_rows(sf01, "SELECT * FROM employees LIMIT 0")
    for r in rows:
        old, new = json.loads(r.old_values), json.loads(r.new_values)
        assert list(old) == cols and list(new) == cols and old != new
        if int(r.record_id) in patched and not new["is_deleted"]:
            assert new["status"] == patched[int(r.record_id)].status
