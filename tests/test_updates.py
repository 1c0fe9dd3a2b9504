"""Requests that depend on earlier ones, against plain replays of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staffline.functions.core import GENDERS, OPEN_DATE, STATUSES
from staffline.jobs import changes as jobs
from staffline.plans import changes
from staffline.sources.tables import SCHEMAS, read_table
from staffline.sources.versions import read_current

AMOUNT = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")


@pytest.fixture()
def store(spark, scratch):
    spark.conf.set("spark.staffline.store", scratch)
    yield scratch
    spark.conf.unset("spark.staffline.store")


def requests(spark, rows):
    """Made-up requests (seq, table, op, key, payload), one of them delivered twice."""
    made = [(seq, 1, dt.datetime(2026, 1, 1), table, op, key, [], body if body is None or isinstance(body, str) else json.dumps(body), 1)
            for seq, table, op, key, body in rows]
    return spark.createDataFrame([*made, made[0]][::-1], SCHEMAS["change_requests"]).repartition(3)


def body_of(payload):
    try:
        body = json.loads(payload or "")
    except ValueError:
        return None
    return body if isinstance(body, dict) else None


def date(text):
    try:
        return dt.date.fromisoformat(text) if len(text) == 10 else None
    except ValueError:
        return None


def amount(text):
    return Decimal(str(text)) if AMOUNT.fullmatch(str(text)) else None


# ------------------------------------------------------------ updates by rule

def update_failures(reqs, employees, salaries):
    """Replay all updates one by one over whole rows."""
    live = {("employees", r["emp_no"]): dict(r) for r in employees if not r["is_deleted"]}
    live |= {("salaries", r["id"]): dict(r) for r in salaries if not r["is_deleted"]}
    out = {}
    for r in sorted({r.seq: r for r in reqs}.values(), key=lambda r: r.seq):
        if r.op.upper() != "UPDATE" or r.target_table not in ("employees", "salaries"):
            continue
        people, body = r.target_table == "employees", body_of(r.payload)
        dates = ("birth_date", "hire_date", "termination_date") if people else ("from_date", "to_date")
        money = () if people else ("salary", "bonus", "commission")
        new = {}
        for f, v in (body or {}).items():
            new[f] = v if v is None or f not in dates + money else date(v) if f in dates else amount(v)
        if body is None or any(v is None and body[f] is not None for f, v in new.items()):
            out[r.seq] = ["payload"]
            continue
        key = (r.target_table, int(r.record_key) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", r.record_key or "") else None)
        if key not in live:
            out[r.seq] = ["target"]
            continue
        row, failed = live[key] | new, set()
        given = lambda *fields: [f for f in fields if f in new]
        if any(row[f] is None for f in (given("first_name", "last_name", "gender", "status") if people
                                        else given("salary", "currency", "from_date", "to_date"))):
            failed.add("required")
        if people:
            if any(row[f] is not None and not row[f].strip(" ") for f in given("first_name", "last_name")):
                failed.add("blank")
            if any(row[f] is not None and len(row[f]) > 50 for f in given("first_name", "last_name", "middle_name")):
                failed.add("too_long")
            if any(row[f] is not None and row[f] not in fine for f, fine in (("gender", GENDERS), ("status", STATUSES)) if f in new):
                failed.add("domain")
            if new.get("email") is not None and not re.fullmatch(r"[^\s@]+@[^\s@]+\.[^\s@]+", new["email"]):
                failed.add("email")
        elif (any(row[f] is not None and (row[f] < 0 or row[f] != round(row[f], 2) or (f == "salary" and row[f] == 0)) for f in given(*money))
              or (new.get("currency") is not None and len(new["currency"]) != 3)):
            failed.add("pay")
        start, end = ("hire_date", "termination_date") if people else ("from_date", "to_date")
        if given(start, end) and row[start] and row[end] and row[end] < row[start]:
            failed.add("date_order")
        out[r.seq] = sorted(failed)
        if not failed:
            live[key] = row
    return out


# --------------------------------------------------------------- departments


def test_department_job_writes_everything(spark, sf01, store):
    summary = jobs.apply_department_changes(spark, sf01)
    root = f"{store}/tables"
    assert read_current(spark, root, "departments").count() == summary.count()
    trail = read_current(spark, root, "audit_log")
    added = trail.join(read_table(spark, sf01, "audit_log"), "id", "left_anti")
    assert added.count() == summary.agg(F.sum("applied")).first()[0] > 0
    assert added.where("record_id is null or new_values is null").count() == 0
    assert read_current(spark, root, "department_refusals").where("reason is null").count() == 0


# ----------------------------------------------------------------- new spells

def test_new_pay_spells_have_an_end_and_a_currency(spark, sf01, store):
    jobs.insert_rows(spark, sf01)
    stored = read_current(spark, f"{store}/tables", "salaries")
    assert stored.where("to_date is null or currency is null").count() == 0
    asked = requests(spark, [(1, "salaries", "INSERT", None, {"emp_no": 1, "salary": "5.005", "from_date": "2025-01-01", "to_date": None,
                                                              "currency": None, "bonus": None})])
    row = changes.insert_rows(asked, stored).first()
    assert (row.to_date, row.currency, row.bonus, row.commission, row.salary) == (OPEN_DATE, "USD", None, 0, Decimal("5.01"))
