"""Set-based change processing: inserts with defaults and keys, partial
updates, version stamps, soft and hard deletes, terminations, audit images
and bulk enrichment.

Row triggers of an operational database become joins here: a batch of
requests meets the stored tables once, on their keys, and every job returns
the rows it would write. The writers in :mod:`staffline.plans.tables_io`
turn those rows into new table versions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.core import DEFAULT_AS_TS, OPEN_DATE, is_live, ts_lit
from staffline.functions.sqltext import REQUESTS_SQL, amount_sql, date_sql, field_sql, has_sql, int_sql
from staffline.operators.ranking import positions
from staffline.plans import requests as rq
from staffline.sources.tables import HRTables

PATCH_FIELDS = ["first_name", "last_name", "middle_name", "gender", "status", "email", "phone", "city", "state",
                "termination_date"]


# ------------------------------------------------------------------ inserts

def insert_rows(change_requests: DataFrame, salaries: DataFrame, as_ts: _dt.datetime = DEFAULT_AS_TS) -> DataFrame:
    """New salaries rows for the pay-spell insert requests: payload fields
    with defaults, a new id after the largest stored one in request order,
    a fresh version-4 UUID and tracking fields. An explicit null clears a
    field, but every spell has a currency and an end."""
    reqs = rq.of(rq.requests(change_requests), "salaries", "INSERT").where(F.col("body").isNotNull())
    rows = reqs.select(
        "seq",
        rq.parse_int(rq.text("emp_no")).alias("emp_no"),
        rq.money("salary").alias("salary"),
        F.coalesce(rq.text("currency"), F.lit("USD")).alias("currency"),
        rq.parse_date(rq.text("from_date")).alias("from_date"),
        rq.end_date().alias("to_date"),
        rq.with_default("salary_type", "Base").alias("salary_type"),
        rq.money("bonus", "0.00").alias("bonus"),
        rq.money("commission", "0.00").alias("commission"),
    ).where(F.col("emp_no").isNotNull() & F.col("salary").isNotNull() & F.col("from_date").isNotNull())
    top = salaries.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    ranked = positions(rows, [F.col("seq").asc()]).crossJoin(F.broadcast(top))
    ts = ts_lit(as_ts)
    return ranked.select(
        "seq", (F.col("_max_id") + F.col("_pos")).cast("long").alias("id"), F.expr("uuid()").alias("uuid"),
        "emp_no", "salary", "currency", "from_date", "to_date", "salary_type", "bonus", "commission",
        F.lit(1).alias("version"), F.lit(False).alias("is_deleted"), ts.alias("created_at"), ts.alias("updated_at"),
    )


def insert_if_absent(change_requests: DataFrame, dept_emp: DataFrame) -> DataFrame:
    """Assignment inserts whose (emp_no, dept_no, from_date) is held by no
    stored row (deleted or not) and by no earlier request."""
    reqs = rq.of(rq.requests(change_requests), "dept_emp", "INSERT").where(F.col("body").isNotNull())
    rows = reqs.select(
        "seq",
        rq.parse_int(rq.text("emp_no")).alias("emp_no"),
        rq.text("dept_no").alias("dept_no"),
        rq.parse_date(rq.text("from_date")).alias("from_date"),
        F.when(rq.has("to_date"), rq.parse_date(rq.text("to_date"))).otherwise(F.lit(OPEN_DATE)).alias("to_date"),
        F.when(rq.has("is_primary"), rq.text("is_primary").try_cast("boolean")).otherwise(F.lit(True)).alias("is_primary"),
        rq.text("title").alias("title"),
    ).where(F.col("emp_no").isNotNull() & F.col("dept_no").isNotNull() & F.col("from_date").isNotNull())
    key = ["emp_no", "dept_no", "from_date"]
    first = rows.groupBy(*key).agg(F.min("seq").alias("seq"))
    fresh = first.join(dept_emp.select(*key), key, "left_anti")
    return rows.join(fresh, [*key, "seq"], "left_semi").select(
        "seq", "emp_no", "dept_no", "from_date", "to_date", "is_primary", "title"
    )


# ------------------------------------------------------------------ patches

def employee_updates(change_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Applicable employee update requests: body an object, key naming a live
    employee, and a termination date (if given) that is a real date."""
    reqs = rq.of(rq.requests(change_requests), "employees", "UPDATE").where(F.col("body").isNotNull())
    reqs = reqs.withColumn("emp_no", rq.record_key_int()).join(
        employees.where(is_live()).select("emp_no"), "emp_no", "left_semi"
    )
    return reqs.where(~rq.bad("termination_date", rq.parse_date))


def patched_values(updates: DataFrame) -> DataFrame:
    """Per touched employee: for each patchable field, whether any request
    supplied it and the value of the last (highest seq) one that did, plus the
    number of applied requests. Last-writer-wins per field is associative, so
    this is one aggregate instead of an ordered fold."""
    entries = updates.select(
        "emp_no", "seq",
        F.explode(F.array(*[F.struct(F.lit(f).alias("f"), rq.has(f).alias("h"), rq.text(f).alias("v"))
                            for f in PATCH_FIELDS])).alias("e"),
    ).where(F.col("e.h"))
    last = entries.groupBy("emp_no", F.col("e.f").alias("f")).agg(F.max_by("e.v", "seq").alias("v"))
    wide = last.groupBy("emp_no").agg(
        *[F.max(F.when(F.col("f") == f, 1)).alias(f"_has_{f}") for f in PATCH_FIELDS],
        *[F.max(F.when(F.col("f") == f, F.col("v"))).alias(f"_new_{f}") for f in PATCH_FIELDS],
    )
    counts = updates.groupBy("emp_no").agg(F.count(F.lit(1)).alias("patches"))
    return counts.join(wide, "emp_no", "left")


def _patched_column(f: str) -> Column:
    new = F.col(f"_new_{f}")
    if f == "termination_date":
        new = rq.parse_date(new)
    return F.when(F.col(f"_has_{f}") == 1, new).otherwise(F.col(f)).alias(f)


def patch_rows(change_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Each employee touched by an applicable update, with every patchable
    field after all updates (an explicit null clears a field)."""
    patches = patched_values(employee_updates(change_requests, employees))
    rows = employees.join(patches, "emp_no")
    return rows.select("emp_no", *[_patched_column(f) for f in PATCH_FIELDS], F.col("patches").cast("long"))


def _named_rows(reqs: DataFrame, hr: HRTables) -> DataFrame:
    """Requests joined to the stored row their ``record_key`` names, in any of
    the four writable tables: seq, op, target_table, canonical record_key and
    the row's is_deleted and version."""
    tables = {"employees": hr.employees, "salaries": hr.salaries, "dept_emp": hr.dept_emp,
              "departments": hr.departments}
    parts = []
    for name, (key, numeric) in rq.TABLE_KEYS.items():
        r = reqs.where(F.col("target_table") == name)
        k = rq.record_key_int() if numeric else F.col("record_key")
        r = r.withColumn("_k", k)
        t = tables[name].select(F.col(key).alias("_k"), "is_deleted", "version")
        parts.append(r.join(t, "_k").select(
            "seq", "op_u", "target_table", F.col("_k").cast("string").alias("record_key"), "is_deleted", "version"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stamp_version(change_requests: DataFrame, hr: HRTables, as_ts: _dt.datetime = DEFAULT_AS_TS) -> DataFrame:
    """New version (stored plus one per counted request) and update time for
    every live row named by update or delete requests; titles excluded."""
    reqs = rq.requests(change_requests)
    reqs = reqs.where(
        ((F.col("op_u") == "UPDATE") & F.col("body").isNotNull()) | (F.col("op_u") == "DELETE")
    ).where(F.col("target_table").isin(list(rq.TABLE_KEYS)))
    named = _named_rows(reqs, hr).where(~F.col("is_deleted"))
    return named.groupBy("target_table", "record_key").agg(
        (F.first("version") + F.count(F.lit(1))).cast("int").alias("version")
    ).withColumn("updated_at", ts_lit(as_ts))


def soft_delete(change_requests: DataFrame, hr: HRTables, as_ts: _dt.datetime = DEFAULT_AS_TS) -> DataFrame:
    """Live rows named by delete requests, flagged deleted at ``as_ts`` with
    the first request that named them; nothing cascades."""
    reqs = rq.of(rq.requests(change_requests), list(rq.TABLE_KEYS), "DELETE")
    named = _named_rows(reqs, hr).where(~F.col("is_deleted"))
    return named.groupBy("target_table", "record_key").agg(F.min("seq").alias("deleted_by_seq")).select(
        "target_table", "record_key", F.lit(True).alias("is_deleted"), ts_lit(as_ts).alias("deleted_at"),
        "deleted_by_seq",
    )


def reject_deleted_updates(change_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Employee update and delete requests naming a stored employee, accepted
    unless that employee is deleted (there is no undelete)."""
    reqs = rq.of(rq.requests(change_requests), "employees", ["UPDATE", "DELETE"]).withColumn(
        "emp_no", rq.record_key_int()
    )
    rows = reqs.join(employees.select("emp_no", "is_deleted"), "emp_no")
    return rows.select(
        "seq", "emp_no", F.when(F.col("is_deleted"), "rejected").otherwise("accepted").alias("outcome")
    )


def cascade_keys(change_requests: DataFrame, hr: HRTables) -> DataFrame:
    """Child pay, assignment and title rows removed by hard deletes of their
    employee (deleted children included)."""
    reqs = rq.of(rq.requests(change_requests), "employees", "DELETE").select(rq.record_key_int().alias("emp_no"))
    gone = hr.employees.select("emp_no").join(reqs, "emp_no", "left_semi")
    parts = [
        t.select(F.lit(name).alias("child_table"), "id", "emp_no").join(gone, "emp_no", "left_semi")
        .select("child_table", "id", "emp_no")
        for name, t in (("dept_emp", hr.dept_emp), ("salaries", hr.salaries), ("titles", hr.titles))
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def terminate_employees(change_requests: DataFrame, hr: HRTables) -> DataFrame:
    """Rows changed when a termination date is first set: the employee
    becomes Terminated and their open assignment and pay spells close on that
    date (deleted spells too; titles stay open). An employee whose date falls
    before an open spell's start is left unchanged."""
    reqs = rq.of(rq.requests(change_requests), "employees", "UPDATE").where(F.col("body").isNotNull())
    reqs = reqs.select("seq", rq.record_key_int().alias("emp_no"),
                       rq.parse_date(rq.text("termination_date")).alias("term"))
    reqs = reqs.where(F.col("term").isNotNull())
    eligible = hr.employees.where(is_live() & F.col("termination_date").isNull()).select("emp_no")
    first = reqs.join(eligible, "emp_no", "left_semi").groupBy("emp_no").agg(
        F.min_by("term", "seq").alias("term"), F.min("seq").alias("seq")
    )
    open_spells = (
        hr.dept_emp.where(F.col("to_date") == F.lit(OPEN_DATE)).select(F.lit("dept_emp").alias("table_name"), "id",
                                                                        "emp_no", "from_date")
        .unionByName(hr.salaries.where(F.col("to_date") == F.lit(OPEN_DATE)).select(
            F.lit("salaries").alias("table_name"), "id", "emp_no", "from_date"))
    )
    spells = open_spells.join(first, "emp_no")
    blocked = spells.where(F.col("term") < F.col("from_date")).select("emp_no").distinct()
    ok = first.join(blocked, "emp_no", "left_anti")
    closes = spells.join(blocked, "emp_no", "left_anti").select(
        "table_name", F.col("id").cast("string").alias("record_key"), "emp_no",
        F.lit(None).cast("string").alias("status"), F.col("term").alias("to_date"), "seq",
    )
    marks = ok.select(
        F.lit("employees").alias("table_name"), F.col("emp_no").cast("string").alias("record_key"), "emp_no",
        F.lit("Terminated").alias("status"), F.lit(None).cast("date").alias("to_date"), "seq",
    )
    return marks.unionByName(closes)


# -------------------------------------------------------------------- audit

def employees_after(change_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """The employees table after a batch: applicable updates patched in (last
    writer per field wins) and delete requests flagging live targets."""
    patches = patched_values(employee_updates(change_requests, employees))
    deletes = rq.of(rq.requests(change_requests), "employees", "DELETE").select(
        rq.record_key_int().alias("emp_no")
    ).distinct().join(employees.where(is_live()).select("emp_no"), "emp_no", "left_semi").withColumn("_del", F.lit(True))
    rows = employees.join(patches, "emp_no", "left").join(deletes, "emp_no", "left")
    cols = []
    for c in employees.columns:
        if c in PATCH_FIELDS:
            cols.append(_patched_column(c))
        elif c == "is_deleted":
            cols.append(F.when(F.col("_del"), F.lit(True)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return rows.select(*cols)


def _row_json(prefix: str, columns: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in columns]), {"ignoreNullFields": "false"})


def audit_changes(
    before: DataFrame, after: DataFrame, key: str, table_name: str, as_ts: _dt.datetime = DEFAULT_AS_TS
) -> DataFrame:
    """Audit rows for every key whose row differs between ``before`` and
    ``after`` (NULL equals NULL): UPDATE, INSERT (only after) or DELETE (only
    before), with both images as JSON objects keeping null fields."""
    cols = before.columns
    b = before.select(*[F.col(c).alias(f"b_{c}") for c in cols])
    a = after.select(*[F.col(c).alias(f"a_{c}") for c in cols])
    j = b.join(a, F.col(f"b_{key}") == F.col(f"a_{key}"), "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    in_b, in_a = F.col(f"b_{key}").isNotNull(), F.col(f"a_{key}").isNotNull()
    action = F.when(in_b & in_a, "UPDATE").when(in_a, "INSERT").otherwise("DELETE")
    return j.where(~(in_b & in_a & same)).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.col(f"b_{key}"), F.col(f"a_{key}")).cast("string").alias("record_id"),
        action.alias("action"),
        F.when(in_b, _row_json("b_", cols)).alias("old_values"),
        F.when(in_a, _row_json("a_", cols)).alias("new_values"),
        ts_lit(as_ts).alias("changed_at"),
    )


def audit_employee_changes(change_requests: DataFrame, employees: DataFrame,
                           as_ts: _dt.datetime = DEFAULT_AS_TS) -> DataFrame:
    """Audit rows for the employees changed by a batch of updates and
    deletes. Only employees named by a request can change, so only they are
    compared."""
    named = rq.of(rq.requests(change_requests), "employees", ["UPDATE", "DELETE"]).select(
        rq.record_key_int().alias("emp_no")
    ).distinct()
    before = employees.join(named, "emp_no", "left_semi")
    after = employees_after(change_requests, before)
    return audit_changes(before, after, "emp_no", "employees", as_ts)


# --------------------------------------------------------------- bulk edits

def enrich_rows(employees: DataFrame, lo: int | None = None, hi: int | None = None,
                domain: str = "example.com") -> DataFrame:
    """Bulk update of live employees in ``[lo, hi]``: email from names and
    ``domain``, phone and country from fixed rules, and metadata with type,
    location and manager."""
    rows = employees.where(is_live())
    if lo is not None:
        rows = rows.where(F.col("emp_no") >= F.lit(lo))
    if hi is not None:
        rows = rows.where(F.col("emp_no") <= F.lit(hi))
    e = F.col("emp_no")
    emp_type = F.when(e % 10 < 7, "Full-Time").when(e % 10 < 9, "Part-Time").otherwise("Contract")
    where = F.when(e % 3 == 0, "Remote").when(e % 3 == 1, "Hybrid").otherwise("On-Site")
    manager = F.when(e % 50 != 0, e - e % 50 + 1)
    out = rows.select(
        "emp_no",
        F.lower(F.concat(F.col("first_name"), F.lit("."), F.col("last_name"), F.lit("@" + domain))).alias("email"),
        F.concat(F.lit("+1-555-"), F.lpad((e % 9000 + 1000).cast("string"), 4, "0")).alias("phone"),
        F.lit("USA").alias("country"),
        emp_type.alias("employee_type"), where.alias("work_location"), manager.cast("long").alias("manager_id"),
    )
    meta = F.to_json(F.struct("employee_type", "work_location", "manager_id"), {"ignoreNullFields": "false"})
    return out.withColumn("metadata", meta)


ENRICH_ROWS_SQL = """
WITH r AS (SELECT emp_no, lower(first_name || '.' || last_name || '@example.com') AS email,
  '+1-555-' || lpad(CAST(emp_no % 9000 + 1000 AS VARCHAR), 4, '0') AS phone, 'USA' AS country,
  CASE WHEN emp_no % 10 < 7 THEN 'Full-Time' WHEN emp_no % 10 < 9 THEN 'Part-Time' ELSE 'Contract' END AS employee_type,
  CASE emp_no % 3 WHEN 0 THEN 'Remote' WHEN 1 THEN 'Hybrid' ELSE 'On-Site' END AS work_location,
  CASE WHEN emp_no % 50 <> 0 THEN emp_no - emp_no % 50 + 1 END AS manager_id
  FROM employees WHERE NOT is_deleted)
SELECT *, CAST(json_object('employee_type', employee_type, 'work_location', work_location, 'manager_id', manager_id)
  AS VARCHAR) AS metadata FROM r
"""


def backfill_title(emp_no: Column) -> Column:
    """The title a backfilled spell gets, chosen by key."""
    return (
        F.when(emp_no % 50 == 1, "Senior Manager")
        .when(emp_no % 20 == 0, "Manager")
        .when(emp_no % 10 < 3, "Senior Engineer")
        .when(emp_no % 10 < 6, "Engineer")
        .when(emp_no % 10 < 8, "Analyst")
        .otherwise("Associate")
    )


def backfill_titles(hr: HRTables, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """An open title from the hire date for each employee (deleted too) with
    no open title (deleted open titles also block) and none starting on the
    hire date."""
    emp = hr.employees
    if lo is not None:
        emp = emp.where(F.col("emp_no") >= F.lit(lo))
    if hi is not None:
        emp = emp.where(F.col("emp_no") <= F.lit(hi))
    open_t = hr.titles.where(F.col("to_date") == F.lit(OPEN_DATE)).select("emp_no")
    on_hire = hr.titles.select("emp_no", F.col("from_date").alias("hire_date"))
    rows = emp.select("emp_no", "hire_date").join(open_t, "emp_no", "left_anti").join(
        on_hire, ["emp_no", "hire_date"], "left_anti"
    )
    return rows.select(
        "emp_no", backfill_title(F.col("emp_no")).alias("title"), F.col("hire_date").alias("from_date"),
        F.lit(OPEN_DATE).alias("to_date"),
    )


BACKFILL_TITLES_SQL = """
SELECT e.emp_no, CASE WHEN e.emp_no % 50 = 1 THEN 'Senior Manager' WHEN e.emp_no % 20 = 0 THEN 'Manager'
  WHEN e.emp_no % 10 < 3 THEN 'Senior Engineer' WHEN e.emp_no % 10 < 6 THEN 'Engineer'
  WHEN e.emp_no % 10 < 8 THEN 'Analyst' ELSE 'Associate' END AS title,
  e.hire_date AS from_date, DATE '9999-12-31' AS to_date
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.emp_no = e.emp_no AND t.to_date = DATE '9999-12-31')
  AND NOT EXISTS (SELECT 1 FROM titles t WHERE t.emp_no = e.emp_no AND t.from_date = e.hire_date)
"""


# ------------------------------------------------------------ reference SQL

INSERT_IF_ABSENT_SQL = f"""
WITH r AS (SELECT seq, {int_sql(field_sql('emp_no'))} AS emp_no, {field_sql('dept_no')} AS dept_no,
    {date_sql(field_sql('from_date'))} AS from_date,
    CASE WHEN {has_sql('to_date')} THEN {date_sql(field_sql('to_date'))} ELSE DATE '9999-12-31' END AS to_date,
    CASE WHEN {has_sql('is_primary')} THEN TRY_CAST({field_sql('is_primary')} AS BOOLEAN) ELSE true END AS is_primary,
    {field_sql('title')} AS title
  FROM {REQUESTS_SQL} WHERE target_table = 'dept_emp' AND op_u = 'INSERT' AND is_obj),
k AS (SELECT * FROM r WHERE emp_no IS NOT NULL AND dept_no IS NOT NULL AND from_date IS NOT NULL),
f AS (SELECT emp_no, dept_no, from_date, min(seq) AS seq FROM k GROUP BY ALL)
SELECT k.seq, k.emp_no, k.dept_no, k.from_date, k.to_date, k.is_primary, k.title FROM k JOIN f USING (emp_no, dept_no, from_date, seq)
WHERE NOT EXISTS (SELECT 1 FROM dept_emp d WHERE d.emp_no = k.emp_no AND d.dept_no = k.dept_no AND d.from_date = k.from_date)
"""

_FIELDS_VALUES = ", ".join(f"('{f}')" for f in PATCH_FIELDS)

_UPDATES_SQL = f"""
u AS (SELECT o.seq, e.emp_no, o.payload, o.is_obj FROM {REQUESTS_SQL} o
  JOIN employees e ON NOT e.is_deleted AND e.emp_no = {int_sql('o.record_key')}
  WHERE o.target_table = 'employees' AND o.op_u = 'UPDATE' AND o.is_obj
    AND NOT ({field_sql('termination_date', 'o.payload')} IS NOT NULL
      AND {date_sql(field_sql('termination_date', 'o.payload'))} IS NULL)),
fv AS (SELECT u.emp_no, u.seq, k.f, u.payload ->> ('$.' || k.f) AS v,
    row_number() OVER (PARTITION BY u.emp_no, k.f ORDER BY u.seq DESC) AS rn
  FROM u CROSS JOIN (VALUES {_FIELDS_VALUES}) k(f) WHERE json_exists(u.payload, '$.' || k.f)),
w AS (SELECT emp_no, {", ".join(f"max(CASE WHEN f = '{f}' THEN 1 END) AS h_{f}, max(CASE WHEN f = '{f}' THEN v END) AS v_{f}" for f in PATCH_FIELDS)}
  FROM fv WHERE rn = 1 GROUP BY emp_no),
c AS (SELECT emp_no, count(*) AS patches FROM u GROUP BY emp_no)"""


def _patched_sql(f: str) -> str:
    v = date_sql(f"w.v_{f}") if f == "termination_date" else f"w.v_{f}"
    return f"CASE WHEN w.h_{f} = 1 THEN {v} ELSE e.{f} END AS {f}"


PATCH_ROWS_SQL = f"""
WITH {_UPDATES_SQL}
SELECT e.emp_no, {", ".join(_patched_sql(f) for f in PATCH_FIELDS)}, c.patches
FROM employees e JOIN c USING (emp_no) LEFT JOIN w USING (emp_no)
"""

_NAMED_SQL = f"""
n AS (
  SELECT r.seq, r.op_u, r.target_table, CAST(t.emp_no AS VARCHAR) AS record_key, t.is_deleted, t.version
    FROM q r JOIN employees t ON r.target_table = 'employees' AND t.emp_no = {int_sql('r.record_key')}
  UNION ALL SELECT r.seq, r.op_u, r.target_table, CAST(t.id AS VARCHAR), t.is_deleted, t.version
    FROM q r JOIN salaries t ON r.target_table = 'salaries' AND t.id = {int_sql('r.record_key')}
  UNION ALL SELECT r.seq, r.op_u, r.target_table, CAST(t.id AS VARCHAR), t.is_deleted, t.version
    FROM q r JOIN dept_emp t ON r.target_table = 'dept_emp' AND t.id = {int_sql('r.record_key')}
  UNION ALL SELECT r.seq, r.op_u, r.target_table, t.dept_no, t.is_deleted, t.version
    FROM q r JOIN departments t ON r.target_table = 'departments' AND t.dept_no = r.record_key)"""

STAMP_VERSION_SQL = f"""
WITH q AS (SELECT * FROM {REQUESTS_SQL} WHERE (op_u = 'UPDATE' AND is_obj) OR op_u = 'DELETE'),
{_NAMED_SQL}
SELECT target_table, record_key, CAST(any_value(version) + count(*) AS INTEGER) AS version,
  TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM n WHERE NOT is_deleted GROUP BY target_table, record_key
"""

SOFT_DELETE_SQL = f"""
WITH q AS (SELECT * FROM {REQUESTS_SQL} WHERE op_u = 'DELETE'),
{_NAMED_SQL}
SELECT target_table, record_key, true AS is_deleted, TIMESTAMP '2026-07-01 00:00:00' AS deleted_at, min(seq) AS deleted_by_seq
FROM n WHERE NOT is_deleted GROUP BY target_table, record_key
"""

REJECT_DELETED_UPDATES_SQL = f"""
SELECT r.seq, e.emp_no, CASE WHEN e.is_deleted THEN 'rejected' ELSE 'accepted' END AS outcome
FROM {REQUESTS_SQL} r JOIN employees e ON e.emp_no = {int_sql('r.record_key')}
WHERE r.target_table = 'employees' AND r.op_u IN ('UPDATE', 'DELETE')
"""

CASCADE_KEYS_SQL = f"""
WITH g AS (SELECT emp_no FROM employees WHERE emp_no IN (
  SELECT {int_sql('record_key')} FROM {REQUESTS_SQL} WHERE target_table = 'employees' AND op_u = 'DELETE'))
SELECT 'dept_emp' AS child_table, id, emp_no FROM dept_emp WHERE emp_no IN (SELECT emp_no FROM g)
UNION ALL SELECT 'salaries', id, emp_no FROM salaries WHERE emp_no IN (SELECT emp_no FROM g)
UNION ALL SELECT 'titles', id, emp_no FROM titles WHERE emp_no IN (SELECT emp_no FROM g)
"""

TERMINATE_EMPLOYEES_SQL = f"""
WITH r AS (SELECT seq, {int_sql('record_key')} AS emp_no, {date_sql(field_sql('termination_date'))} AS term
  FROM {REQUESTS_SQL} WHERE target_table = 'employees' AND op_u = 'UPDATE' AND is_obj),
e AS (SELECT r.* FROM r JOIN employees x ON x.emp_no = r.emp_no AND NOT x.is_deleted AND x.termination_date IS NULL
  WHERE r.term IS NOT NULL),
f AS (SELECT emp_no, arg_min(term, seq) AS term, min(seq) AS seq FROM e GROUP BY emp_no),
s AS (SELECT 'dept_emp' AS table_name, id, emp_no, from_date FROM dept_emp WHERE to_date = DATE '9999-12-31'
  UNION ALL SELECT 'salaries', id, emp_no, from_date FROM salaries WHERE to_date = DATE '9999-12-31'),
ok AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.emp_no = f.emp_no AND f.term < s.from_date))
SELECT 'employees' AS table_name, CAST(emp_no AS VARCHAR) AS record_key, emp_no, 'Terminated' AS status,
  CAST(NULL AS DATE) AS to_date, seq FROM ok
UNION ALL SELECT s.table_name, CAST(s.id AS VARCHAR), s.emp_no, CAST(NULL AS VARCHAR), ok.term, ok.seq
FROM s JOIN ok USING (emp_no)
"""

# New pay rows without their random uuid, for comparing every other column.
INSERT_ROWS_WITHOUT_UUID_SQL = f"""
WITH r AS (SELECT seq, {int_sql(field_sql('emp_no'))} AS emp_no,
    CAST(round({amount_sql(field_sql('salary'))}, 2) AS DECIMAL(12,2)) AS salary,
    coalesce({field_sql('currency')}, 'USD') AS currency,
    {date_sql(field_sql('from_date'))} AS from_date,
    coalesce({date_sql(field_sql('to_date'))}, DATE '9999-12-31') AS to_date,
    CASE WHEN {has_sql('salary_type')} THEN {field_sql('salary_type')} ELSE 'Base' END AS salary_type,
    CASE WHEN {has_sql('bonus')} THEN CAST(round({amount_sql(field_sql('bonus'))}, 2) AS DECIMAL(12,2)) ELSE 0.00 END AS bonus,
    CASE WHEN {has_sql('commission')} THEN CAST(round({amount_sql(field_sql('commission'))}, 2) AS DECIMAL(12,2)) ELSE 0.00 END AS commission
  FROM {REQUESTS_SQL} WHERE target_table = 'salaries' AND op_u = 'INSERT' AND is_obj),
k AS (SELECT * FROM r WHERE emp_no IS NOT NULL AND salary IS NOT NULL AND from_date IS NOT NULL)
SELECT seq, (SELECT coalesce(max(id), 0) FROM salaries) + row_number() OVER (ORDER BY seq) AS id, emp_no, salary, currency,
  from_date, to_date, salary_type, CAST(bonus AS DECIMAL(12,2)) AS bonus, CAST(commission AS DECIMAL(12,2)) AS commission,
  1 AS version, false AS is_deleted, TIMESTAMP '2026-07-01 00:00:00' AS created_at, TIMESTAMP '2026-07-01 00:00:00' AS updated_at
FROM k
"""
