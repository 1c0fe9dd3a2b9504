"""The whole change job: validate a batch of requests, apply what passes and
write new versions of the tables, the rejects and the audit rows.

Order of work:

1. Reject what no rule allows: bodies that are not objects, broken row
   rules, taken keys, missing references, changes to deleted or unknown rows.
2. Run the ordered checks (pay change and overlaps) on the requests that are
   still standing, so a request rejected for another reason never blocks a
   later one.
3. Apply accepted inserts, field updates (last writer per field wins),
   terminations, and soft deletes; bump versions of every touched row.
4. Audit every changed row with its before and after image.
5. Write every new version folder, then move all the pointers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.core import DEFAULT_AS_TS, ts_lit
from staffline.operators.ranking import checkpointed, positions
from staffline.plans import changes, departments, validation
from staffline.plans import requests as rq
from staffline.sources.tables import HRTables
from staffline.sources.versions import write_all

# Fields an update of a pay spell may set, with their column types.
SALARY_FIELDS = {"salary": "decimal(12,2)", "bonus": "decimal(12,2)", "commission": "decimal(12,2)",
                 "currency": "string", "salary_type": "string", "to_date": "date"}
KEYS = {"employees": "emp_no", "salaries": "id", "dept_emp": "id"}


def _parse_as(text: Column, type_: str) -> Column:
    if type_.startswith("decimal"):
        return F.round(rq.parse_amount(text), 2).cast(type_)
    if type_ == "date":
        return rq.parse_date(text)
    return text


def _reject(df: DataFrame, reason: Column | str) -> DataFrame:
    r = F.lit(reason) if isinstance(reason, str) else reason
    return df.select("seq", "target_table", "op_u", r.alias("reason"))


def rejections(change_requests: DataFrame, hr: HRTables, as_of: _dt.date) -> DataFrame:
    """(seq, target_table, op_u, reason) for every refused request; a request
    may be refused for several reasons. Department requests are replayed in
    order by themselves; assignments can't be updated."""
    done = departments.replayed(change_requests, hr.departments).where("reason is not null")
    refused = done.select("seq", F.lit("departments").alias("target_table"), F.col("op").alias("op_u"), "reason")
    change_requests = change_requests.where("target_table <> 'departments'")
    reqs = rq.requests(change_requests)
    out = [_reject(reqs.where(F.col("op_u").isin("INSERT", "UPDATE") & F.col("body").isNull()), "payload"), refused,
           _reject(rq.of(reqs, "dept_emp", "UPDATE"), "unsupported")]
    updates = validation.validate_updates(change_requests, hr.employees, hr.salaries).where("get(failed, 0) <> 'target'")
    out.append(updates.select("seq", "target_table", F.lit("UPDATE").alias("op_u"), F.when(
        F.col("failed")[0] == "payload", "payload").otherwise(F.concat(F.lit("rule:"), F.array_join("failed", ","))).alias("reason")))
    rows = validation.validate_rows(change_requests, as_of).where(F.size("failed") > 0)
    out.append(rows.join(reqs.select("seq", "op_u"), "seq").select(
        "seq", "target_table", "op_u", F.concat(F.lit("rule:"), F.array_join("failed", ",")).alias("reason")))
    uniq = validation.validate_unique(change_requests, hr)
    out.append(uniq.join(reqs.select("seq", "op_u"), "seq").select(
        "seq", "target_table", "op_u", F.concat(F.lit("duplicate:"), F.col("conflict")).alias("reason")))
    refs = validation.validate_references(change_requests, hr)
    out.append(refs.join(reqs.select("seq", "op_u"), "seq").select(
        "seq", "target_table", "op_u", F.concat(F.lit("missing:"), F.col("missing")).alias("reason")))
    # Updates and deletes must name a stored, live row.
    named = changes._named_rows(reqs.where(F.col("op_u").isin("UPDATE", "DELETE")), hr)
    known = reqs.where(F.col("op_u").isin("UPDATE", "DELETE")).join(named.select("seq"), "seq", "left_anti")
    out.append(_reject(known, "unknown_key"))
    out.append(_reject(named.where(F.col("is_deleted")), "deleted_target"))
    first = out[0]
    for o in out[1:]:
        first = first.unionByName(o)
    # The ordered checks below read the standing requests three times.
    early = checkpointed(first.distinct())
    standing = checkpointed(change_requests.join(early.select("seq"), "seq", "left_anti"))
    sal = validation.validate_salary_change(standing, hr.salaries).where(~F.col("accepted"))
    ov_s = validation.validate_salary_overlap(standing, hr.salaries).where(~F.col("accepted"))
    ov_d = validation.validate_assignment_overlap(standing, hr.dept_emp).where(~F.col("accepted"))
    ordered = (
        sal.select("seq", F.lit("salaries").alias("target_table"), F.lit("INSERT").alias("op_u"),
                   F.concat(F.lit("pay_change:"), F.col("reason")).alias("reason"))
        .unionByName(ov_s.select("seq", F.lit("salaries").alias("target_table"), F.lit("INSERT").alias("op_u"),
                                 F.lit("overlap").alias("reason")))
        .unionByName(ov_d.select("seq", F.lit("dept_emp").alias("target_table"), F.lit("INSERT").alias("op_u"),
                                 F.lit("overlap").alias("reason")))
    )
    return early.unionByName(ordered).distinct()


def _new_employees(accepted: DataFrame, employees: DataFrame, as_ts: _dt.datetime) -> DataFrame:
    rows = rq.of(accepted, "employees", "INSERT").select(
        "seq", rq.text("first_name").alias("first_name"), rq.text("last_name").alias("last_name"),
        rq.text("middle_name").alias("middle_name"), rq.parse_date(rq.text("birth_date")).alias("birth_date"),
        rq.parse_date(rq.text("hire_date")).alias("hire_date"),
        rq.with_default("gender", "PreferNotToSay").alias("gender"),
        rq.with_default("status", "Active").alias("status"), rq.text("email").alias("email"),
        rq.text("phone").alias("phone"), rq.with_default("country", "USA").alias("country"),
    )
    top = employees.agg(F.coalesce(F.max("emp_no"), F.lit(0)).alias("_m"))
    ts = ts_lit(as_ts)
    return positions(rows, [F.col("seq").asc()]).crossJoin(F.broadcast(top)).select(
        (F.col("_m") + F.col("_pos")).alias("emp_no"), F.expr("uuid()").alias("uuid"), "birth_date", "first_name",
        "last_name", "middle_name", "gender", "hire_date", F.lit(None).cast("date").alias("termination_date"),
        "status", "email", "phone", "country", ts.alias("created_at"), ts.alias("updated_at"),
        F.lit(1).alias("version"), F.lit(False).alias("is_deleted"), F.lit("{}").alias("metadata"),
    )


def _patch_table(table: DataFrame, key: str, updates: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Overwrite supplied fields of rows named by ``updates`` (seq order, the
    last supplier of a field wins; an explicit null clears)."""
    entries = updates.select(
        rq.record_key_int().alias("_k"), "seq",
        F.explode(F.array(*[F.struct(F.lit(f).alias("f"), rq.has(f).alias("h"), rq.text(f).alias("v"))
                            for f in fields])).alias("e"),
    ).where(F.col("e.h"))
    last = entries.groupBy("_k", F.col("e.f").alias("f")).agg(F.max_by("e.v", "seq").alias("v"))
    wide = last.groupBy("_k").agg(
        *[F.max(F.when(F.col("f") == f, 1)).alias(f"_has_{f}") for f in fields],
        *[F.max(F.when(F.col("f") == f, F.col("v"))).alias(f"_new_{f}") for f in fields],
    )
    j = table.join(wide, F.col(key) == F.col("_k"), "left")
    return j.select(*[
        F.when(F.col(f"_has_{c}") == 1, _parse_as(F.col(f"_new_{c}"), fields[c])).otherwise(F.col(c)).alias(c)
        if c in fields else F.col(c)
        for c in table.columns
    ])


def _bump_versions(table: DataFrame, key: str, stamps: DataFrame, as_ts: _dt.datetime) -> DataFrame:
    s = stamps.select(F.col("record_key").alias("_k"), F.col("version").alias("_v"))
    j = table.join(s, F.col(key).cast("string") == F.col("_k"), "left")
    cols = []
    for c in table.columns:
        if c == "version":
            cols.append(F.coalesce(F.col("_v"), F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.when(F.col("_v").isNotNull(), ts_lit(as_ts)).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def apply_change_batch(
    hr: HRTables,
    audit_log: DataFrame,
    change_requests: DataFrame,
    as_ts: _dt.datetime = DEFAULT_AS_TS,
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Returns (new tables by name, rejects, summary). Nothing is written."""
    as_of = as_ts.date()
    # Rejects and accepted requests feed every later step; materializing them
    # once keeps each later plan small and the work from being repeated.
    change_requests = checkpointed(change_requests.dropDuplicates(["seq"]))
    rejects = checkpointed(rejections(change_requests, hr, as_of))
    accepted_cr = checkpointed(change_requests.join(rejects.select("seq"), "seq", "left_anti"))
    accepted = rq.requests(accepted_cr)

    # The deltas are batch-sized; materializing each once keeps the stored
    # tables from being rescanned for every output that uses them.
    new_sal = checkpointed(changes.insert_rows(accepted_cr, hr.salaries, as_ts).drop("seq"))
    new_de = changes.insert_if_absent(accepted_cr, hr.dept_emp).drop("seq")
    new_emp = checkpointed(_new_employees(accepted, hr.employees, as_ts))
    ts = ts_lit(as_ts)
    new_de = new_de.select("*", F.expr("uuid()").alias("uuid"), ts.alias("created_at"), ts.alias("updated_at"),
                           F.lit(1).alias("version"), F.lit(False).alias("is_deleted"))
    top_de = hr.dept_emp.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    new_de = positions(new_de, [F.col("emp_no").asc(), F.col("dept_no").asc(), F.col("from_date").asc()]).crossJoin(
        F.broadcast(top_de)).withColumn("id", F.col("_m") + F.col("_pos")).drop("_m", "_pos", "_group_n")
    new_de = checkpointed(new_de)

    touched_emp = rq.of(accepted, "employees", ["UPDATE", "DELETE"]).select(
        rq.record_key_int().alias("emp_no")).where(F.col("emp_no").isNotNull()).distinct()
    changed_emp = checkpointed(changes.employees_after(
        accepted_cr, hr.employees.join(touched_emp, "emp_no", "left_semi")))
    employees = hr.employees.join(touched_emp, "emp_no", "left_anti").unionByName(changed_emp).unionByName(
        new_emp, allowMissingColumns=True)
    updates = rq.of(accepted, "salaries", "UPDATE").where(F.col("body").isNotNull())
    salaries = _patch_table(hr.salaries, "id", updates, SALARY_FIELDS)
    dept_emp = hr.dept_emp

    # Terminations close open spells and mark the employee.
    terms = checkpointed(changes.terminate_employees(accepted_cr, hr))
    closes = terms.where(F.col("table_name") != "employees")
    for name in ("dept_emp", "salaries"):
        c = closes.where(F.col("table_name") == name).select(F.col("record_key").cast("long").alias("_id"),
                                                             F.col("to_date").alias("_to"))
        t = dept_emp if name == "dept_emp" else salaries
        t = t.join(c, F.col("id") == F.col("_id"), "left").withColumn(
            "to_date", F.coalesce(F.col("_to"), F.col("to_date"))).drop("_id", "_to")
        if name == "dept_emp":
            dept_emp = t
        else:
            salaries = t
    marked = terms.where(F.col("table_name") == "employees").select(F.col("emp_no").alias("_e"))
    employees = employees.join(marked.withColumn("_t", F.lit(True)), F.col("emp_no") == F.col("_e"), "left").withColumn(
        "status", F.when(F.col("_t"), F.lit("Terminated")).otherwise(F.col("status"))).drop("_e", "_t")

    # Soft deletes of the other tables (employees are flagged above).
    flags = checkpointed(changes.soft_delete(accepted_cr, hr, as_ts))
    out = {"employees": employees, "salaries": salaries, "dept_emp": dept_emp}
    for name in list(out):
        hit = flags.where(F.col("target_table") == name).select(F.col("record_key").alias("_k")).withColumn("_hit", F.lit(True))
        t = out[name].join(hit, F.col(KEYS[name]).cast("string") == F.col("_k"), "left")
        out[name] = t.withColumn("is_deleted", F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("is_deleted"))) \
            .withColumn("deleted_at", F.when(F.col("_hit"), ts).otherwise(F.col("deleted_at"))).drop("_k", "_hit")

    stamps = checkpointed(changes.stamp_version(accepted_cr, hr, as_ts))
    for name in out:
        out[name] = _bump_versions(out[name], KEYS[name], stamps.where(F.col("target_table") == name), as_ts)
    out["salaries"] = out["salaries"].unionByName(new_sal, allowMissingColumns=True)
    out["dept_emp"] = out["dept_emp"].unionByName(new_de, allowMissingColumns=True)

    before = {"employees": hr.employees, "salaries": hr.salaries, "dept_emp": hr.dept_emp}
    audit_parts = []
    for name, after in out.items():
        key = KEYS[name]
        touched = rq.requests(accepted_cr).where(F.col("target_table") == name)
        keys = touched.select(rq.record_key_int().alias(key)).where(F.col(key).isNotNull()).distinct()
        b = before[name].join(keys, key, "left_semi")
        a = after.join(keys, key, "left_semi")
        fresh = {"salaries": new_sal, "dept_emp": new_de, "employees": new_emp}.get(name)
        if fresh is not None:
            a = a.unionByName(fresh, allowMissingColumns=True)
        audit_parts.append(changes.audit_changes(b, a.select(*b.columns), key, name, as_ts))
    out["departments"], _, _, department_rows = departments.apply_department_changes(accepted_cr, hr.departments, as_ts)
    audit_parts.append(department_rows.drop("seq").withColumn("record_id", F.col("record_id").cast("string")))
    audit_rows = audit_parts[0]
    for p in audit_parts[1:]:
        audit_rows = audit_rows.unionByName(p)
    top_a = audit_log.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_m"))
    audit_new = positions(audit_rows, [F.col("table_name").asc(), F.col("record_id").asc()]).crossJoin(
        F.broadcast(top_a)).select(
        (F.col("_m") + F.col("_pos")).alias("id"), "table_name",
        F.col("record_id").try_cast("bigint").alias("record_id"), "action", "old_values", "new_values",
        F.col("changed_at"),
    )
    out["audit_log"] = audit_log.unionByName(audit_new, allowMissingColumns=True)

    summary = audit_rows.groupBy("table_name").agg(
        F.count(F.when(F.col("action") == "INSERT", 1)).alias("inserted"),
        F.count(F.when(F.col("action") == "UPDATE", 1)).alias("updated"),
        F.count(F.when(F.col("action") == "DELETE", 1)).alias("deleted"),
    ).join(rejects.groupBy("target_table").agg(F.count_distinct("seq").alias("rejected"))
           .withColumnRenamed("target_table", "table_name"), "table_name", "full_outer").fillna(0)
    return out, rejects, summary


def write_batch(tables: dict[str, DataFrame], rejects: DataFrame, summary: DataFrame, root: str,
                tag: str | None = None) -> dict[str, str]:
    """Write every new table version, the rejects and the summary into new
    folders, then move every pointer. Returns the folders written."""
    return write_all({**tables, "rejects": rejects, "batch_summary": summary}, root, tag)


def request_backlog(change_requests: DataFrame, hr: HRTables, as_of: _dt.date | None = None) -> DataFrame:
    """Per request batch: rows received, repeated copies, late arrivals (a
    request received after one with a higher seq), distinct requests, and how
    many the change job accepts or rejects, with rejections per reason kind.

    Late arrivals need a running maximum of seq in arrival order over the
    whole feed; it runs as a split scan when the feed is large."""
    from staffline.operators import scan

    as_of = as_of or DEFAULT_AS_TS.date()
    order = [F.col("received_at").asc(), F.col("seq").asc()]
    feed = change_requests.select("seq", "batch_id", "received_at")
    c = scan.chunked(feed, [], order)
    c = scan.running(c, [], order, "_max_before", "max", F.col("seq"), inclusive=False)
    arrivals = c.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_distinct("seq").alias("requests"),
        F.count(F.when(F.col("seq") < F.col("_max_before"), 1)).alias("late"),
    )
    batch_of = change_requests.dropDuplicates(["seq"]).select("seq", "batch_id")
    rejects = rejections(change_requests, hr, as_of)
    kinds = rejects.select("seq", F.split("reason", ":")[0].alias("kind")).distinct().join(batch_of, "seq")
    # One entry per reason kind, so the map per batch stays small.
    by_kind = kinds.groupBy("batch_id", "kind").agg(F.count(F.lit(1)).alias("n")).groupBy("batch_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("kind", "n")))).alias("rejected_by_kind"))
    rejected = rejects.select("seq").distinct().join(batch_of, "seq").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rejected"))
    out = arrivals.join(rejected, "batch_id", "left").join(by_kind, "batch_id", "left")
    return out.select(
        "batch_id", F.col("received").cast("long"), (F.col("received") - F.col("requests")).cast("long").alias("copies"),
        F.col("late").cast("long"), F.col("requests").cast("long"),
        (F.col("requests") - F.coalesce(F.col("rejected"), F.lit(0))).cast("long").alias("accepted"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("long").alias("rejected"),
        F.coalesce(F.col("rejected_by_kind"), F.create_map().cast("map<string,bigint>")).alias("rejected_by_kind"),
    )
