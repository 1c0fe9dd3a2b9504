"""Change-processing and validation jobs bound to a data folder.

Jobs whose purpose is to change a table write the new table version under
the session's store root (``tables/<name>``) and return the rows they
changed, so the caller sees exactly what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.core import DEFAULT_AS_TS
from staffline.plans import apply, changes, departments, validation
from staffline.sources.storage import store_root
from staffline.sources.tables import HR_TABLE_NAMES, load_hr, read_table
from staffline.sources.versions import write_all, write_version


def _cr(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_requests")


def _tables(spark: SparkSession) -> str:
    return store_root(spark) + "/tables"


def insert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    new = changes.insert_rows(_cr(spark, data_dir), hr.salaries)
    folder = write_version(apply.append_rows(hr.salaries, new), _tables(spark), "salaries")
    # The uuids are random: return the rows as written, not a recomputation.
    return spark.read.parquet(folder).join(new.select("id", "seq"), "id").select(*new.columns)


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    new = changes.insert_if_absent(_cr(spark, data_dir), hr.dept_emp)
    write_version(apply.append_new_rows(hr.dept_emp, new, "seq", DEFAULT_AS_TS), _tables(spark), "dept_emp")
    return new


def patch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    return changes.patch_rows(_cr(spark, data_dir), hr.employees)


def stamp_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.stamp_version(_cr(spark, data_dir), load_hr(spark, data_dir))


def soft_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    flags = changes.soft_delete(_cr(spark, data_dir), hr)
    keys = {"employees": "emp_no", "salaries": "id", "dept_emp": "id", "departments": "dept_no"}
    for name, key in keys.items():
        hit = flags.where(F.col("target_table") == name).select("record_key")
        write_version(apply.flag_deleted(getattr(hr, name), key, hit, DEFAULT_AS_TS), _tables(spark), name)
    return flags


def reject_deleted_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes.reject_deleted_updates(_cr(spark, data_dir), load_hr(spark, data_dir).employees)


def cascade_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    removed = changes.cascade_keys(_cr(spark, data_dir), hr)
    for name in ("dept_emp", "salaries", "titles"):
        ids = removed.where(F.col("child_table") == name).select("id")
        write_version(apply.drop_keys(getattr(hr, name), "id", ids), _tables(spark), name)
    return removed


def terminate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    cr = _cr(spark, data_dir)
    rows = changes.terminate_employees(cr, hr)
    marked = rows.where(F.col("table_name") == "employees").select("emp_no", "status")
    emp_changes = marked.join(_first_dates(cr), "emp_no").select("emp_no", "status", "termination_date")
    closes = rows.where(F.col("table_name") != "employees").select(
        "table_name", F.col("record_key").cast("long").alias("id"), "to_date"
    )
    new_tables = {
        "employees": apply.replace_columns(hr.employees, "emp_no", emp_changes, ["status", "termination_date"]),
        "dept_emp": apply.replace_columns(
            hr.dept_emp, "id", closes.where(F.col("table_name") == "dept_emp"), ["to_date"]),
        "salaries": apply.replace_columns(
            hr.salaries, "id", closes.where(F.col("table_name") == "salaries"), ["to_date"]),
    }
    # Every version folder is complete before any pointer moves.
    write_all(new_tables, _tables(spark))
    return rows


def _first_dates(change_requests: DataFrame) -> DataFrame:
    """Termination date applied per employee (smallest applicable seq)."""
    from staffline.plans import requests as rq

    reqs = rq.of(rq.requests(change_requests), "employees", "UPDATE").where(F.col("body").isNotNull()).select(
        "seq", rq.record_key_int().alias("emp_no"), rq.parse_date(rq.text("termination_date")).alias("t")
    ).where(F.col("t").isNotNull())
    return reqs.groupBy("emp_no").agg(F.min_by("t", "seq").alias("termination_date"))


def audit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    rows = changes.audit_employee_changes(_cr(spark, data_dir), hr.employees)
    audit = read_table(spark, data_dir, "audit_log")
    write_version(apply.append_audit_rows(audit, rows, "record_id"), _tables(spark), "audit_log")
    return rows


def enrich_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    new = changes.enrich_rows(hr.employees)
    write_version(apply.replace_columns(hr.employees, "emp_no", new, ["email", "phone", "country", "metadata"]),
                  _tables(spark), "employees")
    return new


def backfill_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    new = changes.backfill_titles(hr)
    write_version(apply.append_new_rows(hr.titles, new, "emp_no", DEFAULT_AS_TS), _tables(spark), "titles")
    return new


def validate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_rows(_cr(spark, data_dir))


def validate_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_unique(_cr(spark, data_dir), load_hr(spark, data_dir))


def validate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_references(_cr(spark, data_dir), load_hr(spark, data_dir))


def validate_salary_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_salary_change(_cr(spark, data_dir), load_hr(spark, data_dir).salaries)


def validate_assignment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_assignment_overlap(_cr(spark, data_dir), load_hr(spark, data_dir).dept_emp)


def validate_salary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.validate_salary_overlap(_cr(spark, data_dir), load_hr(spark, data_dir).salaries)


def ingest_hr_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the five tables with their declared schemas, write the rows that
    break no rule per table and the quarantine of (table, key, rule)."""
    hr = load_hr(spark, data_dir)
    failures = validation.stored_row_failures(hr)
    root = store_root(spark) + "/ingest"
    folder = write_version(failures, root, "quarantine")
    bad = spark.read.parquet(folder)
    keys = {"employees": "emp_no", "departments": "dept_no", "salaries": "id", "dept_emp": "id", "titles": "id"}
    for name in HR_TABLE_NAMES:
        gone = bad.where(F.col("table_name") == name).select(F.col("record_key").alias("_k")).distinct()
        table = getattr(hr, name)
        valid = table.join(gone, F.col(keys[name]).cast("string") == F.col("_k"), "left_anti")
        write_version(valid, root, name)
    return bad


def validate_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    return validation.validate_updates(_cr(spark, data_dir), hr.employees, hr.salaries)


def apply_department_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry out the department requests; the departments, the refused requests
    and the longer audit trail become current together."""
    stored = load_hr(spark, data_dir).departments
    table, summary, refused, trail = departments.apply_department_changes(_cr(spark, data_dir), stored)
    audit = apply.append_audit_rows(read_table(spark, data_dir, "audit_log"), trail, "seq")
    write_all({"departments": table, "department_refusals": refused, "audit_log": audit}, _tables(spark))
    return summary
