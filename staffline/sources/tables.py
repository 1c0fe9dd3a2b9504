"""Declared schemas of the records tables and a typed Parquet loader.

Parquet enforces no keys or checks, so the schema is declared here once and
every job reads through it: a file whose column types drift fails loudly at
read time instead of silently changing report types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)

_TRACKING = [
    T.StructField("created_at", TS),
    T.StructField("updated_at", TS),
    T.StructField("created_by", T.LongType()),
    T.StructField("updated_by", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("is_deleted", T.BooleanType()),
    T.StructField("deleted_at", TS),
    T.StructField("metadata", T.StringType()),
]


def _struct(fields: list[tuple[str, T.DataType]], tracking: bool = False) -> T.StructType:
    cols = [T.StructField(n, t) for n, t in fields]
    return T.StructType(cols + (list(_TRACKING) if tracking else []))


S, D, L, I, B = T.StringType(), T.DateType(), T.LongType(), T.IntegerType(), T.BooleanType()

SCHEMAS: dict[str, T.StructType] = {
    "employees": _struct(
        [
            ("emp_no", L), ("uuid", S), ("birth_date", D), ("first_name", S), ("last_name", S),
            ("middle_name", S), ("gender", S), ("hire_date", D), ("termination_date", D),
            ("status", S), ("email", S), ("phone", S), ("address_line1", S), ("address_line2", S),
            ("city", S), ("state", S), ("country", S), ("postal_code", S), ("ssn_encrypted", S),
        ],
        tracking=True,
    ),
    "departments": _struct(
        [
            ("dept_no", S), ("uuid", S), ("dept_name", S), ("description", S),
            ("manager_emp_no", L), ("budget", T.DecimalType(15, 2)), ("location", S),
            ("is_active", B),
        ],
        tracking=True,
    ),
    "salaries": _struct(
        [
            ("id", L), ("uuid", S), ("emp_no", L), ("salary", MONEY), ("currency", S),
            ("from_date", D), ("to_date", D), ("salary_type", S), ("bonus", MONEY),
            ("commission", MONEY),
        ],
        tracking=True,
    ),
    "dept_emp": _struct(
        [
            ("id", L), ("uuid", S), ("emp_no", L), ("dept_no", S), ("from_date", D),
            ("to_date", D), ("is_primary", B), ("title", S),
        ],
        tracking=True,
    ),
    "titles": _struct(
        [
            ("id", L), ("uuid", S), ("emp_no", L), ("title", S), ("from_date", D), ("to_date", D),
            ("created_at", TS), ("updated_at", TS), ("version", I), ("is_deleted", B),
        ]
    ),
    "audit_log": _struct(
        [
            ("id", L), ("table_name", S), ("record_id", L), ("action", S), ("old_values", S),
            ("new_values", S), ("changed_by", L), ("changed_at", TS), ("ip_address", S),
            ("user_agent", S), ("session_id", S), ("metadata", S),
        ]
    ),
    "change_requests": _struct(
        [
            ("seq", L), ("batch_id", L), ("received_at", TS), ("target_table", S), ("op", S),
            ("record_key", S), ("set_fields", T.ArrayType(S)), ("payload", S),
            ("requested_by", L),
        ]
    ),
    "users": _struct(
        [
            ("id", L), ("uuid", S), ("username", S), ("email", S), ("first_name", S),
            ("last_name", S), ("is_active", B), ("is_superuser", B), ("last_login", TS),
            ("failed_login_attempts", I), ("locked_until", TS), ("created_at", TS),
            ("updated_at", TS), ("metadata", S),
        ]
    ),
    "roles": _struct(
        [
            ("id", L), ("name", S), ("description", S), ("permissions", T.ArrayType(S)),
            ("is_active", B), ("created_at", TS), ("updated_at", TS),
        ]
    ),
    "user_roles": _struct([("user_id", L), ("role_id", L), ("granted_at", TS), ("granted_by", L)]),
    "api_keys": _struct(
        [
            ("id", L), ("user_id", L), ("name", S), ("scopes", T.ArrayType(S)), ("is_active", B),
            ("expires_at", TS), ("last_used_at", TS), ("created_at", TS),
        ]
    ),
    "login_attempts": _struct(
        [
            ("id", L), ("username", S), ("attempted_at", TS), ("password_ok", B),
            ("ip_address", S), ("user_agent", S),
        ]
    ),
    "performance_metrics": _struct(
        [
            ("id", L), ("metric_name", S), ("metric_value", T.DecimalType(15, 4)),
            ("metric_unit", S), ("query_id", L), ("endpoint", S), ("method", S),
            ("status_code", I), ("response_time", I), ("recorded_at", TS), ("metadata", S),
        ]
    ),
}

HR_TABLE_NAMES = ("employees", "departments", "salaries", "dept_emp", "titles")
# What a snapshot copies: keys to the system stay out of it.
ALL_TABLE_NAMES = tuple(n for n in SCHEMAS if n != "api_keys")


def table_path(root: str, name: str) -> str:
    """Location of one table under a data folder: ``{root}/{name}.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema (column pruning and filter
    pushdown still reach the Parquet scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class HRTables:
    """The five records tables every report reads."""

    employees: DataFrame
    departments: DataFrame
    salaries: DataFrame
    dept_emp: DataFrame
    titles: DataFrame


def load_hr(spark: SparkSession, root: str) -> HRTables:
    """Lazily bind the five records tables under ``root``."""
    return HRTables(*(read_table(spark, root, n) for n in HR_TABLE_NAMES))
