"""Parsing the change-request feed.

A request's body is JSON text. It is read once into ``map<string,string>``:
a body that is not a JSON object (truncated, an array, a scalar) becomes
NULL, a field absent from the body is a missing key, and an explicit JSON
null is a key holding NULL. Money and dates arrive as strings and are parsed
strictly, so ``12.5`` is never an integer and ``2025-08-`` never a date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.core import OPEN_DATE

INT_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Each target table's key column and whether it is a number.
TABLE_KEYS = {"employees": ("emp_no", True), "salaries": ("id", True), "dept_emp": ("id", True),
              "departments": ("dept_no", False)}


def requests(change_requests: DataFrame) -> DataFrame:
    """One row per request (copies share ``seq``) with ``op_u`` (upper-case
    op) and ``body`` (the parsed JSON object, or NULL)."""
    return change_requests.dropDuplicates(["seq"]).withColumn("op_u", F.upper(F.col("op"))).withColumn(
        "body", F.from_json(F.col("payload"), "map<string,string>")
    )


def of(df: DataFrame, table: str | Sequence[str], ops: str | Sequence[str]) -> DataFrame:
    tables = [table] if isinstance(table, str) else list(table)
    op_list = [ops] if isinstance(ops, str) else list(ops)
    return df.where(F.col("target_table").isin(tables) & F.col("op_u").isin(op_list))


def has(field: str) -> Column:
    """The body supplies ``field`` (possibly as an explicit null)."""
    return F.coalesce(F.map_contains_key(F.col("body"), F.lit(field)), F.lit(False))


def text(field: str) -> Column:
    return F.col("body").getItem(field)


def parse_int(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t.rlike(INT_PATTERN), t.try_cast("bigint"))


def parse_date(c: Column) -> Column:
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("date"))


def parse_amount(c: Column) -> Column:
    """Exact decimal value of a money string (up to 10 decimals kept)."""
    return F.when(c.rlike(AMOUNT_PATTERN), c.try_cast("decimal(38,10)"))


def bad(field: str, parser) -> Column:
    """The body holds a non-null ``field`` that does not parse."""
    return text(field).isNotNull() & parser(text(field)).isNull()


def money(field: str, default: str | None = None) -> Column:
    """Amount rounded half-up to 2 places; ``default`` if absent; NULL for
    an explicit null."""
    v = F.round(parse_amount(text(field)), 2).cast("decimal(12,2)")
    if default is None:
        return v
    return F.when(has(field), v).otherwise(F.lit(default).cast("decimal(12,2)"))


def with_default(field: str, default, cast: str | None = None) -> Column:
    v = text(field) if cast is None else (parse_date(text(field)) if cast == "date" else text(field).cast(cast))
    return F.when(has(field), v).otherwise(F.lit(default))


def end_date(field: str = "to_date") -> Column:
    """A spell end for overlap checks: absent or null means still open."""
    return F.coalesce(parse_date(text(field)), F.lit(OPEN_DATE))


def record_key_int() -> Column:
    return parse_int(F.col("record_key"))
