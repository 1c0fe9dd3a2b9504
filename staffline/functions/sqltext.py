"""Builders for the reference SQL (DuckDB dialect) kept beside each report.

The reference SQL states what a report returns in plain set-based SQL; tests
run it on DuckDB over the same Parquet tables and compare. These helpers only
spell out the exact half-up arithmetic so that each statement stays readable.
"""

from __future__ import annotations


def mean_sql(x: str, value_scale: int = 2, scale: int = 2, precision: int = 16) -> str:
    """Exact half-up mean of ``x`` with at most ``value_scale`` decimals."""
    u = f"CAST(sum({x}) * {10**value_scale} AS HUGEINT)"
    n = f"count({x})"
    q = f"((2 * abs({u}) * {10**scale} + {n} * {10**value_scale}) // (2 * {n} * {10**value_scale}))"
    return (
        f"CASE WHEN {n} = 0 THEN NULL ELSE CAST(CAST(sign({u}) * {q} AS DECIMAL(38,0)) "
        f"/ {10**scale} AS DECIMAL({precision},{scale})) END"
    )


def mean_of_sql(total: str, n: str, value_scale: int = 2, scale: int = 2, precision: int = 16) -> str:
    u = f"CAST(({total}) * {10**value_scale} AS HUGEINT)"
    q = f"((2 * abs({u}) * {10**scale} + ({n}) * {10**value_scale}) // (2 * ({n}) * {10**value_scale}))"
    return (
        f"CASE WHEN coalesce({n}, 0) = 0 THEN NULL ELSE CAST(CAST(sign({u}) * {q} AS DECIMAL(38,0)) "
        f"/ {10**scale} AS DECIMAL({precision},{scale})) END"
    )


def pct_sql(part: str, whole: str, scale: int = 2, precision: int = 12) -> str:
    """``100 * part / whole`` for non-negative integer counts, half-up."""
    q = f"((2 * CAST({part} AS HUGEINT) * {100 * 10**scale} + ({whole})) // (2 * ({whole})))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) / {10**scale} AS DECIMAL({precision},{scale}))"


def ratio_sql(num: str, den: str, scale: int = 2, precision: int = 16) -> str:
    """``num / den`` for exact decimals, half-up; NULL when ``den`` is 0/NULL."""
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    q = f"((2 * abs({n}) * {10**scale} + abs({d})) // (2 * abs({d})))"
    return (
        f"CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL ELSE "
        f"CAST(CAST(sign({n}) * sign({d}) * {q} AS DECIMAL(38,0)) / {10**scale} AS DECIMAL({precision},{scale})) END"
    )


def median_sql(x: str, precision: int = 16) -> str:
    """Interpolated median of a money column rounded half-up to 2 places."""
    return f"CAST(round(median(CAST({x} * 100 AS DOUBLE))) / 100 AS DECIMAL({precision},2))"


def service_years_sql(hire: str, as_of: str) -> str:
    """Days / 365.25 rounded half-up to 2 places, as 400 * days / 1461."""
    d = f"(DATE '{as_of}' - {hire})"
    q = f"((2 * abs({d}) * 400 + 1461) // 2922)"
    return f"CAST(CAST(sign({d}) * {q} AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2))"


def age_sql(birth: str, as_of: str) -> str:
    return (
        f"CAST(year(DATE '{as_of}') - year({birth}) - CASE WHEN month(DATE '{as_of}') * 100 + day(DATE '{as_of}') "
        f"< month({birth}) * 100 + day({birth}) THEN 1 ELSE 0 END AS INTEGER)"
    )


def pct_change_sql(new: str, old: str, precision: int = 10) -> str:
    """``100 * (new - old) / old`` for money, half-up to 2 places; NULL when
    ``old`` is NULL or 0."""
    return ratio_sql(f"(({new}) - ({old})) * 100", old, precision=precision)


# ------------------------------------------------------- change-request SQL

REQUESTS_SQL = (
    "(SELECT DISTINCT *, upper(op) AS op_u, "
    "coalesce((CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT', false) AS is_obj "
    "FROM change_requests)"
)


def int_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def date_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END)"


def amount_sql(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+([.][0-9]+)?') THEN TRY_CAST({x} AS DECIMAL(38,10)) END)"


def field_sql(f: str, body: str = "payload") -> str:
    """Text of body field ``f`` (NULL when absent or null); only for objects."""
    return f"(CASE WHEN is_obj THEN {body} ->> '$.{f}' END)"


def has_sql(f: str, body: str = "payload") -> str:
    return f"coalesce(CASE WHEN is_obj THEN json_exists({body}, '$.{f}') END, false)"
