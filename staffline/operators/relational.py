"""Relational building blocks shared by the reports and jobs.

Search filters, paging, per-key lookups, newest-row-per-key, point-in-time and
interval-overlap joins. Each is a thin composition of DataFrame operations so
that Catalyst still pushes filters and prunes columns through it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.operators.ranking import positions

# Pages up to this depth are cut with one bounded top-k; deeper pages use the
# distributed positions, which never hold more than a partition in a task.
TOP_K_PAGE_LIMIT = 100_000


def literal_backslashes(pattern: str) -> str:
    """A LIKE pattern in which a backslash stands for itself, not for an escape."""
    return pattern.replace("\\", "\\\\")


def search_any(columns: Sequence[str], term: str) -> Column:
    """Case-insensitive substring match of ``term`` in any of ``columns``.
    ``%`` and ``_`` in ``term`` stay wildcards; NULL columns never match."""
    pattern = f"%{literal_backslashes(term)}%"
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
    return cond


def paginate(df: DataFrame, order_by: Sequence[Column], page: int = 1, page_size: int = 20) -> DataFrame:
    """Rows ``(page - 1) * page_size + 1`` .. ``page * page_size`` in
    ``order_by`` order (a total order), each carrying ``total``,
    ``total_pages`` (rounded up), ``has_next`` and ``has_prev``."""
    if page < 1:
        raise ValueError("page starts at 1")
    if not 1 <= page_size <= 100:
        raise ValueError("page_size must be between 1 and 100")
    start = (page - 1) * page_size
    if start + page_size <= TOP_K_PAGE_LIMIT:
        rows = df.orderBy(*order_by).offset(start).limit(page_size)
    else:
        ranked = positions(df, list(order_by))
        rows = ranked.where((F.col("_pos") > start) & (F.col("_pos") <= start + page_size)).orderBy("_pos")
        rows = rows.drop("_pos", "_group_n")
    total = df.agg(F.count(F.lit(1)).alias("total"))
    pages = F.ceil(F.col("total") / F.lit(page_size)).cast("long")
    return rows.crossJoin(F.broadcast(total)).select(
        *rows.columns,
        F.col("total").cast("long"),
        pages.alias("total_pages"),
        (F.lit(page) < pages).alias("has_next"),
        F.lit(page > 1).alias("has_prev"),
    )


def latest_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each ``key`` group in ``order_by`` order. Spark plans
    this as a per-partition group limit before the shuffle."""
    w = Window.partitionBy(*key).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def lookup_by_key(table: DataFrame, keys: DataFrame, key: str, live_only: bool = True) -> DataFrame:
    """Rows of ``table`` whose ``key`` appears in ``keys`` (a miss returns no
    row; a key named many times still returns one row)."""
    t = table.where(F.col("is_deleted") == F.lit(False)) if live_only else table
    return t.join(keys.select(key).where(F.col(key).isNotNull()), key, "left_semi")


def in_force_on(spells_from: str, spells_to: str, day: Column) -> Column:
    """Spell ``[from, to]`` (both ends included) contains ``day``."""
    return (F.col(spells_from) <= day) & (day <= F.col(spells_to))


def overlaps(a_from: Column, a_to: Column, b_from: Column, b_to: Column) -> Column:
    """Closed intervals share at least one day."""
    return (a_from <= b_to) & (b_from <= a_to)
