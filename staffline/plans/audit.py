"""Audit-trail reports: monthly volume, each record's latest image, pay changes
that were never audited, and what retention periods drop."""

from __future__ import annotations

import datetime as _dt

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.core import DEFAULT_AS_TS, as_ts, is_live, ts_lit
from staffline.functions.months import shift_months_ts
from staffline.plans import requests as rq


def audit_activity(audit: DataFrame) -> DataFrame:
    """Rows per month of ``changed_at``, table and action, with distinct
    and missing ``changed_by``."""
    return audit.groupBy(
        F.date_format("changed_at", "yyyy-MM").alias("month"), "table_name", "action"
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("changed_by").alias("distinct_changers"),
        F.count(F.when(F.col("changed_by").isNull(), 1)).alias("unattributed"),
    )


AUDIT_ACTIVITY_SQL = """
SELECT strftime(changed_at, '%Y-%m') AS month, table_name, action, count(*) AS changes,
  count(DISTINCT changed_by) AS distinct_changers, count(CASE WHEN changed_by IS NULL THEN 1 END) AS unattributed
FROM audit_log GROUP BY 1, 2, 3
"""


def audit_latest_images(audit: DataFrame, as_ts_: _dt.datetime = DEFAULT_AS_TS) -> DataFrame:
    """Per audited record, its last image up to ``as_ts_`` (latest
    ``changed_at``, then larger id) and how many changes it had by then.
    ``max_by`` keeps one row per record in each task before the shuffle."""
    rows = audit.where(F.col("changed_at") <= ts_lit(as_ts_))
    last = F.max_by(
        F.struct("action", "changed_at", "changed_by", "new_values"), F.struct("changed_at", "id")
    )
    out = rows.groupBy("table_name", "record_id").agg(last.alias("l"), F.count(F.lit(1)).alias("changes"))
    return out.select(
        "table_name", "record_id", F.col("l.action").alias("last_action"),
        F.col("l.changed_at").alias("last_changed_at"), F.col("l.changed_by").alias("last_changed_by"),
        F.col("l.new_values").alias("image"), "changes",
    )


AUDIT_LATEST_IMAGES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY table_name, record_id ORDER BY changed_at DESC, id DESC) AS rn,
  count(*) OVER (PARTITION BY table_name, record_id) AS changes
  FROM audit_log WHERE changed_at <= TIMESTAMP '2026-07-01 00:00:00')
SELECT table_name, record_id, action AS last_action, changed_at AS last_changed_at, changed_by AS last_changed_by,
  new_values AS image, changes FROM r WHERE rn = 1
"""


def purge_cutoff(as_ts_: _dt.datetime = DEFAULT_AS_TS, cutoff: _dt.datetime | None = None) -> _dt.datetime:
    return as_ts(cutoff) if cutoff is not None else shift_months_ts(as_ts(as_ts_), -12)


def retention_split(audit: DataFrame, cutoff: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(kept rows, one-row count summary). A row goes when ``changed_at`` is
    strictly before the cutoff; NULL times stay."""
    gone = F.coalesce(F.col("changed_at") < ts_lit(cutoff), F.lit(False))
    kept = audit.where(~gone)
    summary = audit.agg(
        F.count(F.when(gone, 1)).alias("purged"), F.count(F.when(~gone, 1)).alias("kept")
    ).select(ts_lit(cutoff).alias("cutoff"), F.col("purged").cast("long"), F.col("kept").cast("long"))
    return kept, summary


def retention_purge(audit: DataFrame, path: str, as_ts_: _dt.datetime = DEFAULT_AS_TS,
                    cutoff: _dt.datetime | None = None) -> DataFrame:
    """Rewrite the trail without purged rows into ``path`` and return the
    one-row summary of the cutoff, purged and kept rows."""
    cut = purge_cutoff(as_ts_, cutoff)
    kept, summary = retention_split(audit, cut)
    kept.write.mode("errorifexists").parquet(path)
    return summary


RETENTION_PURGE_SQL = """
SELECT TIMESTAMP '2025-07-01 00:00:00' AS cutoff,
  count(CASE WHEN changed_at < TIMESTAMP '2025-07-01 00:00:00' THEN 1 END) AS purged,
  count(CASE WHEN changed_at IS NULL OR changed_at >= TIMESTAMP '2025-07-01 00:00:00' THEN 1 END) AS kept
FROM audit_log
"""


#: Table, time column and whole months that its rows are kept.
RETENTION_RULES = (("audit_log", "changed_at", 12), ("login_attempts", "attempted_at", 6),
                   ("performance_metrics", "recorded_at", 3), ("api_keys", "expires_at", 0))


def retention_sweep(tables: Mapping[str, DataFrame], rules: Sequence[tuple[str, str, int]] = RETENTION_RULES,
                    as_ts_: _dt.datetime | str = DEFAULT_AS_TS) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply retention periods to ``tables``: a row goes when a rule's time is
    strictly before the rule's cutoff; a NULL time keeps it.

    Returns each table without the rows that any of its rules drops, and one row per rule: how
    many rows it drops and keeps, and the oldest time kept."""
    kept: dict[str, DataFrame] = {}
    summary = None
    for name, column, months in rules:
        cutoff = ts_lit(shift_months_ts(as_ts(as_ts_), -months))
        gone = F.coalesce(F.col(column) < cutoff, F.lit(False))
        kept[name] = kept.get(name, tables[name]).where(~gone)
        row = tables[name].agg(F.count(F.when(gone, 1)).alias("purged"), F.count(F.when(~gone, 1)).alias("kept"),
                               F.min(F.when(~gone, F.col(column))).alias("oldest_kept"))
        row = row.select(F.lit(name).alias("table_name"), F.lit(column).alias("time_column"), cutoff.alias("cutoff"),
                         "purged", "kept", "oldest_kept")
        summary = row if summary is None else summary.unionByName(row)
    if summary is None:
        raise ValueError("no retention rules")
    return kept, summary


RETENTION_SWEEP_SQL = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS time_column, cutoff, count(*) FILTER ({column} < cutoff) AS purged,
  count(*) FILTER ({column} IS NULL OR {column} >= cutoff) AS kept, min({column}) FILTER ({column} >= cutoff) AS oldest_kept
FROM {table}, (SELECT TIMESTAMP '{DEFAULT_AS_TS}' - INTERVAL {months} MONTH AS cutoff) GROUP BY cutoff"""
    for table, column, months in RETENTION_RULES)


def pay_change_audit(salaries: DataFrame, audit: DataFrame) -> DataFrame:
    """Per employee and year, pay changes in the pay history, those that the audit
    trail records, and those of the history that it has no record of."""
    order = Window.partitionBy("emp_no").orderBy("from_date", "id")
    live = salaries.where(is_live()).select("id", "emp_no", "from_date", "salary")
    history = (live.withColumn("_before", F.lag("salary").over(order)).where(~F.col("_before").eqNullSafe(F.col("salary")))
               .select("id", "emp_no", F.year("from_date").alias("year")))
    images = audit.where("table_name = 'salaries' and action in ('INSERT', 'UPDATE')").select(
        "record_id", "action", *[F.from_json(c, "map<string,string>").alias(c) for c in ("old_values", "new_values")])
    pay = lambda side: rq.parse_amount(F.col(side)["salary"])
    recorded = images.select(
        "record_id", rq.parse_int(F.col("new_values")["emp_no"]).alias("emp_no"),
        F.year(rq.parse_date(F.col("new_values")["from_date"])).alias("year"), pay("new_values").alias("_new"),
        ((F.col("action") == "INSERT") | ~pay("old_values").eqNullSafe(pay("new_values"))).alias("_sets"),
    ).where("_sets and emp_no is not null and year is not null and _new is not null")
    seen = recorded.select(F.col("record_id").alias("id")).distinct().withColumn("_seen", F.lit(True))
    count = lambda condition: F.count(F.when(condition, 1))
    both = history.join(seen, "id", "left").select(
        "emp_no", "year", F.lit(True).alias("_own"), F.col("_seen").isNull().alias("_lost")
    ).unionByName(recorded.select("emp_no", "year", F.lit(False).alias("_own"), F.lit(False).alias("_lost")))
    return both.groupBy("emp_no", "year").agg(
        count(F.col("_own")).alias("history_changes"), count(~F.col("_own")).alias("recorded_changes"),
        count(F.col("_lost")).alias("unaudited_changes"))


PAY_CHANGE_AUDIT_SQL = """
WITH l AS (SELECT id, emp_no, year(from_date) AS year, salary, lag(salary) OVER (PARTITION BY emp_no ORDER BY from_date, id) AS prev
    FROM salaries WHERE NOT is_deleted),
  h AS (SELECT * FROM l WHERE prev IS DISTINCT FROM salary),
  j AS (SELECT record_id, action, TRY_CAST(new_values ->> 'emp_no' AS BIGINT) AS emp_no,
      year(TRY_CAST(new_values ->> 'from_date' AS DATE)) AS year, TRY_CAST(old_values ->> 'salary' AS DECIMAL(38,10)) AS old_pay,
      TRY_CAST(new_values ->> 'salary' AS DECIMAL(38,10)) AS new_pay
    FROM audit_log WHERE table_name = 'salaries' AND action IN ('INSERT', 'UPDATE')),
  r AS (SELECT * FROM j WHERE (action = 'INSERT' OR old_pay IS DISTINCT FROM new_pay)
    AND emp_no IS NOT NULL AND year IS NOT NULL AND new_pay IS NOT NULL),
  b AS (SELECT emp_no, year, 1 AS h, 0 AS r, CASE WHEN id IN (SELECT record_id FROM r) THEN 0 ELSE 1 END AS u FROM h
    UNION ALL SELECT emp_no, year, 0, 1, 0 FROM r)
SELECT emp_no, year, count(*) FILTER (h = 1) AS history_changes, count(*) FILTER (r = 1) AS recorded_changes,
  count(*) FILTER (u = 1) AS unaudited_changes FROM b GROUP BY 1, 2
"""
