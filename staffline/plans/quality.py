"""Data-quality review of the effective-dated histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.core import OPEN_DATE, is_live
from staffline.sources.tables import HRTables


def _spell_counts(spells: DataFrame, table: str) -> DataFrame:
    """Per employee: overlapping pairs, open spells and gaps of live spells.

    Overlapping pairs are counted without forming pairs: of the n(n-1)/2
    pairs, a pair does not overlap exactly when one spell ends before the
    other starts, and for each spell the number of spells ending before it
    starts is a running count over a merged stream of start and end events.
    """
    s = spells.where(is_live() & F.col("to_date").isNotNull()).select("emp_no", "id", "from_date", "to_date")
    by_emp = Window.partitionBy("emp_no")
    # Events: an end (kind 1) counts for starts strictly after it, so at equal
    # dates starts (kind 0) sort first.
    starts = s.select("emp_no", F.col("from_date").alias("d"), F.lit(0).alias("kind"),
                      (F.col("to_date") < F.col("from_date")).cast("int").alias("self_before"))
    ends = s.select("emp_no", F.col("to_date").alias("d"), F.lit(1).alias("kind"), F.lit(0).alias("self_before"))
    ev = starts.unionByName(ends)
    w = by_emp.orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, 0)
    ended = ev.withColumn("ended_before", F.sum("kind").over(w))
    apart = ended.where(F.col("kind") == 0).groupBy("emp_no").agg(
        F.sum(F.col("ended_before") - F.col("self_before")).alias("apart"), F.count(F.lit(1)).alias("n")
    )
    # Two spells can each end before the other starts if one of them ends before
    # its own start. Such a pair was counted twice as apart.
    turned = s.where("to_date < from_date").select(
        "emp_no", F.col("id").alias("t_id"), F.col("from_date").alias("t_from"), F.col("to_date").alias("t_to"))
    twice = s.join(turned, "emp_no").where(
        (F.col("t_to") < F.col("from_date")) & (F.col("to_date") < F.col("t_from")) & (F.col("id") != F.col("t_id"))
        & ((F.col("to_date") >= F.col("from_date")) | (F.col("id") < F.col("t_id")))
    ).groupBy("emp_no").agg(F.count(F.lit(1)).alias("twice"))
    order = by_emp.orderBy("from_date", "id")
    gaps = s.withColumn("prev_to", F.lag("to_date").over(order)).groupBy("emp_no").agg(
        F.count(F.when(F.datediff(F.col("from_date"), F.col("prev_to")) > 1, 1)).alias("gaps"),
        F.count(F.when(F.col("to_date") == F.lit(OPEN_DATE), 1)).alias("open_spells"),
    )
    out = apart.join(gaps, "emp_no").join(twice, "emp_no", "left").select(
        F.lit(table).alias("table_name"), "emp_no",
        (F.col("n") * (F.col("n") - 1) / 2 - F.col("apart") + F.coalesce("twice", F.lit(0))).cast("long").alias("overlap_pairs"),
        F.col("open_spells").cast("long"), F.col("gaps").cast("long"),
    )
    return out.where((F.col("overlap_pairs") > 0) | (F.col("open_spells") > 1) | (F.col("gaps") > 0))


def spell_integrity(hr: HRTables) -> DataFrame:
    """Per history table and employee: overlapping pairs, several open
    spells and gaps among live spells, for data-quality review."""
    parts = [_spell_counts(hr.salaries, "salaries"), _spell_counts(hr.dept_emp, "dept_emp"),
             _spell_counts(hr.titles, "titles")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


SPELL_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, e.emp_no, coalesce(p.pairs, 0) AS overlap_pairs, e.open_spells, coalesce(g.gaps, 0) AS gaps
FROM (SELECT emp_no, count(CASE WHEN to_date = DATE '9999-12-31' THEN 1 END) AS open_spells FROM {t}
  WHERE NOT is_deleted AND to_date IS NOT NULL GROUP BY emp_no) e
LEFT JOIN (SELECT a.emp_no, count(*) AS pairs FROM {t} a JOIN {t} b ON a.emp_no = b.emp_no AND a.id < b.id
  AND a.from_date <= b.to_date AND b.from_date <= a.to_date
  WHERE NOT a.is_deleted AND NOT b.is_deleted AND a.to_date IS NOT NULL AND b.to_date IS NOT NULL GROUP BY a.emp_no) p
  USING (emp_no)
LEFT JOIN (SELECT emp_no, count(*) AS gaps FROM (SELECT emp_no, from_date,
  lag(to_date) OVER (PARTITION BY emp_no ORDER BY from_date, id) AS prev_to FROM {t}
  WHERE NOT is_deleted AND to_date IS NOT NULL) WHERE from_date - prev_to > 1 GROUP BY emp_no) g USING (emp_no)
WHERE coalesce(p.pairs, 0) > 0 OR e.open_spells > 1 OR coalesce(g.gaps, 0) > 0"""
    for t in ("salaries", "dept_emp", "titles")
)
