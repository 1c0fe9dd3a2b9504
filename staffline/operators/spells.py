"""Effective-dated histories cut into periods.

A history holds spells (``from_date`` to ``to_date``, both inclusive) that may
overlap. On a day that several of a key's spells cover, the one with the latest
``from_date`` counts, then the one with the larger id.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.core import OPEN_DATE


def cut(histories: Mapping[str, tuple[DataFrame, Sequence[str]]], key: str = "emp_no") -> DataFrame:
    """Cut each key's time at every start and end of a spell in any history.

    ``histories`` names each history with its rows and the columns to keep.
    Returns key, valid_from, valid_to and, under each history's name, a struct of the
    columns of the spell that counts, NULL where there is none. Periods that no
    spell covers are left out. A spell without an end or that ends before it starts covers no day.
    """
    spells = {name: df.select(key, "from_date", "to_date", "id", F.struct(*columns).alias("kept")).where("from_date <= to_date")
              for name, (df, columns) in histories.items()}
    bounds = None
    for df in spells.values():
        own = df.select(key, F.explode(F.array(
            "from_date", F.when(F.col("to_date") < F.lit(OPEN_DATE), F.date_add("to_date", 1)))).alias("valid_from"))
        bounds = own if bounds is None else bounds.unionByName(own)
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    pieces = (bounds.where(F.col("valid_from").isNotNull()).distinct()
              .withColumn("valid_to", F.coalesce(F.date_sub(following, 1), F.lit(OPEN_DATE))))

    # All histories meet the pieces in one join; each keeps the newest spell of a piece.
    rows = None
    for name in spells:
        own = spells[name].select(key, "from_date", "to_date", *[
            (F.struct("from_date", "id", "kept") if name == other else F.lit(None)).alias(other) for other in spells])
        rows = own if rows is None else rows.unionByName(own)
    newest = [F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(f"{name}.from_date", f"{name}.id"))).alias(name)
              for name in spells]
    covered = pieces.join(rows, key).where(F.col("valid_from").between(F.col("from_date"), F.col("to_date")))
    return covered.groupBy(key, "valid_from", "valid_to").agg(*newest).select(
        key, "valid_from", "valid_to", *[F.col(f"{name}.kept").alias(name) for name in spells])


def joined(periods: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Make one period of those that follow each other without a gap and carry
    equal ``values`` (NULL equals NULL)."""
    order = Window.partitionBy(key).orderBy("valid_from")
    before = lambda c: F.lag(c).over(order)
    same = F.date_add(before("valid_to"), 1) == F.col("valid_from")
    for c in values:
        same = same & before(c).eqNullSafe(F.col(c))
    marked = periods.withColumn("_new", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
    return (marked.withColumn("_run", F.sum("_new").over(order)).groupBy(key, "_run", *values)
            .agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"))
            .select(key, "valid_from", "valid_to", *values))
