"""Gapless numbers within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.operators.ranking import checkpointed


def numbered(df: DataFrame, key: str, name: str, order: Sequence[str]) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``key`` (null is a value).

    A group is numbered partition by partition, there by ``order``, and the parts are then lined up
    by their counts, so that no task gets a whole group. The rows are
    checkpointed with their partition first: a lost executor can't deal them
    out anew and change the numbers.
    """
    dealt = checkpointed(df.withColumn("_part", F.spark_partition_id()))
    group = ["_part", key]
    counts = dealt.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_part").alias("_p"), F.col(key).alias("_k"),
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return (dealt.withColumn("_place", place)
            .join(offsets, (F.col("_part") == F.col("_p")) & F.col(key).eqNullSafe(F.col("_k")))
            .withColumn(name, F.col("_before") + F.col("_place") - 1)
            .drop("_part", "_p", "_k", "_before", "_place"))
