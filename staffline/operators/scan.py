"""Running aggregates per key that split hot keys across tasks.

A window ``PARTITION BY key ORDER BY ...`` runs one key in one task, so an
account holding a tenth of all rows becomes one straggler. Here the rows are
first range-partitioned on ``(key, order)`` (Spark samples the full composite
key, so a hot key spans many balanced partitions) and tagged with their
partition. A running aggregate is then

* local: a window over each (key, partition) chunk, bounded by a partition;
* carry: the aggregate of the key's earlier chunks, from one small row per
  chunk;

combined per row. Sums and maxima combine this way; the tagged rows are
checkpointed so every branch sees the same chunks. Keys small enough for one
task (checked with one aggregate) skip all this and use a plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffline.operators.ranking import _null_safe_join, checkpointed

CHUNK = "_chunk"

# A key with at most this many rows is scanned in one task by a plain window;
# beyond it the rows are split into range-partition chunks.
MAX_ROWS_PER_TASK = 5_000_000


def largest_key_rows(df: DataFrame, key: Sequence[str]) -> int:
    """Rows of the most frequent key (one small aggregate, map-side combined)."""
    row = df.groupBy(*key).count().agg(F.max("count").alias("m")).first()
    return int(row["m"] or 0) if row is not None else 0


def chunked(df: DataFrame, key: Sequence[str], order: Sequence[Column],
            max_rows_per_task: int = MAX_ROWS_PER_TASK) -> DataFrame:
    """Prepare ``df`` for :func:`running`. When some key holds more than
    ``max_rows_per_task`` rows, the rows are sorted by ``(key, order)`` across
    range partitions, tagged with their partition and materialized; otherwise
    ``df`` is returned as it is and each key is scanned by one window."""
    if largest_key_rows(df, key) <= max_rows_per_task:
        return df
    return checkpointed(
        df.orderBy(*[F.col(k).asc_nulls_first() for k in key], *order).withColumn(CHUNK, F.spark_partition_id())
    )


def running(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column],
    name: str,
    kind: str,
    value: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``name``: the running ``kind`` ('sum' or 'max') of
    ``value`` over the key's earlier rows in ``order`` (and the row itself
    when ``inclusive``). ``df`` must come from :func:`chunked`; NULL values
    are ignored, and an empty running max is NULL (an empty sum is 0)."""
    if kind not in ("sum", "max"):
        raise ValueError("kind is 'sum' or 'max'")
    agg = F.sum if kind == "sum" else F.max
    if CHUNK not in df.columns:
        frame = Window.partitionBy(*key).orderBy(*order).rowsBetween(
            Window.unboundedPreceding, 0 if inclusive else -1)
        out = agg(value).over(frame)
        return df.withColumn(name, F.coalesce(out, F.lit(0)) if kind == "sum" else out)
    w = Window.partitionBy(*key, CHUNK).orderBy(*order)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    with_value = df.withColumn("_v", value)
    local = with_value.withColumn("_local", agg("_v").over(frame))
    totals = with_value.groupBy(*key, CHUNK).agg(agg("_v").alias("_t"))
    before = Window.partitionBy(*key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*key, CHUNK, agg("_t").over(before).alias("_carry"))
    joined = _null_safe_join(local, carry, [*key, CHUNK])
    if kind == "sum":
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        combined = F.greatest(F.col("_carry"), F.col("_local"))
    return joined.withColumn(name, combined).drop("_v", "_local", "_carry")
