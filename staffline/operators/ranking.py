"""Distributed ranks, tiles and exact medians.

A window with no PARTITION BY moves every row into one task, and a window
partitioned by department puts a whole hot department (a quarter of the rows)
into one task. Both are avoided here:

1. The rows are globally sorted by ``(group keys, order keys)``. Spark's range
   partitioner samples the full composite key, so a hot group or a hot value
   is spread over many balanced partitions.
2. Each row is tagged with ``monotonically_increasing_id`` (partition index in
   the high bits, position in the partition in the low bits) and the tagged
   rows are checkpointed, so every later branch sees the same positions even
   if executors are lost and tasks rerun.
3. Per-partition row counts (one row per partition, a proven small bound) are
   turned into offsets and broadcast back, giving each row its global position.
4. The first global position of each group (and of each tie) is an ordinary
   map-side-combined aggregate, joined back on the group keys.

This reproduces ``row_number``, ``rank``, ``ntile`` and ``percent_rank``
exactly, ties and NULLs included.

Where only ties matter (``rank``, ``percent_rank``) or only the middle value
(exact medians), rows are first counted per distinct (group, value) and only
those distinct values are ordered, with running sums that split a group with
very many distinct values across tasks (``value_ranks``, ``exact_median``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def checkpoint_dir(spark) -> str:
    """The shared checkpoint folder the session names in
    ``spark.checkpoint.dir``. A session without one gets a folder under its
    warehouse directory, which is shared storage on a cluster."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(path)
    return path


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    if not keys:
        return left.crossJoin(F.broadcast(right))
    renamed = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"__k_{k}" for k in keys])


def positions(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    tie_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``_pos`` (1-based position inside the ``partition_by`` group in
    ``order_by`` order), ``_group_n`` (group size) and, with ``tie_by``,
    ``_rank`` (1 plus the number of group rows strictly before the row's tie
    on ``tie_by``; rows equal on ``tie_by``, NULLs included, share it).

    ``order_by`` should be a total order (end it with a unique key) so that
    ``_pos`` is reproducible; ties in ``tie_by`` must be contiguous in it.
    """
    keys = [F.col(c).asc_nulls_first() for c in partition_by]
    tagged = checkpointed(
        df.orderBy(*keys, *order_by).withColumn("_mid", F.monotonically_increasing_id())
    )
    pid = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_c"))
    offsets = counts.select(
        "_pid",
        (F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).fillna(0, subset=["_off"])
    with_pos = (
        tagged.withColumn("_pid", pid)
        .join(F.broadcast(offsets), "_pid")
        .withColumn("_gpos", F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop("_pid", "_off", "_mid")
    )
    if partition_by:
        groups = with_pos.groupBy(*partition_by).agg(
            F.min("_gpos").alias("_gfirst"), F.count(F.lit(1)).alias("_group_n")
        )
        out = _null_safe_join(with_pos, groups, list(partition_by))
    else:
        # One group: its size is the sum of the partition counts.
        total = counts.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("_group_n"))
        out = with_pos.crossJoin(F.broadcast(total)).withColumn("_gfirst", F.lit(1).cast("long"))
    out = out.withColumn("_pos", F.col("_gpos") - F.col("_gfirst") + 1)
    if tie_by is not None:
        ties = with_pos.groupBy(*partition_by, *tie_by).agg(F.min("_gpos").alias("_tfirst"))
        out = _null_safe_join(out, ties, [*partition_by, *tie_by])
        out = out.withColumn("_rank", F.col("_tfirst") - F.col("_gfirst") + 1).drop("_tfirst")
    return out.drop("_gpos", "_gfirst")


def ntile_from_position(pos: Column, n: Column, tiles: int) -> Column:
    """Tile 1..``tiles`` of row ``pos`` of ``n``, as SQL NTILE assigns it:
    sizes differ by at most one, larger tiles first; with ``n < tiles`` the
    tiles are 1..n."""
    q = F.floor(n / tiles).cast("long")
    m = (n % tiles).cast("long")
    big = m * (q + 1)
    first = F.floor((pos - 1) / (q + 1)) + 1
    rest = m + F.floor((pos - 1 - big) / F.when(q == 0, 1).otherwise(q)) + 1
    return F.when(pos <= big, first).otherwise(rest).cast("long")


def percent_rank_from_rank(rank: Column, n: Column) -> Column:
    """``(rank - 1) / (n - 1)``, 0 for a single row."""
    return F.when(n <= 1, F.lit(0.0)).otherwise((rank - 1).cast("double") / (n - 1).cast("double"))


def exact_median(df: DataFrame, group_by: Sequence[str], value: str) -> DataFrame:
    """Exact interpolated median of numeric column ``value`` per group.

    NULL values are ignored. Rows are counted per distinct (group, value)
    with map-side combining; a running sum over the distinct values gives
    each value's rank range, and the value(s) covering the middle rank(s) are
    averaged. No group's values are ever held in one task's memory, and only
    distinct values are ordered. Returns ``group_by`` columns plus ``median``
    (double).
    """
    from staffline.operators import scan

    keys = list(group_by)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = vals.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_cnt"))
    order = [F.col("_v").asc()]
    cum = scan.running(scan.chunked(counts, keys, order), keys, order, "_before", "sum", F.col("_cnt"),
                       inclusive=False)
    sizes = counts.groupBy(*keys).agg(F.sum("_cnt").alias("_n"))
    ranked = _null_safe_join(cum, sizes, keys) if keys else cum.crossJoin(F.broadcast(sizes))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.ceil((F.col("_n") + 1) / 2)

    def covers(r):
        return (F.col("_before") < r) & (r <= F.col("_before") + F.col("_cnt"))

    middle = ranked.where(covers(lo) | covers(hi))
    return middle.groupBy(*keys).agg(F.avg("_v").alias("median"))


def value_ranks(df: DataFrame, value: str, order: Column, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``_rank`` (SQL RANK: 1 plus the rows of the group strictly before
    the row's value in ``order``; equal values, NULLs included, share it) and
    ``_group_n`` (group size).

    Only the distinct (group, value) pairs are ordered: rows are counted per
    pair with map-side combining, a running sum over the pairs gives the rows
    before each value, and the result is joined back on (group, value). The
    running sum splits a group across tasks when it has very many distinct
    values (:mod:`staffline.operators.scan`).
    """
    from staffline.operators import scan

    keys = list(partition_by)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))
    ordered = scan.chunked(counts, keys, [order])
    before = scan.running(ordered, keys, [order], "_before", "sum", F.col("_cnt"), inclusive=False)
    sizes = counts.groupBy(*keys).agg(F.sum("_cnt").alias("_group_n"))
    table = before.select(*keys, value, (F.col("_before") + 1).alias("_rank"))
    table = _null_safe_join(table, sizes, keys) if keys else table.crossJoin(F.broadcast(sizes))
    return _null_safe_join(df, table, [*keys, value])
