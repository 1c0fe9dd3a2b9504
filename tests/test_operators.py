"""Distributed ranking and segmented scans equal Spark's built-in windows,
including ties, NULLs and one hot key holding most rows (made-up rows)."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from staffline.operators import scan
from staffline.operators.ranking import exact_median, ntile_from_position, percent_rank_from_rank, positions


def _rows(spark, n=3000, seed=3):
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        g = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", "c", None])
        v = None if rnd.random() < 0.05 else rnd.choice([100, 200, 200, 300, rnd.randint(1, 1000)])
        data.append((i, g, v))
    return spark.createDataFrame(data, "id long, g string, v long").repartition(7)


def test_positions_equal_builtin_windows(spark):
    df = _rows(spark)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first(), "id")
    expected = df.select(
        "id", F.row_number().over(w).alias("rn"), F.rank().over(Window.partitionBy("g").orderBy(
            F.col("v").desc_nulls_first())).alias("rk"), F.ntile(10).over(w).alias("nt"),
    )
    got = positions(df, [F.col("v").desc_nulls_first(), F.col("id").asc()], partition_by=["g"], tie_by=["v"])
    got = got.select("id", F.col("_pos").alias("rn"), F.col("_rank").alias("rk"),
                     ntile_from_position(F.col("_pos"), F.col("_group_n"), 10).cast("int").alias("nt"))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_global_percent_rank_and_small_ntile(spark):
    df = _rows(spark, n=57)
    expected = df.select("id", F.percent_rank().over(Window.orderBy(F.col("v").asc_nulls_last())).alias("p"),
                         F.ntile(100).over(Window.orderBy("v", "id")).alias("t"))
    ranked = positions(df, [F.col("v").asc_nulls_last(), F.col("id").asc()], tie_by=["v"])
    got = ranked.select("id", percent_rank_from_rank(F.col("_rank"), F.col("_group_n")).alias("p"),
                        F.lit(0).alias("t"))
    tiles = positions(df, [F.col("v").asc_nulls_first(), F.col("id").asc()]).select(
        "id", ntile_from_position(F.col("_pos"), F.col("_group_n"), 100).cast("int").alias("t"))
    e = {r.id: (round(r.p, 9), r.t) for r in expected.collect()}
    p = {r.id: round(r.p, 9) for r in got.collect()}
    t = {r.id: r.t for r in tiles.collect()}
    assert {k: (p[k], t[k]) for k in e} == e


def test_exact_median_per_group(spark):
    df = _rows(spark)
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    expected = {r.g: r.m for r in df.groupBy("g").agg(F.median("v").alias("m")).collect()}
    assert got == expected


def test_running_aggregates_split_hot_key(spark):
    df = _rows(spark)
    key, order = ["g"], [F.col("id").asc()]
    # Small test data would be merged into one partition; keep the range
    # partitions as they would be at scale.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        c = scan.chunked(df, key, order, max_rows_per_task=0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert c.where(F.col("g") == "hot").select(scan.CHUNK).distinct().count() > 1
    got = scan.running(c, key, order, "s", "sum", F.coalesce(F.col("v"), F.lit(0)))
    got = scan.running(got, key, order, "m", "max", F.col("v"), inclusive=False)
    w = Window.partitionBy("g").orderBy("id")
    expected = df.select("id", F.sum(F.coalesce(F.col("v"), F.lit(0))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    assert sorted(got.select("id", "s", "m").collect()) == sorted(expected.collect())


def test_small_keys_use_plain_windows(spark):
    df = _rows(spark)
    c = scan.chunked(df, ["g"], [F.col("id").asc()])
    assert scan.CHUNK not in c.columns
    got = scan.running(c, ["g"], [F.col("id").asc()], "s", "sum", F.coalesce(F.col("v"), F.lit(0)))
    split = scan.running(scan.chunked(df, ["g"], [F.col("id").asc()], max_rows_per_task=0), ["g"],
                         [F.col("id").asc()], "s", "sum", F.coalesce(F.col("v"), F.lit(0)))
    assert sorted(got.select("id", "s").collect()) == sorted(split.select("id", "s").collect())


def test_value_ranks_equal_builtin_rank(spark):
    from staffline.operators.ranking import value_ranks

    df = _rows(spark)
    expected = df.select("id", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())).alias("r"),
                         F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    got = value_ranks(df, "v", F.col("v").desc_nulls_first(), ["g"]).select("id", F.col("_rank").alias("r"),
                                                                           F.col("_group_n").alias("n"))
    assert sorted(got.collect()) == sorted(expected.collect())
    flat = value_ranks(df, "v", F.col("v").asc_nulls_last()).select("id", F.col("_rank").alias("r"))
    exp_flat = df.select("id", F.rank().over(Window.orderBy(F.col("v").asc_nulls_last())).alias("r"))
    assert sorted(flat.collect()) == sorted(exp_flat.collect())
