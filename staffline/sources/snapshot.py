"""Compressed, timestamped copies of every table, and their checked restore.

A snapshot is a folder named by its time holding one Parquet copy per table
and a manifest written last. The manifest's checksum is an order-free digest:
the sums of two 64-bit row hashes over all rows, so two copies with the same
multiset of rows agree however they are partitioned.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffline.functions.core import ts_lit
from staffline.sources.tables import SCHEMAS


class SnapshotRefused(RuntimeError):
    """The snapshot holds no live employee, so it is not restored."""


def digest(df: DataFrame) -> DataFrame:
    """One row: ``row_count`` and ``checksum`` of ``df``'s rows as a multiset."""
    cols = [F.col(c) for c in df.columns]
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.hash(*cols).cast("decimal(38,0)")
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(h1).alias("_a"), F.sum(h2).alias("_b")).select(
        F.col("row_count").cast("long"),
        F.concat_ws(":", F.coalesce(F.col("_a").cast("string"), F.lit("0")),
                    F.coalesce(F.col("_b").cast("string"), F.lit("0"))).alias("checksum"),
    )


def snapshot_folder(path: str, snapshot_ts: _dt.datetime) -> str:
    return f"{path.rstrip('/')}/snapshot={snapshot_ts.strftime('%Y%m%dT%H%M%S')}"


def snapshot_export(tables: dict[str, DataFrame], path: str, snapshot_ts: _dt.datetime,
                    codec: str = "zstd") -> DataFrame:
    """Copy every table whole (repeated rows included, schema unchanged) with
    ``codec`` compression under a folder named by ``snapshot_ts``, then write
    the manifest. Returns the manifest, read back."""
    folder = snapshot_folder(path, snapshot_ts)
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        target = f"{folder}/{name}"
        df.write.mode("errorifexists").option("compression", codec).parquet(target)
        copy = spark.read.schema(df.schema).parquet(target)
        parts.append(digest(copy).select(F.lit(name).alias("table_name"), "row_count",
                                         ts_lit(snapshot_ts).alias("snapshot_ts"), "checksum"))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def snapshot_restore(spark: SparkSession, folder: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load every table of a snapshot and check it against its manifest.

    Refuses (raises :class:`SnapshotRefused`, restoring nothing) unless the
    employees copy has a row with ``is_deleted`` false. Returns the tables and
    one check row per manifest entry: manifest and restored row counts and
    whether counts and checksum agree.
    """
    manifest = spark.read.parquet(f"{folder.rstrip('/')}/_manifest")
    names = [r["table_name"] for r in manifest.select("table_name").collect()]
    tables = {}
    for n in names:
        reader = spark.read.schema(SCHEMAS[n]) if n in SCHEMAS else spark.read
        tables[n] = reader.parquet(f"{folder.rstrip('/')}/{n}")
    emp = tables.get("employees")
    if emp is None or emp.where(F.col("is_deleted") == F.lit(False)).limit(1).count() == 0:
        raise SnapshotRefused("snapshot has no live employee; nothing restored")
    parts = [digest(df).select(F.lit(n).alias("table_name"), F.col("row_count").alias("restored_rows"),
                               F.col("checksum").alias("_sum")) for n, df in tables.items()]
    restored = parts[0]
    for p in parts[1:]:
        restored = restored.unionByName(p)
    check = manifest.join(restored, "table_name", "left").select(
        "table_name", F.col("row_count").alias("manifest_rows"), F.col("restored_rows").cast("long"),
        ((F.col("row_count") == F.col("restored_rows")) & (F.col("checksum") == F.col("_sum"))).alias("matches"),
    )
    return tables, check
