"""Versioned tables on plain Parquet.

Parquet has no transactions, so a table (or stored report) is a folder of
immutable versions plus small numbered pointer files, of which the newest names
the current version. A writer fills a new version folder completely and only
then adds a pointer, so readers see either the old or the new version, never a
half-written one, and a writer that stops at any point leaves the old one.
Version folders are never overwritten; each write takes a new unique name.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_tag(when: _dt.datetime | None = None) -> str:
    stamp = (when or _dt.datetime(1970, 1, 1)).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:12]}"


def write_folder(df: DataFrame, root: str, name: str, tag: str | None = None,
                 partition_by: list[str] | None = None) -> str:
    """Write ``df`` into a new version folder of ``name``; the pointer does
    not move. Returns the folder."""
    folder = f"{root.rstrip('/')}/{name}/v={tag or new_tag()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


POINTER = "name string, path string, number long"


def _newest_pointer(spark: SparkSession, root: str, name: str):
    pointers = spark.read.schema(POINTER).option("recursiveFileLookup", "true").json(f"{root.rstrip('/')}/{name}/_current")
    return pointers.orderBy(F.coalesce("number", F.lit(0)).desc(), F.col("path").desc()).first()


def point(spark: SparkSession, root: str, folders: dict[str, str]) -> None:
    """Make each named folder the current version of its table. Each pointer has
    a folder of its own: a job that ends clears away the unfinished files of all
    others that write to the same folder."""
    for name, folder in folders.items():
        try:
            last = _newest_pointer(spark, root, name)
        except AnalysisException:  # the first version
            last = None
        number = (last["number"] or 0) + 1 if last else 1
        spark.createDataFrame([(name, folder, number)], POINTER).coalesce(1).write.json(
            f"{root.rstrip('/')}/{name}/_current/{number}-{uuid.uuid4().hex}")


def write_all(dfs: dict[str, DataFrame], root: str, tag: str | None = None) -> dict[str, str]:
    """Write new versions of several tables that change together: every
    folder is complete before any pointer moves."""
    if not dfs:
        return {}
    tag = tag or new_tag()
    folders = {name: write_folder(df, root, name, tag) for name, df in dfs.items()}
    point(next(iter(dfs.values())).sparkSession, root, folders)
    return folders


def write_version(df: DataFrame, root: str, name: str, tag: str | None = None,
                  partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of ``name`` under ``root``, then point
    ``name`` at it. Returns the version folder."""
    folder = write_folder(df, root, name, tag, partition_by)
    point(df.sparkSession, root, {name: folder})
    return folder


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of ``name`` under ``root``."""
    return spark.read.parquet(_newest_pointer(spark, root, name)["path"])
