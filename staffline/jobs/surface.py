"""SQL surface, snapshot and quality jobs bound to a data folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from staffline.plans import quality, sqlapi
from staffline.sources.snapshot import snapshot_export as export_tables
from staffline.sources.storage import store_root
from staffline.sources.tables import ALL_TABLE_NAMES, load_hr, read_table
from staffline.sources.versions import new_tag

SNAPSHOT_TS = _dt.datetime(2026, 7, 1, 0, 0, 0)


def spell_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.spell_integrity(load_hr(spark, data_dir))


def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    names = sqlapi.register_views(spark, load_hr(spark, data_dir))
    return sqlapi.view_sizes(spark, names)


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    sqlapi.register_views(spark, load_hr(spark, data_dir))
    return sqlapi.run_sql(spark, sqlapi.STAFF_SINCE_QUERY, {"since": _dt.date(2020, 1, 1)})


def sql_scalar_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sqlapi.scalar_functions_demo(spark, load_hr(spark, data_dir))


def sql_table_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    sqlapi.register_table_functions(spark, load_hr(spark, data_dir))
    return spark.sql("SELECT * FROM tenure_distribution(DATE '2026-06-30')")


def snapshot_export(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {n: read_table(spark, data_dir, n) for n in ALL_TABLE_NAMES}
    return export_tables(tables, f"{store_root(spark)}/snapshots/{new_tag()}", SNAPSHOT_TS)
