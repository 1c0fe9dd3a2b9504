"""Streaming jobs and the whole change job, bound to a data folder.

Each run streams the folder's table file to its end (``availableNow``) into
fresh sink and checkpoint folders under the store root and returns the
final result read from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.plans.batch import apply_change_batch as apply_batch
from staffline.plans.batch import write_batch
from staffline.sources.storage import store_root
from staffline.sources.tables import load_hr, read_table
from staffline.sources.versions import new_tag
from staffline.streaming import alerts, changes, lockouts


def _run_root(spark: SparkSession, name: str) -> str:
    return f"{store_root(spark)}/streams/{name}/{new_tag()}"


def stream_slow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_root(spark, "slow_requests")
    q = alerts.start_slow_request_alerts(spark, data_dir, f"{root}/out", f"{root}/checkpoint",
                                         glob="performance_metrics.parquet")
    q.awaitTermination()
    return alerts.read_alerts(spark, f"{root}/out")


def stream_login_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_root(spark, "login_lockouts")
    q = lockouts.start_lockout_stream(spark, data_dir, read_table(spark, data_dir, "users"), f"{root}/out",
                                      f"{root}/checkpoint", glob="login_attempts.parquet")
    q.awaitTermination()
    return lockouts.read_lockouts(spark, f"{root}/out")


def stream_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    root = _run_root(spark, "apply_changes")
    q = changes.start_change_stream(spark, data_dir, f"{root}/tables", data_dir, f"{root}/checkpoint",
                                    glob="change_requests.parquet")
    q.awaitTermination()
    # One summary per micro-batch; the version folder name tags the batch.
    return spark.read.parquet(f"{root}/tables/batch_summary").withColumnRenamed("v", "batch_version")


def apply_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    tables, rejects, summary = apply_batch(hr, read_table(spark, data_dir, "audit_log"),
                                           read_table(spark, data_dir, "change_requests"))
    folders = write_batch(tables, rejects, summary, f"{store_root(spark)}/tables")
    return spark.read.parquet(folders["batch_summary"])



def request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    from staffline.plans.batch import request_backlog as backlog

    return backlog(read_table(spark, data_dir, "change_requests"), load_hr(spark, data_dir))
