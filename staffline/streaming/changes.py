"""The change job as a stream: each micro-batch of requests is validated,
applied and audited exactly once.

Tables live as versioned folders under one root. For micro-batch ``e`` the
job reads the current versions, builds the new ones, writes them into fresh
folders, then writes the commit record ``_commits/epoch=e`` naming those
folders, and only then moves the pointers. A replayed micro-batch whose
commit record exists just re-applies the pointers, so a restart neither loses
nor repeats a batch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staffline.functions.core import DEFAULT_AS_TS
from staffline.plans.batch import apply_change_batch
from staffline.sources.tables import HR_TABLE_NAMES, HRTables, read_table
from staffline.sources.versions import new_tag, point, read_current, write_folder
from staffline.streaming.alerts import table_stream

STATE_TABLES = (*HR_TABLE_NAMES, "audit_log")


def current_or_seed(spark: SparkSession, root: str, name: str, seed_dir: str) -> DataFrame:
    """The current version of ``name`` under ``root``, or the seed table."""
    try:
        return read_current(spark, root, name)
    except AnalysisException:
        return read_table(spark, seed_dir, name)


def _commit_record(spark: SparkSession, root: str, epoch: int):
    try:
        return spark.read.schema("name string, path string").json(f"{root}/_commits/epoch={epoch}").collect()
    except AnalysisException:
        return None


def process_batch(spark: SparkSession, requests: DataFrame, epoch: int, root: str, seed_dir: str,
                  as_ts: _dt.datetime = DEFAULT_AS_TS) -> None:
    """Apply one micro-batch of change requests, idempotently by ``epoch``."""
    done = _commit_record(spark, root, epoch)
    if done:
        point(spark, root, {r["name"]: r["path"] for r in done})
        return
    cur = {n: current_or_seed(spark, root, n, seed_dir) for n in STATE_TABLES}
    hr = HRTables(*(cur[n] for n in HR_TABLE_NAMES))
    tables, rejects, summary = apply_change_batch(hr, cur["audit_log"], requests, as_ts)
    tag = f"e{epoch:08d}-{new_tag()}"
    outputs = {**tables, "rejects": rejects, "batch_summary": summary}
    folders = {name: write_folder(df, root, name, tag) for name, df in outputs.items()}
    # The commit record is written last: it names the complete folders. A stop
    # while it is written leaves a folder without it, which the retry fills.
    spark.createDataFrame(list(folders.items()), "name string, path string").coalesce(1).write.mode(
        "append").json(f"{root}/_commits/epoch={epoch}")
    point(spark, root, folders)


def start_change_stream(spark: SparkSession, source: str, root: str, seed_dir: str, checkpoint: str,
                        glob: str | None = None, max_files_per_trigger: int | None = None,
                        as_ts: _dt.datetime = DEFAULT_AS_TS) -> StreamingQuery:
    """Start the change stream over request files in ``source``."""
    stream = table_stream(spark, source, "change_requests", glob, max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        process_batch(batch.sparkSession, batch, epoch, root, seed_dir, as_ts)

    return stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
