"""Slow-request alerts from the request-timing stream.

Timings are read as a file stream, filtered to slow response times and
deduplicated on ``id`` in streaming state, so a request delivered twice or
very late still yields exactly one alert. The Parquet sink and the
checkpoint together make the output exactly-once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from staffline.plans.logs import DEFAULT_THRESHOLD_MS, slow_rows
from staffline.sources.tables import SCHEMAS


def table_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``table`` arriving as Parquet in ``folder``, with the declared
    schema. What ``glob`` names there (default ``<table>*.parquet``) may be
    files or folders of part files, whatever these are called."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The braces make a pattern of a plain name too: Spark takes a path without one for a folder.
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob or f'{table}*.parquet'}}}")


def start_slow_request_alerts(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    threshold_ms: float = DEFAULT_THRESHOLD_MS,
    glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the alert stream from ``source`` into the Parquet ``sink``."""
    stream = table_stream(spark, source, "performance_metrics", glob, max_files_per_trigger)
    alerts = slow_rows(stream, threshold_ms).dropDuplicates(["id"])
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink)
