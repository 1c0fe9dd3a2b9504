"""Login lockouts kept up to date from the attempt stream.

State per account is one small row (count, lock time, last sign-in, the
latest applied attempt time and id, and running totals); it never expires,
because a failure count never does. Each micro-batch's attempts of an
account are applied in id order; a repeated id is skipped, and an attempt
earlier than the latest applied one is counted as late instead of applied.
Every batch appends the account's current totals to the sink, tagged with
the last id seen, so the final state is the newest row per account.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from staffline.plans.access import LOCK_AFTER, LOCK_MINUTES
from staffline.streaming.alerts import table_stream

STATE_SCHEMA = T.StructType([
    T.StructField("count", T.LongType()), T.StructField("locked_until_us", T.LongType()),
    T.StructField("last_login_us", T.LongType()), T.StructField("last_at_us", T.LongType()),
    T.StructField("last_id", T.LongType()), T.StructField("attempts", T.LongType()),
    T.StructField("late_attempts", T.LongType()), T.StructField("failures", T.LongType()),
    T.StructField("lock_events", T.LongType()),
])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("username", T.StringType()),
    T.StructField("attempts", T.LongType()), T.StructField("late_attempts", T.LongType()),
    T.StructField("failures", T.LongType()), T.StructField("failed_login_attempts", T.IntegerType()),
    T.StructField("locked_until_us", T.LongType()), T.StructField("last_login_us", T.LongType()),
    T.StructField("lock_events", T.LongType()), T.StructField("last_id", T.LongType()),
])

_LOCK_US = LOCK_MINUTES * 60 * 1_000_000


def _us(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def step(state: dict, attempt_id: int, at_us: int, ok: bool, is_active: bool) -> dict:
    """Apply one attempt to one account's state (in place) and return it."""
    if state["last_id"] is not None and attempt_id <= state["last_id"]:
        return state
    state["last_id"] = attempt_id
    if state["last_at_us"] is not None and at_us < state["last_at_us"]:
        state["late_attempts"] += 1
        return state
    state["last_at_us"] = at_us
    state["attempts"] += 1
    if not ok:
        state["failures"] += 1
        state["count"] += 1
        if state["count"] >= LOCK_AFTER:
            state["locked_until_us"] = at_us + _LOCK_US
            state["lock_events"] += 1
    elif is_active and (state["locked_until_us"] is None or state["locked_until_us"] <= at_us):
        state["count"] = 0
        state["last_login_us"] = at_us
    return state


def initial_state() -> dict:
    return {"count": 0, "locked_until_us": None, "last_login_us": None, "last_at_us": None, "last_id": None,
            "attempts": 0, "late_attempts": 0, "failures": 0, "lock_events": 0}


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (user_id,) = key
    st = dict(zip(STATE_SCHEMA.fieldNames(), state.get)) if state.exists else initial_state()
    pdf = pd.concat(list(batches), ignore_index=True).sort_values("id", kind="stable")
    name = pdf["username"].iloc[0]
    for r in pdf.itertuples(index=False):
        step(st, int(r.id), _us(r.attempted_at), bool(r.password_ok), bool(r.is_active))
    state.update(tuple(st[f] for f in STATE_SCHEMA.fieldNames()))
    yield pd.DataFrame([{
        "user_id": user_id, "username": name, "attempts": st["attempts"], "late_attempts": st["late_attempts"],
        "failures": st["failures"], "failed_login_attempts": st["count"], "locked_until_us": st["locked_until_us"],
        "last_login_us": st["last_login_us"], "lock_events": st["lock_events"], "last_id": st["last_id"],
    }])


def start_lockout_stream(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    sink: str,
    checkpoint: str,
    glob: str | None = None,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the lockout stream: attempts of known usernames (exact match),
    keyed by account, folded into per-account state."""
    attempts = table_stream(spark, source, "login_attempts", glob, max_files_per_trigger)
    acct = users.select(F.col("id").alias("user_id"), "username", "is_active")
    keyed = attempts.join(F.broadcast(acct), "username").select(
        "user_id", "username", "is_active", "id", "attempted_at", "password_ok"
    )
    folded = keyed.groupBy("user_id").applyInPandasWithState(
        _update, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = folded.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(sink)


def _from_micros(c: str):
    """Wall-clock time from microseconds since 1970-01-01, independent of the
    session time zone."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.when(F.col(c).isNotNull(), F.timestamp_add("MICROSECOND", F.col(c), epoch))


def read_lockouts(spark: SparkSession, sink: str) -> DataFrame:
    """The latest state row per account from the sink."""
    rows = spark.read.parquet(sink)
    latest = rows.withColumn("_rn", F.row_number().over(Window.partitionBy("user_id").orderBy(F.col("last_id").desc())))
    return latest.where(F.col("_rn") == 1).select(
        "user_id", "username", "attempts", "late_attempts", "failures", "failed_login_attempts",
        _from_micros("locked_until_us").alias("locked_until"), _from_micros("last_login_us").alias("last_login"),
        "lock_events",
    )
