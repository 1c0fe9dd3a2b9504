"""Streams against their batch meaning, across restarts."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from staffline.jobs import streams as jobs
from staffline.plans import logs
from staffline.sources.tables import read_table
from staffline.streaming import alerts, lockouts
from tests.oracle import assert_matches


@pytest.fixture()
def store(spark, scratch):
    spark.conf.set("spark.staffline.store", scratch)
    yield scratch
    spark.conf.unset("spark.staffline.store")


def _split(spark, folder, table, out, parts):
    """Copy ``table`` into ``parts`` files ordered by id, to feed a stream."""
    df = read_table(spark, folder, table)
    bounds = df.approxQuantile("id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        p = df
        if edges[i] is not None:
            p = p.where(F.col("id") > edges[i])
        if edges[i + 1] is not None:
            p = p.where(F.col("id") <= edges[i + 1])
        p.coalesce(1).write.parquet(os.path.join(out, f"part{i}"))
    return [os.path.join(out, f"part{i}") for i in range(parts)]


def _feed(src, dest, table, i):
    """Move part ``i`` into the stream's source folder under a table file name."""
    files = [f for f in os.listdir(src) if f.endswith(".parquet")]
    os.link(os.path.join(src, files[0]), os.path.join(dest, f"{table}-{i}.parquet"))


def test_slow_requests_stream_matches_batch(spark, sf01, store):
    assert_matches(jobs.stream_slow_requests(spark, sf01), sf01, logs.SLOW_REQUESTS_SQL)


def _as_folders(spark, source, folder, *tables):
    """Copies of the tables as folders of part files."""
    for table in tables:
        read_table(spark, source, table).repartition(3).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_change_stream_reads_a_table_stored_as_a_folder(spark, sf001, scratch):
    folder = _as_folders(spark, sf001, os.path.join(scratch, "in"), "change_requests")
    requests = alerts.table_stream(spark, folder, "change_requests", "change_requests.parquet")
    out = os.path.join(scratch, "out")
    requests.writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "ck")).trigger(
        availableNow=True).start(out).awaitTermination()
    assert spark.read.parquet(out).count() == read_table(spark, sf001, "change_requests").count()


def test_lockout_stream_reads_a_table_stored_as_a_folder(spark, sf001, store):
    folder = _as_folders(spark, sf001, os.path.join(store, "in"), "login_attempts", "users")
    got, want = (jobs.stream_login_lockouts(spark, d).collect() for d in (folder, sf001))
    assert got and sorted(got, key=str) == sorted(want, key=str)


def test_slow_requests_stream_reads_a_table_stored_as_a_folder(spark, sf001, store):
    folder = _as_folders(spark, sf001, os.path.join(store, "in"), "performance_metrics")
    assert_matches(jobs.stream_slow_requests(spark, folder), sf001, logs.SLOW_REQUESTS_SQL)


def test_slow_requests_stream_survives_restart(spark, odd, scratch):
    parts = _split(spark, odd, "performance_metrics", os.path.join(scratch, "parts"), 3)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    sink, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    for i, p in enumerate(parts):
        _feed(p, src, "performance_metrics", i)
        alerts.start_slow_request_alerts(spark, src, sink, ck).awaitTermination()
    # A copy of an already alerted part arrives again; nothing is repeated.
    _feed(parts[0], src, "performance_metrics", 9)
    alerts.start_slow_request_alerts(spark, src, sink, ck).awaitTermination()
    assert_matches(alerts.read_alerts(spark, sink), odd, logs.SLOW_REQUESTS_SQL)


def _replay_by_id(folder):
    users = {u: (i, a) for i, u, a in duckdb.sql(
        f"SELECT id, username, is_active FROM '{folder}/users.parquet'").fetchall()}
    rows = duckdb.sql(f"SELECT DISTINCT id, username, attempted_at, password_ok FROM "
                      f"'{folder}/login_attempts.parquet' ORDER BY id").fetchall()
    states = {}
    for aid, name, at, ok in rows:
        if name not in users:
            continue
        uid, active = users[name]
        st = states.setdefault(uid, (name, lockouts.initial_state()))[1]
        lockouts.step(st, aid, int((at - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000), ok, active)
    us = lambda v: None if v is None else dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=v)
    return {uid: (n, s["attempts"], s["late_attempts"], s["failures"], s["count"], us(s["locked_until_us"]),
                  us(s["last_login_us"]), s["lock_events"]) for uid, (n, s) in states.items()}


def test_lockout_stream_equals_id_order_replay_across_restarts(spark, odd, scratch):
    parts = _split(spark, odd, "login_attempts", os.path.join(scratch, "parts"), 3)
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    sink, ck = os.path.join(scratch, "out"), os.path.join(scratch, "ck")
    users = read_table(spark, odd, "users")
    for i, p in enumerate(parts):
        _feed(p, src, "login_attempts", i)
        lockouts.start_lockout_stream(spark, src, users, sink, ck).awaitTermination()
    got = {r.user_id: (r.username, r.attempts, r.late_attempts, r.failures, r.failed_login_attempts,
                       r.locked_until, r.last_login, r.lock_events)
           for r in lockouts.read_lockouts(spark, sink).collect()}
    assert got == _replay_by_id(odd)


def test_lockout_stream_job_on_whole_table(spark, sf01, store):
    got = {r.user_id: (r.username, r.attempts, r.late_attempts, r.failures, r.failed_login_attempts,
                       r.locked_until, r.last_login, r.lock_events)
           for r in jobs.stream_login_lockouts(spark, sf01).collect()}
    assert got == _replay_by_id(sf01)
