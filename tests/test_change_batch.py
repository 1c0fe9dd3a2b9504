"""The whole change job: every request is accepted or rejected, writes land
as new versions, and the stream over batches equals the batch job."""

import os

import pytest
from pyspark.sql import functions as F

from staffline.jobs import streams as jobs
from staffline.plans import batch, requests as rq
from staffline.sources.tables import HR_TABLE_NAMES, load_hr, read_table
from staffline.sources.versions import read_current
from staffline.streaming import changes as stream_changes


@pytest.fixture()
def store(spark, scratch):
    spark.conf.set("spark.staffline.store", scratch)
    yield scratch
    spark.conf.unset("spark.staffline.store")


def test_batch_accounts_for_every_request(spark, sf01, store):
    hr = load_hr(spark, sf01)
    cr = read_table(spark, sf01, "change_requests")
    tables, rejects, summary = batch.apply_change_batch(hr, read_table(spark, sf01, "audit_log"), cr)
    n_rej = rejects.select("seq").distinct().count()
    assert 0 < n_rej < cr.select("seq").distinct().count()
    inserted = rq.of(rq.requests(cr), "salaries", "INSERT").join(rejects.select("seq"), "seq", "left_anti")
    inserted = inserted.where(F.col("body").isNotNull()).count()
    assert tables["salaries"].count() == hr.salaries.count() + inserted
    assert tables["employees"].select("emp_no").distinct().count() == tables["employees"].count()
    assert tables["salaries"].select("id").distinct().count() == tables["salaries"].count()
    s = {r.table_name: r for r in summary.collect()}
    assert s["salaries"].inserted == inserted


def test_batch_job_writes_versions(spark, sf01, store):
    summary = jobs.apply_change_batch(spark, sf01).collect()
    assert summary
    new_sal = read_current(spark, store + "/tables", "salaries")
    assert new_sal.count() >= read_table(spark, sf01, "salaries").count()


def test_stream_over_batches_equals_batches_in_order(spark, sf01, scratch):
    cr = read_table(spark, sf01, "change_requests")
    src = os.path.join(scratch, "src")
    batches = [r.batch_id for r in cr.select("batch_id").distinct().orderBy("batch_id").collect()]
    for i, b in enumerate(batches):
        cr.where(F.col("batch_id") == b).coalesce(1).write.parquet(os.path.join(scratch, f"b{i}"))
    os.makedirs(src)
    root, ck = os.path.join(scratch, "tables"), os.path.join(scratch, "ck")
    for i in range(len(batches)):
        d = os.path.join(scratch, f"b{i}")
        f = [x for x in os.listdir(d) if x.endswith(".parquet")][0]
        os.link(os.path.join(d, f), os.path.join(src, f"change_requests-{i}.parquet"))
        stream_changes.start_change_stream(spark, src, root, sf01, ck).awaitTermination()
    # Restarting with nothing new changes nothing.
    stream_changes.start_change_stream(spark, src, root, sf01, ck).awaitTermination()

    # The same batches applied one after another by the batch job.
    cur = {n: read_table(spark, sf01, n) for n in (*HR_TABLE_NAMES, "audit_log")}
    for i, b in enumerate(batches):
        tables, rejects, summary = batch.apply_change_batch(
            type(load_hr(spark, sf01))(*(cur[n] for n in HR_TABLE_NAMES)), cur["audit_log"],
            cr.where(F.col("batch_id") == b))
        folders = batch.write_batch(tables, rejects, summary, os.path.join(scratch, f"expected{i}"))
        cur = {**cur, **{n: spark.read.parquet(folders[n]) for n in tables}}
    expected = cur
    for name in ("employees", "departments"):
        got = read_current(spark, root, name)
        cols = [c for c in got.columns if c not in ("uuid",)]
        assert sorted(got.select(*cols).collect()) == sorted(expected[name].select(*cols).collect())
    for name in ("salaries", "dept_emp"):
        assert read_current(spark, root, name).count() == expected[name].count()


def test_request_backlog_accounts_for_every_request(spark, sf01):
    import duckdb

    rows = {r.batch_id: r for r in jobs.request_backlog(spark, sf01).collect()}
    exp = dict((b, (n, d)) for b, n, d in duckdb.sql(
        f"SELECT batch_id, count(*), count(DISTINCT seq) FROM '{sf01}/change_requests.parquet' GROUP BY 1").fetchall())
    assert set(rows) == set(exp)
    for b, r in rows.items():
        assert (r.received, r.requests) == exp[b] and r.copies == r.received - r.requests
        assert r.accepted + r.rejected == r.requests and 0 <= r.late <= r.received
        assert sum(r.rejected_by_kind.values()) >= r.rejected
    seqs = duckdb.sql(f"SELECT seq FROM '{sf01}/change_requests.parquet' ORDER BY received_at, seq").fetchall()
    late, top = 0, None
    for (s,) in seqs:
        if top is not None and s < top:
            late += 1
        top = s if top is None else max(top, s)
    assert sum(r.late for r in rows.values()) == late
