"""Attrition model on held-out employees, and sign-in anomalies against a
brute-force reading of the same rule."""

import statistics

import duckdb

from staffline.jobs import activity as jobs
from staffline.plans import insights
from staffline.sources.tables import load_hr


def test_attrition_model_learns_on_held_out_rows(spark, sf01):
    model, auc, test = insights.attrition_model(load_hr(spark, sf01))
    assert test.count() > 0 and 0.0 <= auc <= 1.0
    out = jobs.attrition_prediction(spark, sf01)
    rows = out.collect()
    assert rows and all(0.0 <= r.leave_probability <= 1.0 for r in rows)
    assert {r.risk_decile for r in rows} <= set(range(1, 11))
    top = [r.leave_probability for r in rows if r.risk_decile == 1]
    bottom = [r.leave_probability for r in rows if r.risk_decile == 10]
    assert min(top) >= max(bottom)


def test_failure_spikes_match_brute_force(spark, sf01):
    got = {(r.entity, r.day) for r in jobs.login_anomaly_detection(spark, sf01).collect()
           if r.signal == "failures"}
    rows = duckdb.sql(f"""SELECT a.username, CAST(a.attempted_at AS DATE) AS d, count(*) FILTER (WHERE NOT password_ok)
      FROM (SELECT DISTINCT * FROM '{sf01}/login_attempts.parquet') a
      JOIN '{sf01}/users.parquet' u ON u.username = a.username GROUP BY 1, 2""").fetchall()
    by = {}
    for u, d, f in rows:
        by.setdefault(u, []).append((d, f))
    expected = set()
    for u, days in by.items():
        if len(days) <= insights.MIN_HISTORY_DAYS:
            continue
        for i, (d, f) in enumerate(days):
            others = [x for j, (_, x) in enumerate(days) if j != i]
            mean, sd = statistics.fmean(others), statistics.stdev(others)
            if (f - mean) / max(sd, 1.0) > insights.Z_LIMIT:
                expected.add((u, d))
    assert got == expected
