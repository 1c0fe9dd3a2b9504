"""Cases at the edge of the rules, on made-up rows: signs in patterns, pay of
zero, spells that end before they start, and what stays after a stopped write."""

import datetime as dt
import json
import os
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from staffline.functions.core import OPEN_DATE
from staffline.jobs import changes as change_jobs
from staffline.operators import scan
from staffline.operators.relational import literal_backslashes, search_any
from staffline.plans import logs
from staffline.plans.insights import attrition_prediction
from staffline.plans.quality import _spell_counts
from staffline.sources import versions
from staffline.sources.tables import load_hr


def test_backslash_is_text(spark):
    names = spark.createDataFrame([("a\\bc",), ("a%bc",), ("abc",), ("xa\\b",), (None,)], "n string")
    assert [r.n for r in names.where(F.col("n").like(literal_backslashes("a\\b%"))).collect()] == ["a\\bc"]
    assert {r.n for r in names.where(search_any(["n"], "A\\B")).collect()} == {"a\\bc", "xa\\b"}
    assert names.where(search_any(["n"], "a_b")).count() == 3


def test_running_sums_of_a_null_group_over_several_chunks(spark):
    rng = random.Random(1)
    rows = [(k, None if k % 4 else "g", rng.randint(1, 9)) for k in range(4000)]
    df = spark.createDataFrame(rows, "id long, g string, v long").repartition(7)
    order = [F.col("id").asc()]
    got = scan.running(scan.chunked(df, ["g"], order, 10), ["g"], order, "s", "sum", F.col("v"))
    want = df.withColumn("s", F.sum("v").over(Window.partitionBy("g").orderBy("id")))
    assert sorted(got.select("id", "s").collect()) == sorted(want.select("id", "s").collect())


def test_spells_that_end_before_they_start(spark):
    rng = random.Random(3)
    day = lambda: dt.date(2020, 1, rng.randint(1, 20))
    rows = [(k // 5, k, day(), day(), False) for k in range(300)]
    spells = spark.createDataFrame(rows, "emp_no long, id long, from_date date, to_date date, is_deleted boolean")
    want = {}
    for a in rows:
        for b in rows:
            if a[0] == b[0] and a[1] < b[1] and a[2] <= b[3] and b[2] <= a[3]:
                want[a[0]] = want.get(a[0], 0) + 1
    got = {r.emp_no: r.overlap_pairs for r in _spell_counts(spells, "salaries").collect()}
    assert {k: v for k, v in got.items() if v} == want


def test_numbers_at_the_start_of_a_route(spark):
    paths = spark.createDataFrame([("12/a",), ("/12/a/3/",), ("/a1",)], "p string")
    assert [r[0] for r in paths.select(logs.route_of(F.col("p"))).collect()] == ["{id}/a", "/{id}/a/{id}", "/a1"]


def test_a_stopped_write_leaves_the_old_version(spark, scratch, monkeypatch):
    versions.write_version(spark.range(3), scratch, "t")
    versions.write_version(spark.range(4), scratch, "t")

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(versions, "point", stop)
    try:
        versions.write_version(spark.range(5), scratch, "t")
    except RuntimeError:
        pass
    assert versions.read_current(spark, scratch, "t").count() == 4


def test_a_new_pointer_leaves_what_another_writer_has_begun(spark, scratch):
    versions.write_version(spark.range(3), scratch, "t")
    begun = os.path.join(scratch, "t", "_current", "_temporary", "0")
    os.makedirs(begun)
    versions.write_version(spark.range(4), scratch, "t")
    assert os.path.isdir(begun)
    assert versions.read_current(spark, scratch, "t").count() == 4


def test_pointers_that_lie_side_by_side_still_count(spark, scratch):
    folder = versions.write_folder(spark.range(5), scratch, "t")
    spark.createDataFrame([("t", folder, 7)], versions.POINTER).write.json(os.path.join(scratch, "t", "_current"))
    assert versions.read_current(spark, scratch, "t").count() == 5
    versions.write_version(spark.range(6), scratch, "t")
    assert versions.read_current(spark, scratch, "t").count() == 6


def test_appended_rows_are_complete(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(change_jobs, "_tables", lambda spark: scratch)
    new = change_jobs.insert_if_absent(spark, sf001)
    before = load_hr(spark, sf001).dept_emp
    after = versions.read_current(spark, scratch, "dept_emp")
    assert new.count() > 0 and after.count() == before.count() + new.count()
    filled = ["id", "uuid", "version", "is_deleted", "created_at", "updated_at"]
    assert after.where(" or ".join(f"{c} is null" for c in filled)).count() == 0
    assert after.select("id").distinct().count() == after.count()


def test_backfilled_titles_are_stored_complete(spark, sf001, scratch, monkeypatch):
    monkeypatch.setattr(change_jobs, "_tables", lambda spark: scratch)
    hr = load_hr(spark, sf001)
    closed = hr.titles.where(~((F.col("emp_no") % 3 == 0) & (F.col("to_date") == F.lit(OPEN_DATE))))
    monkeypatch.setattr(change_jobs, "load_hr", lambda *args: type(hr)(**{**vars(hr), "titles": closed}))
    new = change_jobs.backfill_titles(spark, sf001)
    after = versions.read_current(spark, scratch, "titles")
    assert new.count() > 0 and after.count() == closed.count() + new.count()
    assert after.where("id is null or uuid is null or is_deleted is null").count() == 0


def test_attrition_for_a_later_date(spark, sf01):
    assert attrition_prediction(load_hr(spark, sf01), dt.date(2026, 9, 30)).count() > 0
