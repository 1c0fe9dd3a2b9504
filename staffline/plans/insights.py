"""Predictive and anomaly analytics: who is likely to leave, and unusual
sign-in behaviour.

Attrition: one feature row per employee is built with joins and per-employee
aggregates as of a cut-off date; a logistic regression (Spark ML, trained
across executors) learns from employees active at the cut-off whether they
left within the following year, is evaluated on held-out employees, and
scores everyone active today. Gender and age are left out of the features.

Sign-in anomalies: attempts are first reduced to one row per account (or
address) and day, with map-side combining, so a hot account costs one row
per day; each day is then compared with that entity's own history through a
window over those daily rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffline.functions.core import DEFAULT_AS_OF, date_lit, is_live
from staffline.functions.months import shift_months
from staffline.operators.ranking import ntile_from_position, positions
from staffline.sources.tables import HRTables

FEATURES = ["tenure_years", "pay_spells", "pay_growth_pct", "current_pay_k", "days_since_raise", "dept_moves",
            "title_changes", "is_primary_share"]


def attrition_features(hr: HRTables, as_of: _dt.date, known_until: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Per live employee hired by ``as_of`` and not gone by then: features
    from the histories up to ``as_of`` only, and ``left_next_year`` (left
    within a year after ``as_of``; NULL when that year ends after
    ``known_until``)."""
    a = date_lit(as_of)
    horizon = shift_months(as_of, 12)
    emp = hr.employees.where(is_live() & (F.col("hire_date") <= a)).where(
        F.col("termination_date").isNull() | (F.col("termination_date") > a)
    ).select("emp_no", "hire_date", "termination_date")
    pay = hr.salaries.where(is_live() & (F.col("from_date") <= a)).groupBy("emp_no").agg(
        F.count(F.lit(1)).alias("pay_spells"),
        F.min("salary").alias("_low"),
        F.max_by("salary", "from_date").alias("_cur"),
        F.max("from_date").alias("_last_change"),
    )
    moves = hr.dept_emp.where(is_live() & (F.col("from_date") <= a)).groupBy("emp_no").agg(
        (F.count_distinct("dept_no") - 1).alias("dept_moves"),
        F.avg(F.col("is_primary").cast("double")).alias("is_primary_share"),
    )
    titles = hr.titles.where(is_live() & (F.col("from_date") <= a)).groupBy("emp_no").agg(
        (F.count(F.lit(1)) - 1).alias("title_changes")
    )
    rows = emp.join(pay, "emp_no", "left").join(moves, "emp_no", "left").join(titles, "emp_no", "left")
    left = F.col("termination_date").isNotNull() & (F.col("termination_date") <= F.lit(horizon))
    label_known = F.lit(horizon <= known_until)
    return rows.select(
        "emp_no",
        (F.datediff(a, F.col("hire_date")) / 365.25).alias("tenure_years"),
        F.coalesce(F.col("pay_spells"), F.lit(0)).cast("double").alias("pay_spells"),
        F.coalesce((F.col("_cur") - F.col("_low")) / F.col("_low") * 100, F.lit(0)).cast("double").alias("pay_growth_pct"),
        F.coalesce(F.col("_cur") / 1000, F.lit(0)).cast("double").alias("current_pay_k"),
        F.coalesce(F.datediff(a, F.col("_last_change")), F.datediff(a, F.col("hire_date"))).cast("double")
        .alias("days_since_raise"),
        F.coalesce(F.col("dept_moves"), F.lit(0)).cast("double").alias("dept_moves"),
        F.coalesce(F.col("title_changes"), F.lit(0)).cast("double").alias("title_changes"),
        F.coalesce(F.col("is_primary_share"), F.lit(1.0)).alias("is_primary_share"),
        F.when(label_known, left.cast("double")).alias("left_next_year"),
    )


def attrition_model(hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF, seed: int = 7):
    """Train on the year before ``as_of``; returns (fitted pipeline,
    held-out area under ROC, held-out rows)."""
    cutoff = shift_months(as_of, -12)
    data = attrition_features(hr, cutoff, as_of).where(F.col("left_next_year").isNotNull())
    bucket = F.abs(F.xxhash64("emp_no")) % 5
    train, test = data.where(bucket != 0), data.where(bucket == 0)
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="left_next_year", maxIter=50, regParam=0.01),
    ])
    model = pipe.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="left_next_year").evaluate(model.transform(test))
    return model, auc, test


def attrition_prediction(hr: HRTables, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Every employee active at ``as_of`` with the model's probability of
    leaving within a year, a risk decile (1 highest) and the model's held-out
    area under ROC."""
    model, auc, _ = attrition_model(hr, as_of)
    active = hr.employees.where(is_live() & (F.col("status") == "Active")).select("emp_no")
    now = attrition_features(hr, as_of).join(active, "emp_no", "left_semi")
    scored = model.transform(now).select(
        "emp_no", *FEATURES, vector_to_array("probability")[1].alias("leave_probability")
    )
    ranked = positions(scored, [F.col("leave_probability").desc(), F.col("emp_no").asc()])
    return ranked.select(
        "emp_no", "leave_probability",
        ntile_from_position(F.col("_pos"), F.col("_group_n"), 10).alias("risk_decile"),
        "tenure_years", "pay_growth_pct", "days_since_raise", "dept_moves",
        F.lit(float(auc)).alias("model_auc"),
    )


# ---------------------------------------------------------------- sign-ins

Z_LIMIT = 3.0
MIN_HISTORY_DAYS = 7


def _daily_outliers(daily: DataFrame, entity: str, metric: str) -> DataFrame:
    """Days whose ``metric`` is more than ``Z_LIMIT`` standard deviations
    above the entity's mean over its other days (at least a week of them)."""
    w = Window.partitionBy(entity)
    total = F.sum(metric).over(w)
    sq = F.sum(F.col(metric) * F.col(metric)).over(w)
    n = F.count(F.lit(1)).over(w)
    # Leave-one-out baseline: the day itself is not part of its own history.
    mean = (total - F.col(metric)) / (n - 1)
    var = ((sq - F.col(metric) * F.col(metric)) - (n - 1) * mean * mean) / (n - 2)
    std = F.sqrt(F.greatest(var, F.lit(0.0)))
    scored = daily.select(entity, "day", F.col(metric).cast("double").alias("value"),
                          mean.alias("baseline"), std.alias("spread"), n.alias("days"))
    z = (F.col("value") - F.col("baseline")) / F.greatest(F.col("spread"), F.lit(1.0))
    return scored.where(F.col("days") > MIN_HISTORY_DAYS).withColumn("z", z).where(F.col("z") > Z_LIMIT).select(
        F.lit(entity).alias("entity_type"), F.col(entity).cast("string").alias("entity"), "day",
        F.lit(metric).alias("signal"), "value", "baseline", "z",
    )


def login_anomaly_detection(attempts: DataFrame, metrics: DataFrame, users: DataFrame) -> DataFrame:
    """Unusual sign-in behaviour: per account, days with unusually many
    failures; per address, days with unusually many distinct names tried;
    per account, days of unusual request volume in the request log; and
    every day an address tried five or more names of no account."""
    a = attempts.dropDuplicates(["id"]).withColumn("day", F.to_date("attempted_at"))
    known = users.select(F.col("username").alias("_u"), F.lit(True).alias("_known"))
    a = a.join(known, F.col("username") == F.col("_u"), "left")
    per_account = a.where(F.col("_known")).groupBy("username", "day").agg(
        F.count(F.when(~F.col("password_ok"), 1)).alias("failures")
    )
    per_address = a.where(F.col("ip_address").isNotNull()).groupBy("ip_address", "day").agg(
        F.count_distinct("username").alias("names_tried"),
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("username"))).alias("unknown_names"),
    )
    requests = metrics.where(F.col("metric_name") == "response_time").dropDuplicates(["id"]).select(
        F.from_json("metadata", "map<string,string>").getItem("user_id").alias("user_id"),
        F.to_date("recorded_at").alias("day"),
    ).where(F.col("user_id").isNotNull()).groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("requests"))
    spray = per_address.where(F.col("unknown_names") >= 5).select(
        F.lit("ip_address").alias("entity_type"), F.col("ip_address").alias("entity"), "day",
        F.lit("unknown_names").alias("signal"), F.col("unknown_names").cast("double").alias("value"),
        F.lit(None).cast("double").alias("baseline"), F.lit(None).cast("double").alias("z"),
    )
    return (
        _daily_outliers(per_account, "username", "failures")
        .unionByName(_daily_outliers(per_address.select("ip_address", "day", "names_tried"), "ip_address",
                                     "names_tried"))
        .unionByName(_daily_outliers(requests, "user_id", "requests"))
        .unionByName(spray)
    )
