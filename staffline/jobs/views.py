"""Views, stored reports and workforce series bound to a data folder.

Stored reports are written as a new version under the session's store root
(see :mod:`staffline.sources.storage`) and read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.plans import careers, privacy, stored, timeline, views, workforce
from staffline.sources.storage import store_root
from staffline.sources.tables import load_hr
from staffline.sources.versions import write_version


def current_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.current_employees(load_hr(spark, data_dir))


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.department_headcount(load_hr(spark, data_dir))


def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.salary_history(load_hr(spark, data_dir))


def career_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.career_path(load_hr(spark, data_dir))


def active_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.active_assignments(load_hr(spark, data_dir))


def salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.salary_percentiles(load_hr(spark, data_dir))


def demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.demographics(load_hr(spark, data_dir))


def employee_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.employee_search_terms(load_hr(spark, data_dir))


def _stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    refreshed = stored.DEFAULT_AS_TS
    report = stored.build_report(name, hr, stored.DEFAULT_AS_OF, refreshed)
    return stored.store(report, store_root(spark) + "/reports", name, stored.version_tag(refreshed))


def employee_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "employee_summary")


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "department_summary")


def salary_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "salary_trends")


def high_performers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stored(spark, data_dir, "high_performers")


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.refresh_reports(load_hr(spark, data_dir), store_root(spark) + "/reports")


def gender_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.gender_diversity(load_hr(spark, data_dir))


def title_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.title_distribution(load_hr(spark, data_dir))


def gender_diversity_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.gender_diversity_by_department(load_hr(spark, data_dir))


def employee_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.employee_trends(load_hr(spark, data_dir))


def headcount_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.headcount_by_month(load_hr(spark, data_dir))


def monthly_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.monthly_payroll(load_hr(spark, data_dir))


def department_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.department_transfers(load_hr(spark, data_dir))


def pay_equity_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.pay_equity_by_title(load_hr(spark, data_dir))


def manager_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.manager_spans(load_hr(spark, data_dir))


def department_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.department_flows(load_hr(spark, data_dir))


def salary_band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return workforce.salary_band_history(load_hr(spark, data_dir))


def employee_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeline as written to the stored reports."""
    periods = timeline.employee_timeline(load_hr(spark, data_dir))
    return spark.read.parquet(write_version(periods, f"{store_root(spark)}/reports", "employee_timeline"))


def annual_pay_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return timeline.annual_pay_statements(load_hr(spark, data_dir))


def deidentified_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return privacy.deidentified_extract(load_hr(spark, data_dir))


def next_title_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.next_title_recommendations(load_hr(spark, data_dir))


def hire_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return careers.hire_cohort_retention(load_hr(spark, data_dir).employees)
