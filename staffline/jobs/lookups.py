"""Listings, lookups and filters bound to a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.plans import listing, lookups
from staffline.sources.tables import load_hr, read_table


def list_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.list_employees(load_hr(spark, data_dir))


def list_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.list_departments(load_hr(spark, data_dir))


def list_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.list_salaries(load_hr(spark, data_dir))


def department_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.department_roster(load_hr(spark, data_dir), listing.ROSTER_DEPT)


def employee_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    hr = load_hr(spark, data_dir)
    subject = listing.busiest_employee(hr).first()
    if subject is None:
        return listing.employee_salaries(hr, -1)
    return listing.employee_salaries(hr, subject["emp_no"])


def employee_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.employee_lookup(load_hr(spark, data_dir), read_table(spark, data_dir, "change_requests"))


def employee_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.employee_records(load_hr(spark, data_dir))


def name_pattern_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.name_pattern_search(load_hr(spark, data_dir))


def department_list_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.department_list_filter(load_hr(spark, data_dir))


def hires_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.hires_in_window(load_hr(spark, data_dir))


def employees_missing_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.employees_missing_contact(load_hr(spark, data_dir))


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.distinct_titles(load_hr(spark, data_dir))


def title_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.title_group_sizes(load_hr(spark, data_dir))


def top_paid_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.top_paid_current(load_hr(spark, data_dir))


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.email_domain_counts(load_hr(spark, data_dir))
