"""Pay and department reports bound to a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.plans import pay
from staffline.sources.tables import load_hr


def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.department_performance(load_hr(spark, data_dir))


def current_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.current_salary(load_hr(spark, data_dir))


def current_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.current_department(load_hr(spark, data_dir))


def department_avg_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.department_avg_salary(load_hr(spark, data_dir))


def department_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.department_counts(load_hr(spark, data_dir))


def payroll_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.payroll_statistics(load_hr(spark, data_dir))


def tenure_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.tenure_distribution(load_hr(spark, data_dir))


def salary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.salary_statistics(load_hr(spark, data_dir))


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.salary_distribution(load_hr(spark, data_dir))


def analytics_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.analytics_summary(load_hr(spark, data_dir))


def department_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay.department_statistics(load_hr(spark, data_dir))
