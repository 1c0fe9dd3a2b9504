"""Access, log, audit and approximate reports bound to a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staffline.plans import access, approx, audit, logs
from staffline.sources.storage import store_root
from staffline.sources.tables import load_hr, read_table
from staffline.sources.versions import new_tag, point, write_all, write_version


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def permission_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.permission_review(_t(spark, data_dir, "users"), _t(spark, data_dir, "user_roles"),
                                    _t(spark, data_dir, "roles"))


def role_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.role_review(_t(spark, data_dir, "users"), _t(spark, data_dir, "user_roles"),
                              _t(spark, data_dir, "roles"))


def credential_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.credential_status(_t(spark, data_dir, "users"))


def grant_roles_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """New grants for the default pairs, appended to a new version of the
    grant table under the store root."""
    users, roles, grants = (_t(spark, data_dir, n) for n in ("users", "roles", "user_roles"))
    pairs = spark.createDataFrame(access.DEFAULT_GRANTS, "username string, role_name string")
    new = access.grant_roles_by_name(users, roles, grants, pairs)
    write_version(grants.unionByName(new), f"{store_root(spark)}/tables", "user_roles")
    return new


def login_lockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.login_lockouts(_t(spark, data_dir, "login_attempts"), _t(spark, data_dir, "users"))


def slow_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.slow_requests(_t(spark, data_dir, "performance_metrics"))


def endpoint_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.endpoint_error_rates(_t(spark, data_dir, "performance_metrics"))


def endpoint_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.endpoint_latency_percentiles(_t(spark, data_dir, "performance_metrics"))


def login_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.login_daily_summary(_t(spark, data_dir, "login_attempts"), _t(spark, data_dir, "users"))


def approx_daily_login_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.approx_daily_login_names(_t(spark, data_dir, "login_attempts"))


def audit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_activity(_t(spark, data_dir, "audit_log"))


def audit_latest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_latest_images(_t(spark, data_dir, "audit_log"))


def retention_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the trail without old rows and make it the current version."""
    root = f"{store_root(spark)}/tables"
    target = f"{root}/audit_log/v={new_tag()}"
    summary = audit.retention_purge(_t(spark, data_dir, "audit_log"), target)
    point(spark, root, {"audit_log": target})
    return summary


def approx_pay_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_pay_deciles(load_hr(spark, data_dir))


def approx_department_median_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_department_median_pay(load_hr(spark, data_dir))


def attrition_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    from staffline.plans import insights

    return insights.attrition_prediction(load_hr(spark, data_dir))


def login_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    from staffline.plans import insights

    return insights.login_anomaly_detection(_t(spark, data_dir, "login_attempts"),
                                            _t(spark, data_dir, "performance_metrics"), _t(spark, data_dir, "users"))


def retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop what the retention periods say from all their tables, which change together."""
    tables = {name: _t(spark, data_dir, name) for name, _, _ in audit.RETENTION_RULES}
    kept, summary = audit.retention_sweep(tables)
    write_all(kept, f"{store_root(spark)}/tables")
    return summary


def pay_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.pay_change_audit(_t(spark, data_dir, "salaries"), _t(spark, data_dir, "audit_log"))
