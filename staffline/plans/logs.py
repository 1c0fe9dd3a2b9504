"""Request-timing and login-log reports: slow requests, error rates and
latency percentiles per route, and daily login activity."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_THRESHOLD_MS = 1000


def request_id(metadata: Column) -> Column:
    """The string field ``request_id`` of a JSON object; NULL when the text
    is NULL, not an object or lacks the field."""
    parsed = F.from_json(metadata, "map<string,string>")
    return parsed.getItem("request_id")


def route_of(endpoint: Column) -> Column:
    """Endpoint with one trailing ``/`` removed (except ``/`` itself) and
    every all-digit path segment replaced by ``{id}``."""
    trimmed = F.when((endpoint != "/") & endpoint.endswith("/"), endpoint.substr(F.lit(1), F.length(endpoint) - 1)).otherwise(endpoint)
    return F.regexp_replace(trimmed, r"(?<=^|/)[0-9]+(?=/|$)", "{id}")


def response_times(metrics: DataFrame) -> DataFrame:
    """One row per distinct request timing (repeated rows are identical)."""
    return metrics.where(F.col("metric_name") == "response_time").dropDuplicates(["id"])


def slow_rows(metrics: DataFrame, threshold_ms: float = DEFAULT_THRESHOLD_MS) -> DataFrame:
    """Timings strictly over the threshold, as alert rows (not deduplicated)."""
    slow = metrics.where(
        (F.col("metric_name") == "response_time") & (F.col("metric_value") > F.lit(Decimal(str(threshold_ms))))
    )
    return slow.select(
        "id", "recorded_at", "method", "endpoint", "status_code",
        F.col("metric_value").alias("response_time_ms"), request_id(F.col("metadata")).alias("request_id"),
    )


def slow_requests(metrics: DataFrame, threshold_ms: float = DEFAULT_THRESHOLD_MS) -> DataFrame:
    """Requests whose response time is strictly over ``threshold_ms``."""
    return slow_rows(metrics, threshold_ms).dropDuplicates(["id"])


SLOW_REQUESTS_SQL = """
SELECT DISTINCT id, recorded_at, method, endpoint, status_code, metric_value AS response_time_ms,
  CASE WHEN json_valid(metadata) AND json_type(metadata) = 'OBJECT' THEN metadata ->> '$.request_id' END AS request_id
FROM performance_metrics WHERE metric_name = 'response_time' AND metric_value > 1000
"""


def endpoint_error_rates(metrics: DataFrame) -> DataFrame:
    """Per route and day: requests, 4xx and 5xx counts and error share."""
    rows = response_times(metrics).select(
        route_of(F.col("endpoint")).alias("route"), F.to_date("recorded_at").alias("day"), "status_code"
    )
    out = rows.groupBy("route", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("status_code").between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(F.col("status_code") >= 500, 1)).alias("server_errors"),
    )
    return out.withColumn(
        "error_rate", ((F.col("client_errors") + F.col("server_errors")) / F.col("requests")).cast("double")
    )


_ROUTE_SQL = (
    "array_to_string(list_transform(string_split(CASE WHEN endpoint <> '/' AND suffix(endpoint, '/') "
    "THEN endpoint[1:length(endpoint) - 1] ELSE endpoint END, '/'), "
    "lambda s: CASE WHEN regexp_full_match(s, '[0-9]+') THEN '{id}' ELSE s END), '/')"
)

ENDPOINT_ERROR_RATES_SQL = f"""
WITH r AS (SELECT DISTINCT id, endpoint, recorded_at, status_code FROM performance_metrics WHERE metric_name = 'response_time')
SELECT {_ROUTE_SQL} AS route, CAST(recorded_at AS DATE) AS day, count(*) AS requests,
  count(CASE WHEN status_code BETWEEN 400 AND 499 THEN 1 END) AS client_errors,
  count(CASE WHEN status_code >= 500 THEN 1 END) AS server_errors,
  CAST(count(CASE WHEN status_code >= 400 THEN 1 END) AS DOUBLE) / count(*) AS error_rate
FROM r GROUP BY 1, 2
"""


def endpoint_latency_percentiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per route: exact request count and approximate p50, p95 and p99 of
    response time. ``percentile_approx`` keeps a bounded sketch per group
    (rank error about 1/accuracy) and merges sketches map-side."""
    rows = response_times(metrics).select(
        route_of(F.col("endpoint")).alias("route"), F.col("metric_value").cast("double").alias("v")
    )
    q = F.percentile_approx("v", [0.5, 0.95, 0.99], accuracy)
    return rows.groupBy("route").agg(F.count(F.lit(1)).alias("requests"), q.alias("q")).select(
        "route", "requests", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms")
    )


def login_daily_summary(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Per day: attempts, failures, distinct names tried and attempts on
    names of no account."""
    names = users.select(F.col("username").alias("_known")).distinct()
    rows = attempts.dropDuplicates(["id"]).join(names, F.col("username") == F.col("_known"), "left")
    return rows.groupBy(F.to_date("attempted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(~F.col("password_ok"), 1)).alias("failures"),
        F.count_distinct("username").alias("distinct_names"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("unknown_attempts"),
    )


LOGIN_DAILY_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM login_attempts)
SELECT CAST(attempted_at AS DATE) AS day, count(*) AS attempts, count(CASE WHEN NOT password_ok THEN 1 END) AS failures,
  count(DISTINCT username) AS distinct_names,
  count(CASE WHEN username NOT IN (SELECT username FROM users) THEN 1 END) AS unknown_attempts
FROM a GROUP BY 1
"""


def approx_daily_login_names(attempts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact distinct attempts and an HyperLogLog++ estimate of
    distinct names tried (never above the attempts). The two are counted apart:
    beside a distinct count, Spark would keep a sketch for every attempt, not
    one for every day."""
    day = F.to_date("attempted_at")
    counts = attempts.groupBy(day.alias("day")).agg(F.count_distinct("id").alias("attempts"))
    names = attempts.groupBy(day.alias("_day")).agg(F.approx_count_distinct("username", rsd).alias("approx_names"))
    out = counts.join(names, F.col("day").eqNullSafe(F.col("_day")))
    return out.select("day", "attempts", F.least("approx_names", "attempts").cast("long").alias("approx_names"))
