"""Access reviews over the account tables and the login replay.

These describe access over whole tables; they do not enforce it.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffline.functions.core import DEFAULT_AS_TS, ts_lit
from staffline.operators import scan

LOCK_AFTER = 5
LOCK_MINUTES = 30


def _str_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def _granted(user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """(user_id, role row) for every grant of an active role."""
    active = roles.where(F.col("is_active")).select(F.col("id").alias("role_id"), "name", "permissions")
    return user_roles.select("user_id", "role_id").join(F.broadcast(active), "role_id")


def permission_review(
    users: DataFrame,
    user_roles: DataFrame,
    roles: DataFrame,
    required: Sequence[str] = ("employees:read", "salaries:read"),
    require_all: bool = True,
) -> DataFrame:
    """Each account's permissions from its active roles, what it lacks of
    ``required`` and whether it passes (superusers always do; ``*`` is an
    ordinary string)."""
    perms = (
        _granted(user_roles, roles)
        .select("user_id", F.explode("permissions").alias("p"))
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set("p")).alias("permissions"))
    )
    req = _str_array(required)
    rows = users.select(F.col("id").alias("user_id"), "username", "is_superuser").join(perms, "user_id", "left")
    held = F.coalesce(F.col("permissions"), F.array().cast("array<string>"))
    missing = F.array_sort(F.array_distinct(F.array_except(req, held)))
    if require_all:
        ok = F.size(missing) == 0
    else:
        ok = F.size(F.array_intersect(req, held)) > 0
    return rows.select(
        "user_id", "username", "is_superuser", held.alias("permissions"), missing.alias("missing"),
        (F.col("is_superuser") | ok).alias("passes"),
    )


PERMISSION_REVIEW_SQL = """
WITH p AS (SELECT ur.user_id, list_sort(list_distinct(flatten(list(r.permissions)))) AS permissions
  FROM user_roles ur JOIN roles r ON r.id = ur.role_id AND r.is_active GROUP BY ur.user_id),
x AS (SELECT u.id AS user_id, u.username, u.is_superuser, coalesce(p.permissions, []) AS permissions
  FROM users u LEFT JOIN p ON p.user_id = u.id),
m AS (SELECT *, list_sort(list_distinct(list_filter(['employees:read', 'salaries:read'],
  lambda q: NOT list_contains(permissions, q)))) AS missing FROM x)
SELECT user_id, username, is_superuser, permissions, missing, is_superuser OR len(missing) = 0 AS passes FROM m
"""


def role_review(
    users: DataFrame,
    user_roles: DataFrame,
    roles: DataFrame,
    required: Sequence[str] = ("admin", "hr_manager"),
    require_all: bool = False,
) -> DataFrame:
    """Each account's active role names and whether it holds any (or all)
    of ``required``; superusers always pass."""
    names = _granted(user_roles, roles).groupBy("user_id").agg(F.array_sort(F.collect_set("name")).alias("role_names"))
    req = _str_array(required)
    rows = users.select(F.col("id").alias("user_id"), "username", "is_superuser").join(names, "user_id", "left")
    held = F.coalesce(F.col("role_names"), F.array().cast("array<string>"))
    if require_all:
        ok = F.size(F.array_except(req, held)) == 0
    else:
        ok = F.size(F.array_intersect(req, held)) > 0
    return rows.select("user_id", "username", "is_superuser", held.alias("role_names"),
                       (F.col("is_superuser") | ok).alias("passes"))


ROLE_REVIEW_SQL = """
WITH n AS (SELECT ur.user_id, list_sort(list_distinct(list(r.name))) AS role_names
  FROM user_roles ur JOIN roles r ON r.id = ur.role_id AND r.is_active GROUP BY ur.user_id)
SELECT u.id AS user_id, u.username, u.is_superuser, coalesce(n.role_names, []) AS role_names,
  u.is_superuser OR list_has_any(coalesce(n.role_names, []), ['admin', 'hr_manager']) AS passes
FROM users u LEFT JOIN n ON n.user_id = u.id
"""


def credential_status(users: DataFrame, as_ts: _dt.datetime = DEFAULT_AS_TS) -> DataFrame:
    """Per account at ``as_ts``: display name, lock state and whether it may
    sign in."""
    named = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & (F.col("first_name") != "") & (
        F.col("last_name") != ""
    )
    locked = F.coalesce(F.col("locked_until") > ts_lit(as_ts), F.lit(False))
    return users.select(
        F.col("id").alias("user_id"), "username",
        F.when(named, F.concat_ws(" ", "first_name", "last_name")).otherwise(F.col("username")).alias("full_name"),
        "is_active", locked.alias("is_locked"), (F.col("is_active") & ~locked).alias("can_sign_in"), "locked_until",
    )


CREDENTIAL_STATUS_SQL = """
SELECT id AS user_id, username,
  CASE WHEN first_name IS NOT NULL AND last_name IS NOT NULL AND first_name <> '' AND last_name <> ''
    THEN first_name || ' ' || last_name ELSE username END AS full_name,
  is_active, coalesce(locked_until > TIMESTAMP '2026-07-01 00:00:00', false) AS is_locked,
  is_active AND NOT coalesce(locked_until > TIMESTAMP '2026-07-01 00:00:00', false) AS can_sign_in, locked_until
FROM users
"""

# Grants made by default: (username, role name).
DEFAULT_GRANTS = [("svc.hrsync", "auditor"), ("admin.ops", "admin")]


def grant_roles_by_name(
    users: DataFrame,
    roles: DataFrame,
    user_roles: DataFrame,
    pairs: DataFrame,
    as_ts: _dt.datetime = DEFAULT_AS_TS,
) -> DataFrame:
    """New grants for ``pairs`` (username, role_name), skipping existing ones;
    inactive roles are granted too."""
    cand = (
        pairs.join(users.select(F.col("id").alias("user_id"), "username"), "username")
        .join(F.broadcast(roles.select(F.col("id").alias("role_id"), F.col("name").alias("role_name"))), "role_name")
        .select("user_id", "role_id")
        .distinct()
    )
    return cand.join(user_roles.select("user_id", "role_id"), ["user_id", "role_id"], "left_anti").select(
        "user_id", "role_id", ts_lit(as_ts).alias("granted_at"), F.lit(None).cast("long").alias("granted_by")
    )


GRANT_ROLES_BY_NAME_SQL = """
WITH p(username, role_name) AS (VALUES ('svc.hrsync', 'auditor'), ('admin.ops', 'admin')),
c AS (SELECT DISTINCT u.id AS user_id, r.id AS role_id FROM p JOIN users u USING (username) JOIN roles r ON r.name = p.role_name)
SELECT c.user_id, c.role_id, TIMESTAMP '2026-07-01 00:00:00' AS granted_at, CAST(NULL AS BIGINT) AS granted_by
FROM c WHERE NOT EXISTS (SELECT 1 FROM user_roles ur WHERE ur.user_id = c.user_id AND ur.role_id = c.role_id)
"""


# ---------------------------------------------------------------- lockouts

def account_attempts(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Login attempts, one per id, of names that equal an account username
    exactly, with the account's id and active flag."""
    acct = users.select(F.col("id").alias("user_id"), "username", "is_active")
    return attempts.dropDuplicates(["id"]).join(acct, "username")


def login_lockouts(attempts: DataFrame, users: DataFrame,
                   max_rows_per_task: int = scan.MAX_ROWS_PER_TASK) -> DataFrame:
    """Replay every account's attempts in time order (then id).

    A failure adds one to the count and, from the fifth on, locks for 30
    minutes; a success resets the count only on an active, unlocked account.
    The fold is solved in closed form with running aggregates:

    * a success is blocked only if the count is at least 5 and the last
      failure was under 30 minutes ago ("lock live");
    * so success j is effective iff the account is active and either its lock
      is not live (X_j), or the previous success was effective and fewer than
      5 failures fell between them (B_j): E_j = X_j or (E_{j-1} and B_j).
      That holds iff no "not B" success lies after the last X success, which
      is a difference of two running counts.

    The running aggregates are segmented scans over range partitions
    (:mod:`staffline.operators.scan`) when an account has more attempts than
    ``max_rows_per_task``, so such an account is spread over many tasks;
    otherwise each account is one plain window.
    """
    key, order = ["user_id"], [F.col("attempted_at").asc(), F.col("id").asc()]
    fail, ok = ~F.col("password_ok"), F.col("password_ok")
    s = scan.chunked(account_attempts(attempts, users).select(
        "user_id", "username", "is_active", "id", "attempted_at", "password_ok"), key, order, max_rows_per_task)
    s = scan.running(s, key, order, "fcum", "sum", F.when(fail, 1).otherwise(0))
    s = scan.running(s, key, order, "last_fail", "max", F.when(fail, F.col("attempted_at")), inclusive=False)
    # Failures counted up to the previous success (counts never decrease).
    s = scan.running(s, key, order, "prev_ok_fcum", "max", F.when(ok, F.col("fcum")), inclusive=False)
    lock_live = F.col("last_fail").isNotNull() & (
        F.col("last_fail") + F.expr(f"INTERVAL {LOCK_MINUTES} MINUTES") > F.col("attempted_at")
    )
    s = s.withColumn("x", ~lock_live).withColumn(
        "b", (F.col("fcum") - F.coalesce(F.col("prev_ok_fcum"), F.lit(0))) < LOCK_AFTER)
    s = scan.running(s, key, order, "not_b_cum", "sum", F.when(ok & ~F.col("x") & ~F.col("b"), 1).otherwise(0))
    s = scan.running(s, key, order, "at_last_x", "max", F.when(ok & F.col("x"), F.col("not_b_cum")))
    eff = ok & F.col("is_active") & (F.col("x") | (F.col("not_b_cum") == F.coalesce(F.col("at_last_x"), F.lit(0))))
    s = s.withColumn("eff", eff)
    s = scan.running(s, key, order, "eff_fcum_before", "max", F.when(F.col("eff"), F.col("fcum")), inclusive=False)
    lock_event = fail & ((F.col("fcum") - F.coalesce(F.col("eff_fcum_before"), F.lit(0))) >= LOCK_AFTER)
    interval = F.expr(f"INTERVAL {LOCK_MINUTES} MINUTES")
    return s.groupBy("user_id", "username").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(fail, 1).otherwise(0)).alias("failures"),
        (F.max("fcum") - F.coalesce(F.max(F.when(F.col("eff"), F.col("fcum"))), F.lit(0))).alias("failed_login_attempts"),
        F.max(F.when(lock_event, F.col("attempted_at") + interval)).alias("locked_until"),
        F.max(F.when(F.col("eff"), F.col("attempted_at"))).alias("last_login"),
        F.sum(F.when(lock_event, 1).otherwise(0)).alias("lock_events"),
    ).select(
        "user_id", "username", F.col("attempts").cast("long"), F.col("failures").cast("long"),
        F.col("failed_login_attempts").cast("int"), F.col("locked_until").cast("timestamp_ntz"),
        F.col("last_login").cast("timestamp_ntz"), F.col("lock_events").cast("long"),
    )


def replay_lockouts(events, is_active: bool, state: dict | None = None) -> dict:
    """The same fold, one attempt at a time, for one account. ``events`` are
    ``(attempted_at, password_ok)`` pairs in processing order. Used by the
    streaming job and as an independent check of the closed form."""
    st = dict(state or {"count": 0, "locked_until": None, "last_login": None, "attempts": 0, "failures": 0,
                        "lock_events": 0})
    lock = _dt.timedelta(minutes=LOCK_MINUTES)
    for ts, ok in events:
        st["attempts"] += 1
        if not ok:
            st["failures"] += 1
            st["count"] += 1
            if st["count"] >= LOCK_AFTER:
                st["locked_until"] = ts + lock
                st["lock_events"] += 1
        elif is_active and (st["locked_until"] is None or st["locked_until"] <= ts):
            st["count"] = 0
            st["last_login"] = ts
    return st
