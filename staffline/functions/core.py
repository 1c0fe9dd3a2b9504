"""Column expressions shared by every report.

Row states, exact half-up arithmetic, dates and small string helpers. All of
them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

OPEN_DATE = _dt.date(9999, 12, 31)
DEFAULT_AS_OF = _dt.date(2026, 6, 30)
DEFAULT_AS_TS = _dt.datetime(2026, 7, 1, 0, 0, 0)

# The two domains of the employees table, as the schema declares them.
GENDERS = ("M", "F", "Other", "PreferNotToSay")
STATUSES = ("Active", "Terminated", "OnLeave", "Suspended")


def as_date(d: _dt.date | str) -> _dt.date:
    return _dt.date.fromisoformat(d) if isinstance(d, str) else d


def as_ts(t: _dt.datetime | str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(t) if isinstance(t, str) else t


def date_lit(d: _dt.date | str) -> Column:
    return F.lit(as_date(d))


def ts_lit(t: _dt.datetime | str) -> Column:
    """Literal ``timestamp_ntz``: the tables store wall-clock time without
    zone, so the literal is written as text and never passes through a time
    zone conversion."""
    return F.expr(f"TIMESTAMP_NTZ '{as_ts(t).isoformat(sep=' ')}'")


# ---------------------------------------------------------------- row states

def is_live(prefix: str = "") -> Column:
    """Not soft-deleted."""
    return F.col(f"{prefix}is_deleted") == F.lit(False)


def is_open(prefix: str = "") -> Column:
    """Spell not ended: ``to_date`` is exactly the sentinel; NULL is not open."""
    return F.col(f"{prefix}to_date") == F.lit(OPEN_DATE)


def is_current(prefix: str = "") -> Column:
    """Live and open. It does not mean "covers today"."""
    return is_live(prefix) & is_open(prefix)


def is_active(prefix: str = "") -> Column:
    """A live employee whose status is exactly ``Active``."""
    return is_live(prefix) & (F.col(f"{prefix}status") == F.lit("Active"))


# ---------------------------------------------------------- exact arithmetic

def idiv(a: Column, b: Column) -> Column:
    """SQL integral division ``a div b`` (long result, exact on decimals)."""
    return F.call_function("div", a, b)


def div_half_up(num: Column, den: Column | int) -> Column:
    """``num / den`` rounded half away from zero to a whole number, exactly.

    Both sides are integral and ``den`` is positive. Integral division keeps
    the result exact at any scale, where rounding a double or a six-place
    decimal quotient a second time can be off by one unit.
    """
    den_c = den if isinstance(den, Column) else F.lit(den)
    q = idiv(F.abs(num) * 2 + F.abs(den_c), F.abs(den_c) * 2)
    negative = (num < 0) != (den_c < 0)
    return F.when(num.isNull() | den_c.isNull() | (den_c == 0), F.lit(None)).when(
        negative, -q
    ).otherwise(q)


def _scaled(q: Column, scale: int, precision: int) -> Column:
    return (q.cast(f"decimal({precision},0)") / F.lit(10**scale)).cast(f"decimal({precision},{scale})")


def ratio_half_up(num: Column, den: Column, scale: int = 2, precision: int = 16) -> Column:
    """``num / den`` for exact decimals or integers, rounded half-up to
    ``scale`` places; NULL when ``den`` is NULL or 0."""
    n = num.cast("decimal(38,6)") * F.lit(10**6)
    d = den.cast("decimal(38,6)") * F.lit(10**6)
    return _scaled(div_half_up(n.cast("decimal(38,0)") * F.lit(10**scale), d.cast("decimal(38,0)")), scale, precision)


def mean_of(total: Column, n: Column, value_scale: int = 2, scale: int = 2, precision: int = 16) -> Column:
    """Mean from an exact ``total`` (at most ``value_scale`` decimals) and a
    count ``n``, rounded half-up; NULL when ``n`` is 0 or NULL."""
    units = (total * F.lit(10**value_scale)).cast("decimal(38,0)")
    num = units * F.lit(10**scale)
    den = n.cast("decimal(38,0)") * F.lit(10**value_scale)
    return F.when(n > 0, _scaled(div_half_up(num, den), scale, precision))


def mean_half_up(
    value: Column, value_scale: int = 2, scale: int = 2, precision: int = 16
) -> Column:
    """Aggregate: mean of non-NULL ``value`` rounded half-up to ``scale`` places.

    ``value`` must be exact with at most ``value_scale`` decimals (money,
    day counts). The mean is taken from the integer sum of units, so it does
    not depend on how partial sums were split across tasks. NULL when there is
    no value.
    """
    total = F.sum(value.cast(f"decimal(24,{value_scale})"))
    return mean_of(total, F.count(value), value_scale, scale, precision)


def pct_half_up(part: Column, whole: Column, scale: int = 2, precision: int = 12) -> Column:
    """``100 * part / whole`` for integer counts, rounded half-up."""
    q = div_half_up(part.cast("decimal(38,0)") * F.lit(100 * 10**scale), whole.cast("decimal(38,0)"))
    return _scaled(q, scale, precision)


def round_money(c: Column, scale: int = 2, precision: int = 16) -> Column:
    """Half-up rounding of an exact decimal (Spark rounds decimals half-up)."""
    return F.round(c, scale).cast(f"decimal({precision},{scale})")


# --------------------------------------------------------------------- dates

def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (negative if ``end`` is earlier)."""
    return F.datediff(end, start)


def age_years(birth: Column, as_of: Column) -> Column:
    """Completed years of age. A 29 February birthday falls on 1 March in
    common years, because (2, 28) sorts before (2, 29)."""
    md_b = F.month(birth) * 100 + F.dayofmonth(birth)
    md_a = F.month(as_of) * 100 + F.dayofmonth(as_of)
    return (F.year(as_of) - F.year(birth) - F.when(md_a < md_b, 1).otherwise(0)).cast("int")


def years_of_service(hire: Column, as_of: Column) -> Column:
    """Days from ``hire`` to ``as_of`` / 365.25, rounded half-up to 2 places,
    computed as ``400 * days / 1461`` in integers."""
    d = days_between(hire, as_of).cast("long")
    x100 = div_half_up(d * 400, 1461)
    return (x100.cast("decimal(10,0)") / F.lit(100)).cast("decimal(10,2)")


# ------------------------------------------------------------------- strings

def full_name(first: str = "first_name", last: str = "last_name", middle: str | None = None) -> Column:
    """First and last name, as stored, with one space between; NULL if either
    is NULL. A ``middle`` name column stands between them where it isn't NULL or empty."""
    between = F.lit(" ")
    if middle:
        between = F.when(F.col(middle) != "", F.concat(F.lit(" "), F.col(middle), F.lit(" "))).otherwise(F.lit(" "))
    return F.concat(F.col(first), between, F.col(last))
