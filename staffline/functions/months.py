"""Calendar arithmetic on parameters (never on data rows)."""

from __future__ import annotations

import calendar
import datetime as _dt


def shift_months(d: _dt.date, months: int) -> _dt.date:
    """``d`` moved by whole months, keeping the day of month clamped to the
    target month's last day."""
    y, m = divmod(d.month - 1 + months, 12)
    y += d.year
    m += 1
    return _dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def shift_months_ts(t: _dt.datetime, months: int) -> _dt.datetime:
    d = shift_months(t.date(), months)
    return t.replace(year=d.year, month=d.month, day=d.day)


def month_ends(start: str, end: str) -> list[_dt.date]:
    """Last days of the months ``start`` .. ``end`` (``yyyy-MM``), inclusive."""
    y, m = (int(x) for x in start.split("-"))
    ye, me = (int(x) for x in end.split("-"))
    out = []
    while (y, m) <= (ye, me):
        out.append(_dt.date(y, m, calendar.monthrange(y, m)[1]))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
