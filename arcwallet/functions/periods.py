"""Local days, report periods and UTC bounds.

Ledgers store UTC instants; venues report by local calendar day at a fixed
offset (``+05:30`` by default).  Period filters are turned into literal UTC
bounds on the bare timestamp column so that Parquet can skip row groups, and
local days are computed with integer arithmetic on epoch seconds, so the
result never depends on the session time zone.
"""

from __future__ import annotations

import calendar
import re
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VENUE_TZ = "+05:30"
SECONDS_PER_DAY = 86400

_OFFSET = re.compile(r"^([+-])(\d{1,2}):?(\d{2})$")


def offset_seconds(tz: str) -> int:
    """Seconds east of UTC for a fixed offset such as ``+05:30`` or ``UTC``."""
    if tz.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return 0
    m = _OFFSET.match(tz.strip())
    if not m:
        raise ValueError(f"fixed UTC offset expected, got {tz!r}")
    sign = -1 if m.group(1) == "-" else 1
    return sign * (int(m.group(2)) * 3600 + int(m.group(3)) * 60)


def as_date(value) -> date:
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    return date.fromisoformat(str(value))


def local_day(col: str | Column, tz: str = VENUE_TZ) -> Column:
    """Calendar date of a UTC instant at the fixed offset ``tz``."""
    c = F.col(col) if isinstance(col, str) else col
    shifted = F.unix_seconds(c) + F.lit(offset_seconds(tz))
    return F.date_from_unix_date(F.floor(shifted / SECONDS_PER_DAY).cast("int"))


def local_midnight(day, tz: str = VENUE_TZ) -> datetime:
    """The UTC instant at which local day ``day`` starts."""
    d = as_date(day)
    start = datetime.combine(d, time(0), tzinfo=timezone.utc)
    return start - timedelta(seconds=offset_seconds(tz))


def day_bounds(first_day, last_day, tz: str = VENUE_TZ) -> tuple[datetime, datetime]:
    """Half-open UTC bounds covering local days ``first_day``..``last_day``."""
    return (local_midnight(first_day, tz),
            local_midnight(as_date(last_day) + timedelta(days=1), tz))


def on_days(col: str | Column, first_day, last_day, tz: str = VENUE_TZ) -> Column:
    """Predicate: the instant falls on a local day in the inclusive range."""
    c = F.col(col) if isinstance(col, str) else col
    lo, hi = day_bounds(first_day, last_day, tz)
    return (c >= F.lit(lo)) & (c < F.lit(hi))


def month_start(day) -> date:
    d = as_date(day)
    return d.replace(day=1)


def month_end(day) -> date:
    d = as_date(day)
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def days_in_month(day) -> int:
    d = as_date(day)
    return calendar.monthrange(d.year, d.month)[1]


def prev_month_range(day) -> tuple[date, date]:
    last = month_start(day) - timedelta(days=1)
    return last.replace(day=1), last


def week_start(day, first_weekday: str = "sunday") -> date:
    """The first day of the week containing ``day`` (weeks start Sunday or Monday)."""
    d = as_date(day)
    if first_weekday == "monday":
        return d - timedelta(days=d.weekday())
    return d - timedelta(days=(d.weekday() + 1) % 7)


def period_range(period: str, as_of=None, start=None, end=None) -> tuple[date, date]:
    """Inclusive local-day range of a report preset.

    Presets: ``today``, ``yesterday``, ``this_month`` (1st through as_of),
    ``last_month`` and ``custom`` (``start``..``end``).
    """
    if period == "custom":
        return as_date(start), as_date(end)
    d = as_date(as_of)
    if period == "today":
        return d, d
    if period == "yesterday":
        y = d - timedelta(days=1)
        return y, y
    if period == "this_month":
        return month_start(d), d
    if period == "last_month":
        return prev_month_range(d)
    raise ValueError(f"unknown period {period!r}")


def in_period(df: DataFrame, period: str, as_of=None, tz: str = VENUE_TZ,
              start=None, end=None, col: str = "created_at") -> DataFrame:
    """Keep rows whose ``col`` falls on a local day of the chosen period."""
    first, last = period_range(period, as_of, start, end)
    return df.filter(on_days(col, first, last, tz))
