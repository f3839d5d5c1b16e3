"""Calendar arithmetic on ``timestamp_ntz`` columns.

Every job takes its evaluation time ``as_of`` as a parameter instead of
reading the clock, so a report can be replayed for any past day.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.model import DEFAULT_AS_OF

_FORMAT = "%Y-%m-%d %H:%M:%S"


def parse_ts(value: str | dt.datetime | dt.date | None) -> dt.datetime:
    """A naive datetime from a string, date or datetime (``None`` is the default as_of)."""
    if value is None:
        value = DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in (_FORMAT, "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%dT%H:%M:%S", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a timestamp: {value!r}")


def ts_text(value: str | dt.datetime | dt.date | None) -> str:
    moment = parse_ts(value)
    if moment.microsecond:
        return moment.strftime("%Y-%m-%d %H:%M:%S.%f")
    return moment.strftime(_FORMAT)


def ts_lit(value: str | dt.datetime | dt.date | None) -> Column:
    """A ``timestamp_ntz`` literal; built from text so no time zone is involved."""
    return F.lit(ts_text(value)).cast("timestamp_ntz")


def add_months(value: str | dt.datetime | dt.date | None, months: int) -> dt.datetime:
    """Shift by calendar months, keeping the time of day and clamping the day to
    the end of a shorter month (as SQL interval arithmetic does)."""
    moment = parse_ts(value)
    index = moment.year * 12 + (moment.month - 1) + months
    year, month = divmod(index, 12)
    month += 1
    day = min(moment.day, calendar.monthrange(year, month)[1])
    return moment.replace(year=year, month=month, day=day)


def add_days(value: str | dt.datetime | dt.date | None, days: int) -> dt.datetime:
    return parse_ts(value) + dt.timedelta(days=days)


def month_start(value: str | dt.datetime | dt.date | None) -> dt.datetime:
    moment = parse_ts(value)
    return dt.datetime(moment.year, moment.month, 1)


def days_between(start: Column, end: Column) -> Column:
    """Calendar-date boundaries crossed from ``start`` to ``end`` (negative when
    ``end`` is earlier)."""
    return F.datediff(F.to_date(end), F.to_date(start))


def months_between_calendar(start: Column, end: Column) -> Column:
    """Calendar-month boundaries crossed from ``start`` to ``end``."""
    return (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))


def hours_between(start: Column, end: Column) -> Column:
    """Hour boundaries crossed from ``start`` to ``end``."""
    return (
        days_between(start, end).cast("bigint") * 24
        + F.hour(end).cast("bigint")
        - F.hour(start).cast("bigint")
    )


def month_first_day(col: Column) -> Column:
    """First day of the column's month, as a date."""
    return F.trunc(F.to_date(col), "month")


def shift_hours(col: Column, hours: int) -> Column:
    return col + F.expr(f"INTERVAL {int(hours)} HOURS")


def shift_days(col: Column, days: Column | int) -> Column:
    if isinstance(days, int):
        return col + F.expr(f"INTERVAL {days} DAYS")
    return col + F.make_dt_interval(days=days)
