"""Date arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    extract,
    floor,
    last_day,
    lit,
    make_dt_interval,
    month,
    substring,
    to_date,
    unix_date,
    year,
)

# Length of each calendar period, in days or in months.
_PERIOD_DAYS = {"day": 1, "week": 7}
_PERIOD_MONTHS = {"month": 1, "quarter": 3, "year": 12}
# Weeks are counted from Monday, 1969-12-29.
_FIRST_MONDAY = -3


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would apply the system time zone."""
    return lit(None if timestamp is None else timestamp.isoformat(sep=" ")).cast(
        "timestamp_ntz"
    )


def days_interval(days: Column | int) -> Column:
    """Return an interval of the given number of 24-hour days."""
    return make_dt_interval(lit(days))


def full_days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, truncated toward zero."""
    return extract(lit("DAY"), end - start).cast("long")


def day_number(timestamp: Column | str) -> Column:
    """Return the number of calendar days since 1970-01-01."""
    return unix_date(to_date(timestamp))


def month_number(timestamp: Column | str) -> Column:
    """Return the number of calendar months since January 1970."""
    return (year(timestamp) - 1970) * 12 + month(timestamp) - 1


def month_end(index: Column | str) -> Column:
    """Return the last date of the month with the given :func:`month_number`."""
    return last_day(add_months(date_from_unix_date(lit(0)), index))


def month_label(timestamp: Column | str) -> Column:
    """Format the month as ``yyyy-MM``."""
    return substring(to_date(timestamp).cast("string"), 1, 7)


def period_number(timestamp: Column | str, period: str) -> Column:
    """Return the sequential index of the calendar day, week, month, quarter or year."""
    if period in _PERIOD_DAYS:
        return floor(
            (day_number(timestamp) - _FIRST_MONDAY) / _PERIOD_DAYS[period]
        ).cast("int")
    if period in _PERIOD_MONTHS:
        return floor(month_number(timestamp) / _PERIOD_MONTHS[period]).cast("int")
    raise ValueError(
        f"period must be one of {[*_PERIOD_DAYS, *_PERIOD_MONTHS]}, not {period!r}"
    )


def period_end(index: Column, period: str) -> Column:
    """Return the period's last date, given its :func:`period_number`. Weeks end on Sunday."""
    if period in _PERIOD_DAYS:
        return date_from_unix_date(
            (index + 1) * _PERIOD_DAYS[period] + _FIRST_MONDAY - 1
        )
    return month_end((index + 1) * _PERIOD_MONTHS[period] - 1)
