"""Date and time arithmetic on dates and ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift times that fall in a daylight-saving gap. These expressions are independent of the time zone,
so every day has 24 hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    dayofmonth,
    expr,
    hour,
    lit,
    timestamp_add,
    trunc,
    when,
    year,
)

# Months in each meteorological season. All other months, and null dates, default to Autumn.
SEASON_MONTHS = {"Winter": (12, 1, 2), "Spring": (3, 4, 5), "Summer": (6, 7, 8)}
DEFAULT_SEASON = "Autumn"

NIGHT_START_HOUR = 21
NIGHT_END_HOUR = 5


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr(f"INTERVAL {count:d} HOURS")


def to_calendar_date(time_col: str) -> Column:
    """Cast a timestamp to a date."""
    return col(time_col).cast("date")


def day_start(date_col: str) -> Column:
    """Return the timestamp at 00:00 on a date."""
    return col(date_col).cast("timestamp_ntz")


def month_start(date_or_time_col: str) -> Column:
    """Truncate a date or timestamp to the first day of the month."""
    return trunc(to_calendar_date(date_or_time_col), "month")


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(time_col), to_calendar_date(time_col).cast("timestamp_ntz")
    )


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to seconds as an exact decimal."""
    return interval.cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact signed number of seconds from ``start`` to ``end``."""
    return interval_to_seconds(end - start)


def lead_hours_sql(issued_at_col: str, date_col: str) -> str:
    """Return the SQL expression for ``lead_hours``."""
    return f"24L * datediff({date_col}, date({issued_at_col})) - hour({issued_at_col})"


def lead_hours(issued_at_col: str, date_col: str) -> Column:
    """Return the lead time, counted in hour boundaries from the issue time to the start of a date.

    For example, a forecast issued at 22:30 the previous evening has a lead time of 2.
    """
    return expr(lead_hours_sql(issued_at_col, date_col))


def date_key(date_col: str) -> Column:
    """Convert a date to an integer key in yyyymmdd format."""
    return year(date_col) * 10_000 + F.month(date_col) * 100 + dayofmonth(date_col)


def season(date_col: str) -> Column:
    """Return the meteorological season of a date."""
    month = F.month(date_col)
    cases = [when(month.isin(*months), name) for name, months in SEASON_MONTHS.items()]
    return coalesce(*cases, lit(DEFAULT_SEASON))


def season_year(date_col: str) -> Column:
    """Return the year in which a date's season ends, so winter is not split across years."""
    return year(add_months(date_col, 1))


def is_night(time_col: str) -> Column:
    """Return whether a timestamp falls within night driving hours."""
    return ~hour(time_col).between(NIGHT_END_HOUR, NIGHT_START_HOUR - 1)


def night_date(time_col: str) -> Column:
    """Return the date on which a night ends, which is the date whose forecast covers it."""
    return (col(time_col) + hours(12)).cast("date")
