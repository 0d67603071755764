"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def parse_compact_date(date_str: Column | str) -> Column:
    """Parse a ``YYYYMMDD`` string into a date."""
    return F.to_date(date_str, "yyyyMMdd")


def compact_month(date_str: Column | str) -> Column:
    """Extract ``YYYYMM`` from a ``YYYYMMDD`` string without the cost of parsing it."""
    return F.substring(date_str, 1, 6)


def month_start(moment: Column | str) -> Column:
    """Truncate to the first day of the month."""
    return F.trunc(F.to_date(moment), "month")


def week_start(moment: Column | str) -> Column:
    """Truncate to the Monday on or before the date."""
    return F.trunc(F.to_date(moment), "week")


def year_number(moment: Column | str) -> Column:
    """Return the year as a bigint."""
    return F.year(moment).cast("long")


def month_number(moment: Column | str) -> Column:
    """Return the month (1 to 12) as a bigint."""
    return F.month(moment).cast("long")


def calendar_days_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end`` as a bigint, ignoring the time of day."""
    return F.datediff(end, start).cast("long")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def month_label(moment: Column | str) -> Column:
    """Format as the abbreviated English month and the year, e.g. ``Sep 2013``."""
    return F.date_format(F.to_date(moment), "MMM yyyy")


def year_label(moment: Column | str) -> Column:
    """Format the year as a four-digit string."""
    return F.lpad(F.year(moment).cast("string"), 4, "0")


def year_month_label(moment: Column | str) -> Column:
    """Format as ``YYYYMM``."""
    return F.date_format(F.to_date(moment), "yyyyMM")


def year_week_label(moment: Column | str) -> Column:
    """Format as ``YYYYWW``, where week 01 starts on the year's first Monday and earlier days are in week 00.

    This matches ``strftime``'s ``%Y%W``. ``F.weekofyear`` returns the ISO week, which differs around New Year.
    """
    week = F.floor((F.dayofyear(moment) + 6 - F.weekday(moment)) / 7)
    return F.concat(year_label(moment), F.lpad(week.cast("string"), 2, "0"))


def in_year(column: str, year: int) -> Column:
    """Check whether a timestamp is in ``year`` with a range predicate, which unlike ``year(column) = n`` is pushed down."""
    return (F.col(column) >= start_of_day(f"{year:04d}-01-01")) & (
        F.col(column) < start_of_day(f"{year + 1:04d}-01-01")
    )


def start_of_day(iso_date: str) -> Column:
    """Return midnight at the start of an ISO date as a ``timestamp_ntz``."""
    return F.lit(iso_date).cast("timestamp_ntz")
