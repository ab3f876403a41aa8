"""Date parsing and calendar parts as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; matched exactly (case-sensitive).
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def month_number(name: Column) -> Column:
    """1..12 for an exact full English month name, else NULL."""
    expr = None
    for number, month in enumerate(MONTH_NAMES, start=1):
        expr = (F.when(name == month, F.lit(number)) if expr is None
                else expr.when(name == month, F.lit(number)))
    return expr


def parse_iso_date(text: Column) -> Column:
    """The date of a ``YYYY-MM-DD`` text when it is a real calendar date, else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def arrival_date(year: Column, month_name: Column, day: Column) -> Column:
    """The date of year, full month name and day, NULL when they form no real date."""
    month = month_number(month_name)
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull()
                  & year.between(1, 9999) & day.between(1, 31),
                  F.try_to_date(text, "yyyy-MM-dd"))


def day_of_week(date: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(date)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def year_month(date: Column) -> Column:
    """``YYYY-MM`` of a date."""
    return F.date_format(date, "yyyy-MM")
