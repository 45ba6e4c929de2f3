"""Calendar helpers for month, quarter and year grains."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported time grains; sub-month grains are not offered because every
# input is already at month grain.
GRAINS = ("month", "quarter", "year")


def period_start(column: Column | str, grain: str) -> Column:
    """First day of the month, quarter or year that contains the date."""
    if grain not in GRAINS:
        raise ValueError(f"unknown time grain {grain!r}; expected one of {GRAINS}")
    col = F.col(column) if isinstance(column, str) else column
    return F.trunc(col, grain)


def month_index(column: Column | str) -> Column:
    """Months since year 0, so that differences count calendar months."""
    col = F.col(column) if isinstance(column, str) else column
    return F.year(col) * 12 + F.month(col)


def utc_date(column: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(F.col(column) if isinstance(column, str) else column) / 86400)
    return F.date_from_unix_date(days.cast("int"))


def month_text(column: Column | str) -> Column:
    """The month as 'yyyy-MM' text, as dashboards show it."""
    col = F.col(column) if isinstance(column, str) else column
    return F.date_format(col, "yyyy-MM")
