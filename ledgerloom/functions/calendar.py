"""Calendar helpers: month bounds, half-month pay cycles, labels and literals."""

from __future__ import annotations

import calendar as _pycal
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-M' or 'yyyy-MM' month text with a month number 1-12, nothing else.
MONTH_TEXT_PATTERN = r"^[0-9]{4}-(0?[1-9]|1[0-2])\z"


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def parse_month(month: str) -> tuple[int, int]:
    """'yyyy-MM' (or 'yyyy-M') parameter to (year, month)."""
    year_text, month_text = str(month).split("-")
    year, mon = int(year_text), int(month_text)
    if not 1 <= mon <= 12:
        raise ValueError(f"month out of range: {month}")
    return year, mon


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    """First and last day of a 'yyyy-MM' month."""
    year, mon = parse_month(month)
    return dt.date(year, mon, 1), dt.date(year, mon, _pycal.monthrange(year, mon)[1])


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic with the day clamped to the target month."""
    index = day.year * 12 + day.month - 1 + months
    year, mon = divmod(index, 12)
    mon += 1
    return dt.date(year, mon, min(day.day, _pycal.monthrange(year, mon)[1]))


def date_lit(value) -> Column:
    return F.lit(as_date(value))


def ts_lit(value) -> Column:
    """A timestamp_ntz literal (compares with timestamp_ntz columns without
    any time-zone conversion, and reaches the Parquet scan as a pushed filter)."""
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(value) -> Column:
    return ts_lit(as_date(value))


def next_day_start(value) -> Column:
    """Exclusive upper bound for 'on or before the end of that day'."""
    return ts_lit(as_date(value) + dt.timedelta(days=1))


def month_start(col: Column) -> Column:
    """First day of the month of a date or timestamp column."""
    return F.trunc(F.to_date(col), "month")


def month_abbr(col: Column) -> Column:
    """English three-letter month name."""
    return F.date_format(col, "MMM")


def half_month_start(day: Column) -> Column:
    """Start of the half-month pay cycle holding ``day`` (1-15 or 16-end)."""
    first = F.trunc(day, "month")
    return F.when(F.dayofmonth(day) <= 15, first).otherwise(F.date_add(first, 15))


def half_month_end(start: Column) -> Column:
    return F.when(F.dayofmonth(start) == 1, F.date_add(start, 14)).otherwise(F.last_day(start))


def cycle_label(start: Column, end: Column) -> Column:
    """'Feb 16 - Feb 29': English month and two-digit day of both ends."""
    return F.concat(F.date_format(start, "MMM dd"), F.lit(" - "), F.date_format(end, "MMM dd"))


def parse_month_text(col: Column) -> Column:
    """First day of a 'yyyy-M' / 'yyyy-MM' month text, else null."""
    parts = F.split(col, "-")
    return F.when(F.coalesce(col.rlike(MONTH_TEXT_PATTERN), F.lit(False)),
                  F.make_date(parts.getItem(0).cast("int"), parts.getItem(1).cast("int"),
                              F.lit(1)))
