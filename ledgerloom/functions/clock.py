"""Clock strings, worked minutes and priced hours of shifts.

Times are stored as text.  Hours are counted from whole minutes (seconds are
ignored), a clock-out earlier than the clock-in means the shift ran past
midnight, and hours are rounded to hundredths *before* they are priced, so
20 minutes at 20.00 pay 6.60.  Money stays exact decimal throughout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid clock reading: 'HH:mm' or 'HH:mm:ss', 00:00 to 23:59:59.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9])(:[0-5][0-9])?\z"
MINUTES_PER_DAY = 1440


def is_valid_time(col: Column) -> Column:
    return F.coalesce(col.rlike(TIME_PATTERN), F.lit(False))


def clock_minute(col: Column) -> Column:
    """Minute of the day (hours * 60 + minutes), null when unreadable."""
    return F.when(is_valid_time(col),
                  F.substring(col, 1, 2).cast("int") * 60 + F.substring(col, 4, 2).cast("int"))


def to_hhmmss(col: Column) -> Column:
    """Store form of a valid reading: 'HH:mm' gains ':00'."""
    return F.when(is_valid_time(col),
                  F.when(F.length(col) == 5, F.concat(col, F.lit(":00"))).otherwise(col))


def span_minutes(in_minute: Column, out_minute: Column) -> Column:
    """Worked minutes between two minute-of-day values; a negative span gains a
    day; null when either side is missing."""
    diff = out_minute - in_minute
    return F.when(diff < 0, diff + MINUTES_PER_DAY).otherwise(diff)


def worked_minutes(clock_in: Column, clock_out: Column) -> Column:
    """Worked minutes of a shift; open or unreadable shifts give 0."""
    return F.coalesce(span_minutes(clock_minute(clock_in), clock_minute(clock_out)), F.lit(0))


def hours_from_minutes(minutes: Column) -> Column:
    """minutes / 60 rounded to hundredths half up, as decimal(4,2).

    Hundredths are computed in integers: round(m * 100 / 60) = floor((10m + 3) / 6).
    """
    hundredths = F.floor((minutes * 10 + 3) / 6)
    return (hundredths.cast("decimal(10,0)") / F.lit(100)).cast("decimal(4,2)")


def shift_hours(clock_in: Column, clock_out: Column) -> Column:
    return hours_from_minutes(worked_minutes(clock_in, clock_out))


def unrounded_pay(hours: Column, rate: Column) -> Column:
    """hours * rate, exact (decimal(15,4))."""
    return (hours * rate).cast("decimal(15,4)")


def rounded_pay(hours: Column, rate: Column) -> Column:
    """hours * rate rounded to cents half up, decimal(15,2)."""
    return F.round(hours * rate, 2).cast("decimal(15,2)")
