"""Date expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spreadsheet serial numbers count days from this date.
SERIAL_EPOCH = dt.date(1899, 12, 30)

# English weekday names in Spark's weekday() order, Monday = 0.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def serial_to_date(serial: Column) -> Column:
    """Decode a spreadsheet serial number; a time-of-day fraction is dropped."""
    days = F.floor(F.nanvl(serial, F.lit(None).cast("double"))).cast("int")
    return F.date_add(F.lit(SERIAL_EPOCH), days)


def serial_of(d: dt.date) -> float:
    """Spreadsheet serial number of a date."""
    return float((d - SERIAL_EPOCH).days)


def serial_on_or_after(serial: Column, d: dt.date) -> Column:
    """Whether a serial decodes to ``d`` or later.

    floor(s) >= k holds exactly when s >= k for a whole k, so this is a plain
    column-against-literal comparison that parquet can use to skip row
    groups before any decoding.
    """
    return serial >= F.lit(serial_of(d))


def weekday_name(d: Column) -> Column:
    """English weekday name of a date, null for null."""
    return F.date_format(d, "EEEE")


def weekday_number(name: Column) -> Column:
    """Monday = 0 ... Sunday = 6 for an English weekday name."""
    return F.array_position(F.array(*[F.lit(w) for w in WEEKDAYS]), name).cast("int") - 1


def days_after(d: Column, cutoff: dt.date | Column) -> Column:
    ref = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    return F.datediff(d, ref)


def forecast_week(days_ahead: Column) -> Column:
    """Week number after the cutoff: days 1-7 are week 1, days -6-0 week 0.

    Uses floor, not integer division, so negative days land in the right week.
    """
    return (F.floor((days_ahead - 1) / 7) + 1).cast("int")


def roll_weekend_forward(d: Column) -> Column:
    """Move a Saturday or Sunday to the Monday after; other dates stay."""
    return F.when(F.weekday(d) >= 5, F.next_day(d, "Mon")).otherwise(d)


def utc_date(moment: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))
