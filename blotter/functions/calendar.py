"""Date and time-of-day parsing and calendar features.

Dates are accepted as ``yyyy-MM-dd`` and, failing that, ``MM/dd/yyyy`` with
exact digit counts and real calendar days; anything else is null.  Times are
one- or two-digit hour 0-23, a colon and a one- or two-digit minute 0-59.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
US_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
CLOCK_TIME = r"^([0-9]{1,2}):([0-9]{1,2})\z"

# Weekday names, Monday first (weekday number 0..6).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# English three-letter month names, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
# Time-of-day blocks in report order with their [start, end) hours; Night is the rest.
TIME_BLOCKS = ["Morning", "Afternoon", "Evening", "Night"]
BLOCK_HOURS = {"Morning": (5, 12), "Afternoon": (12, 17), "Evening": (17, 21)}


def parse_date(col: Column) -> Column:
    # Once the shape is checked, a text cast does the calendar check (null for a day that
    # does not exist) far cheaper than a pattern-driven parser.
    iso = F.when(col.rlike(ISO_DATE), col.try_cast("date"))
    us_as_iso = F.concat(F.substring(col, 7, 4), F.lit("-"), F.substring(col, 1, 2), F.lit("-"),
                         F.substring(col, 4, 2))
    us = F.when(col.rlike(US_DATE), us_as_iso.try_cast("date"))
    return F.coalesce(iso, us)


def _clock_parts(col: Column) -> tuple[Column, Column, Column]:
    # One pattern check; once it holds, the parts are the digits on either side of the colon.
    shaped = col.rlike(CLOCK_TIME)
    hh = F.when(shaped, F.substring_index(col, ":", 1)).try_cast("int")
    mm = F.when(shaped, F.substring_index(col, ":", -1)).try_cast("int")
    valid = shaped & (hh <= 23) & (mm <= 59)
    return hh, mm, valid


def parse_hour(col: Column) -> Column:
    hh, _, valid = _clock_parts(col)
    return F.when(valid, hh)


def parse_minute(col: Column) -> Column:
    _, mm, valid = _clock_parts(col)
    return F.when(valid, mm)


def time_block(hour: Column) -> Column:
    """Block label of an hour; a null hour falls through to Night."""
    expr = None
    for name, (lo, hi) in BLOCK_HOURS.items():
        cond = (hour >= lo) & (hour < hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("Night"))


def month_name(date: Column) -> Column:
    return F.get(F.array(*map(F.lit, MONTHS)), F.month(date) - 1)


def weekday_name(date: Column) -> Column:
    return F.get(F.array(*map(F.lit, WEEKDAYS)), F.weekday(date))
