"""Date and time expressions for ``timestamp_ntz`` columns.

None of them converts to a time-zone-aware timestamp, so results never depend on the session time
zone or its daylight saving transitions.
"""

from __future__ import annotations

from datetime import datetime
from itertools import chain
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    date_sub,
    dayofweek,
    floor,
    hour,
    lit,
    make_dt_interval,
    rint,
    trunc,
    try_element_at,
    weekday,
)

from mailtide.functions.columns import ColumnOrName, column

# Offset in hours from the stored timestamps for each known time zone, ignoring daylight saving.
TIMEZONE_OFFSETS = {"EST": -5, "PST": -8, "GMT": 0, "CET": 1, "JST": 9, "AEST": 10}

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def timestamp_literal(value: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return hour(timestamp)


def day_of_week(
    timestamp: ColumnOrName, week_start: Literal["sunday", "monday"] = "sunday"
) -> Column:
    """Return the day of the week, from 0 to 6, where 0 is ``week_start``."""
    if week_start not in ("sunday", "monday"):
        raise ValueError(f"A week starts on 'sunday' or 'monday', not {week_start!r}")
    return dayofweek(timestamp) - 1 if week_start == "sunday" else weekday(timestamp)


def to_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return column(timestamp).cast("date")


def start_of_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return add_hours(to_date(timestamp).cast("timestamp_ntz"), hour_of_day(timestamp))


def start_of_week(timestamp: ColumnOrName) -> Column:
    """Return the date of the Sunday on or before the timestamp."""
    return date_sub(to_date(timestamp), day_of_week(timestamp))


def start_of_month(timestamp: ColumnOrName) -> Column:
    """Return the date of the first day of the month."""
    return trunc(to_date(timestamp), "month")


def add_hours(timestamp: ColumnOrName, hours: Column | int) -> Column:
    """Add an integer number of hours to a timestamp."""
    return column(timestamp) + make_dt_interval(hours=lit(hours))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed fractional hours from ``start`` to ``end``."""
    return _seconds_to_units(_seconds_between(start, end), SECONDS_PER_HOUR)


def days_between(start: ColumnOrName, end: ColumnOrName, whole: bool = False) -> Column:
    """Return signed fractional 24-hour days from ``start`` to ``end``, floored if ``whole``."""
    seconds = _seconds_between(start, end)
    if whole:
        return floor(seconds / SECONDS_PER_DAY).cast("int")
    return _seconds_to_units(seconds, SECONDS_PER_DAY)


def timezone_offset(timezone: ColumnOrName) -> Column:
    """Look up a time zone's offset in hours by exact match. Unknown or null labels return 0."""
    offsets = create_map(*map(lit, chain.from_iterable(TIMEZONE_OFFSETS.items())))
    return coalesce(try_element_at(offsets, column(timezone)), lit(0))


def _seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (column(end) - column(start)).cast("decimal(18,6)")


def _seconds_to_units(seconds: Column, seconds_per_unit: int) -> Column:
    """Convert seconds via whole microseconds, so the final division is the only inexact step."""
    return rint(seconds.cast("double") * 1e6) / (seconds_per_unit * 1e6)
