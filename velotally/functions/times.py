"""Helpers for timezone-naive timestamps (``timestamp_ntz``).

Counters report local time, so the repeated autumn DST hour is merged and timestamps in the spring
DST gap are kept as is. ``date_trunc`` and ``to_timestamp`` are avoided because they convert
through the session time zone and would shift such timestamps.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regexes for yyyy-MM-dd HH:mm:ss and yyyy-MM-ddTHH:mm; the subsequent cast rejects invalid dates
# and hours.
COUNTER_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d\z"
WEATHER_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:[0-5]\d\z"


def parse_time(text: Column, pattern: str = COUNTER_TIME_PATTERN) -> Column:
    """Parse a timestamp string, returning null if it is invalid or does not match ``pattern``."""
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_hour(text: Column) -> Column:
    """Compute ``floor_hour(parse_time(text))`` without parsing the minutes and seconds."""
    return F.when(
        text.rlike(COUNTER_TIME_PATTERN),
        F.substring(text, 1, 13).try_cast("timestamp_ntz"),
    )


def wall_clock(value: str | date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. A date without a time is treated as midnight."""
    return F.lit(str(value)).cast("timestamp_ntz")


def at_hour(day: Column, hour: Column) -> Column:
    return F.timestamp_add("HOUR", hour, day.cast("timestamp_ntz"))


def floor_hour(ts: Column) -> Column:
    return at_hour(F.to_date(ts), F.hour(ts))


def month_start(ts: Column | str) -> Column:
    return F.trunc(F.to_date(ts), "month")
