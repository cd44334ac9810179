"""Column expressions over hit times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from searchcredit.functions.commerce import EDGE_SPACE_PATTERN, NUMBER_PATTERN

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hit_time(hit_time_gmt) -> Column:
    """Epoch seconds as a double; anything but a decimal number (n/a, nan, inf, '') is null."""
    trimmed = F.regexp_replace(_col(hit_time_gmt), EDGE_SPACE_PATTERN, "")
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def utc_day_number(seconds) -> Column:
    """Days since 1970-01-01 of epoch seconds (floor), as an int."""
    return F.floor(_col(seconds) / SECONDS_PER_DAY).try_cast("int")


def utc_date(seconds) -> Column:
    """UTC calendar date of epoch seconds; null time gives null."""
    return F.date_from_unix_date(utc_day_number(seconds))


def utc_hour(seconds) -> Column:
    """UTC hour of day (0-23) of epoch seconds."""
    return F.pmod(F.floor(_col(seconds) / 3600), F.lit(24)).cast("int")


def iso_week_start(seconds) -> Column:
    """Monday (UTC) starting the ISO week of epoch seconds."""
    day = utc_day_number(seconds)
    # 1970-01-01 was a Thursday, three days after a Monday.
    return F.date_from_unix_date(day - F.pmod(day + 3, F.lit(7)))


def date_time_seconds(date_time) -> Column:
    """Epoch seconds of a 'yyyy-MM-dd HH:mm:ss' text read as UTC; null when malformed."""
    text = _col(date_time)
    wall = text.try_cast("timestamp_ntz")
    valid = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & wall.isNotNull()
    seconds = (
        F.unix_date(F.to_date(wall)).cast("long") * SECONDS_PER_DAY
        + F.hour(wall) * 3600
        + F.minute(wall) * 60
        + F.second(wall)
    )
    return F.when(valid, seconds)
