"""Date and time functions for wall-clock timestamps.

Sensors report local time without a time zone (``timestamp_ntz``). Spark's ``date_trunc``, ``date_format`` and
``unix_timestamp`` convert these values using the session time zone, which shifts any that fall in a daylight-saving
gap. The functions here are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    date_sub,
    dayofmonth,
    expr,
    floor,
    get,
    hour,
    lit,
    make_date,
    month,
    substring,
    weekday,
    year,
)

from crosswind.functions.columns import as_column, bucketize

# Durations in seconds. A period is one of the PARTS_OF_DAY.
MINUTE = 60
HOUR = 60 * MINUTE
PERIOD = 6 * HOUR
DAY = 24 * HOUR

PARTS_OF_DAY = ("night", "morning", "afternoon", "evening")
DAYS_OF_WEEK = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{time.replace(tzinfo=None).isoformat(sep=' ')}'")


def local_time(zone: str, instant: datetime | None = None) -> datetime:
    """Convert ``instant`` (default: now; UTC if naive) to a naive local time in ``zone``, truncated to seconds."""
    instant = instant or datetime.now(timezone.utc)
    localized = instant.replace(tzinfo=instant.tzinfo or timezone.utc).astimezone(
        ZoneInfo(zone)
    )
    return localized.replace(microsecond=0, tzinfo=None)


def epoch_seconds(time: Column | str = "execution_time") -> Column:
    """Return the whole wall-clock seconds since 1970-01-01 00:00:00."""
    return (as_column(time) - timestamp_ntz_literal(_EPOCH)).cast("bigint")


def add_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add a number of seconds, which may be negative, to a timestamp."""
    return as_column(time) + lit(seconds).cast("interval second")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`epoch_seconds`."""
    return add_seconds(timestamp_ntz_literal(_EPOCH), as_column(seconds))


def whole_seconds(time: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return from_epoch_seconds(epoch_seconds(time))


def slot_number(slot_seconds: int, time: Column | str = "execution_time") -> Column:
    """Return the index of a timestamp's fixed-length slot, which is cheaper to group and join on than a timestamp."""
    return floor(epoch_seconds(time) / slot_seconds)


def slot_start(slot_seconds: int, slot_index: Column | str) -> Column:
    """Return the start timestamp for a slot index from :func:`slot_number`."""
    return from_epoch_seconds(as_column(slot_index) * slot_seconds)


def date_of(time: Column | str = "execution_time") -> Column:
    """Return the local calendar date of a timestamp."""
    return as_column(time).cast("date")


def part_of_day(time: Column | str = "execution_time") -> Column:
    """Bucket a timestamp into night (before 06:00), morning (before 12:00), afternoon (before 18:00) or evening."""
    return bucketize(hour(time), (6, 12, 18), PARTS_OF_DAY)


def part_of_day_order(part: Column | str = "part_of_day") -> Column:
    """Return a sort key from 1 to 4 that orders parts of day chronologically."""
    return array_position(lit(list(PARTS_OF_DAY)), as_column(part))


def day_of_week(time: Column | str) -> Column:
    """Return the full English weekday name."""
    return get(lit(list(DAYS_OF_WEEK)), weekday(time))


def is_weekend(time: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(time) >= DAYS_OF_WEEK.index("Saturday")


def week_start(time: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date_of(time), weekday(time))


def time_of_day(time: Column | str) -> Column:
    """Format a timestamp as ``HH:mm:ss``."""
    return substring(as_column(time).cast("string"), 12, 8)


def calendar_columns(time: Column | str) -> dict[str, Column]:
    """Return the calendar columns shared by the lake and the rollup tables."""
    return {
        "day_of_week": day_of_week(time),
        "day": dayofmonth(time),
        "month": month(time),
        "year": year(time),
    }


def stored_date() -> Column:
    """Build a date from the stored ``year``, ``month`` and ``day`` columns."""
    return make_date("year", "month", "day")
