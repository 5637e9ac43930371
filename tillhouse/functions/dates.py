"""Date and time expressions.

Spark's built-in ``to_date`` and ``hour`` depend on the session time zone. These helpers use epoch time
instead, so days, weeks and months are always in UTC.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    element_at,
    floor,
    lit,
    pmod,
    substring_index,
    timestamp_seconds,
    trunc,
    unix_seconds,
    weekday,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def epoch_day(instant: Column | str) -> Column:
    """Return the number of whole UTC days since 1970-01-01."""
    return floor(unix_seconds(instant) / SECONDS_PER_DAY).cast("int")


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(epoch_day(instant))


def utc_hour(instant: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return (pmod(unix_seconds(instant), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")


def floor_to_minutes(instant: Column | str, minutes: int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned window. Unlike ``window``, this preserves nulls."""
    seconds = unix_seconds(instant)
    return timestamp_seconds(seconds - pmod(seconds, minutes * 60))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Truncate a date to the Monday that starts its week."""
    return trunc(date, "week")


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring_index(date.cast("string"), "-", 2)


def week_label(monday: Column) -> Column:
    """Format a Monday-to-Sunday week as ``yyyy-MM-dd/yyyy-MM-dd``."""
    return concat(monday.cast("string"), lit("/"), date_add(monday, 6).cast("string"))


def weekday_position(date: Column | str) -> Column:
    """Return the ISO weekday number, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def weekday_name(iso_weekday: Column) -> Column:
    """Return the English name for an ISO weekday number (1 to 7)."""
    return element_at(lit(list(WEEKDAYS)), iso_weekday)
