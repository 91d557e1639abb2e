"""Convert epoch seconds to UTC dates and times, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
# 9999-12-31 23:59:59 UTC. Larger values are usually epoch milliseconds supplied as seconds.
MAX_EPOCH_SECONDS = 253_402_300_799


def is_valid_epoch(seconds: Column) -> Column:
    """Return whether ``seconds`` falls in the years 1970 to 9999."""
    return seconds.between(0, MAX_EPOCH_SECONDS)


def valid_epoch_or_null(seconds: Column) -> Column:
    """Return ``seconds`` if it falls in the years 1970 to 9999, else null."""
    return F.when(is_valid_epoch(seconds), seconds)


def utc_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_year(seconds: Column) -> Column:
    """Extract the UTC year from epoch seconds. Returns null outside the years 1970 to 9999."""
    return F.year(utc_day(valid_epoch_or_null(seconds)))


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC month containing ``timestamp``."""
    return F.trunc(utc_day(F.unix_seconds(timestamp)), "month")


def utc_text(seconds: Column) -> Column:
    """An epoch second from 1970 on as UTC text, such as ``2024-03-09 17:05:00``."""
    time_of_day = F.format_string(
        " %02d:%02d:%02d",
        F.floor(seconds / 3600) % 24,
        F.floor(seconds / 60) % 60,
        seconds % 60,
    )
    return F.concat(utc_day(seconds).cast("string"), time_of_day)
