"""UTC date and time arithmetic that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned window of length `seconds` containing `timestamp`."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the epoch-aligned window of length `seconds` containing `timestamp`."""
    return F.timestamp_seconds(period(timestamp, seconds) * seconds)


def date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period(timestamp, DAY).cast("int"))


def from_epoch_micros(micros: int) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.timestamp_micros(F.lit(micros))


def start_of_day(day: str) -> Column:
    """Return the timestamp of midnight UTC at the start of an ISO date."""
    return F.lit(f"{day}T00:00:00Z").cast("timestamp")


def start_of_week(day: Column | str) -> Column:
    """Return the Monday of the week containing a date."""
    return F.date_sub(day, F.weekday(day))


def is_known_time(timestamp: Column) -> Column:
    """Check whether a timestamp is after epoch 0, which producers send for missing block times."""
    return timestamp > F.timestamp_seconds(F.lit(0))


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null outside years 1-9999 (e.g. epoch millis)."""
    min_seconds = -62_135_596_800
    max_seconds = 253_402_300_799
    return F.when(
        seconds.between(min_seconds, max_seconds), F.timestamp_seconds(seconds)
    )
