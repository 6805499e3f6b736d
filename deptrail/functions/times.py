"""Time conversions that never depend on the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# ISO-8601 instants with an explicit offset (`Z` or `+hh:mm`), with or without seconds and fractions.
ISO_INSTANT_SHAPE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"
                     r"(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})$")

# Days from 1970-01-01 to the last day of year 9999; times beyond it are damaged.
LAST_DAY = 2932896


def parse_instant(text: Column) -> Column:
    """An ISO-8601 instant as a TIMESTAMP, NULL unless it carries an offset and parses."""
    with_seconds = F.regexp_replace(text, r"T(\d\d:\d\d)([Z+-])", "T$1:00$2")
    return F.when(text.rlike(ISO_INSTANT_SHAPE), with_seconds).try_cast("timestamp")


def epoch_millis(text: Column) -> Column:
    return F.unix_millis(parse_instant(text))


def utc_hour(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def day_of_seconds(seconds: Column) -> Column:
    """UTC calendar day of an epoch second, NULL beyond year 9999."""
    day = F.floor(seconds / SECONDS_PER_DAY)
    return F.date_from_unix_date(F.when(F.abs(day) <= LAST_DAY, day).cast("int"))


def first_midnight_at_or_after(seconds: Column) -> Column:
    """Unix day number of the first 00:00 UTC at or after an epoch second.

    Times beyond year 9999 count as its last day, so one damaged time cannot
    fail the rows around it.
    """
    day = F.ceil(seconds / F.lit(float(SECONDS_PER_DAY)))
    return F.greatest(F.lit(-LAST_DAY), F.least(F.lit(LAST_DAY), day)).cast("int")


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def unix_day(value) -> int:
    return (as_date(value) - dt.date(1970, 1, 1)).days


def midnight_seconds(value) -> int:
    return unix_day(value) * SECONDS_PER_DAY
