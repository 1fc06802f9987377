"""Helpers for timezone-naive timestamps. Nothing here depends on the session time zone or the current date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgewatch.functions.parsing import as_column, parse_date

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# HHMM, with up to three leading zeros omitted.
HHMM_PATTERN = r"^(?:\d|(?:[01]?\d|2[0-3])?[0-5]\d)\z"


def assemble_timestamp(date_text: Column | str, time_text: Column | str) -> Column:
    """Build a timestamp from date and HHMM strings. A null time defaults to midnight; an invalid one yields null."""
    hhmm_text = F.coalesce(time_text, F.lit("0"))
    hhmm = hhmm_text.try_cast("int")
    minutes = (F.floor(hhmm / 100) * 60 + hhmm % 100).cast("interval minute")
    return F.when(
        hhmm_text.rlike(HHMM_PATTERN),
        parse_date(date_text).cast("timestamp_ntz") + minutes,
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from `start` to a later `end`, rounded half up."""
    return round_half_up(seconds_between(start, end) / DAY)


def round_half_up(value: Column) -> Column:
    """Round a non-negative value to the nearest integer, avoiding the per-row decimal conversion of `round`."""
    return F.floor(value + 0.5)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `timestamp`, counted from the Unix epoch."""
    return F.floor(
        seconds_between(F.expr("timestamp_ntz'1970-01-01 00:00:00'"), timestamp)
        / bucket_seconds
    )
