"""UTC date and time expressions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the zero-based index of the timestamp's fixed-width bucket, counted from the epoch."""
    micros = F.unix_micros(timestamp)
    bucket_micros = F.lit(bucket_seconds * MICROS_PER_SECOND)
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY_SECONDS).cast("int"))


def hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(
        time_bucket_index(timestamp, HOUR_SECONDS) * HOUR_SECONDS
    )


def day_start(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY_SECONDS)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of seconds from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as 'YYYY-MM'."""
    return F.format_string("%04d-%02d", F.year(day), F.month(day))
