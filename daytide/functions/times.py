"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_ISO_TIMESTAMP_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d)(?:(:\d\d)(\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)\z"
)
_MAX_EPOCH_SECONDS = (2**63 - 1) // MICROS_PER_SECOND


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    micros = F.unix_micros(timestamp)
    bucket_micros = F.lit(bucket_seconds * MICROS_PER_SECOND).cast("long")
    return F.call_function("div", micros - F.pmod(micros, bucket_micros), bucket_micros)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))


def local_date(timestamp: Column | str, time_zone: Column) -> Column:
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def local_midnight(day: Column | str, time_zone: Column) -> Column:
    return F.to_utc_timestamp(utc_midnight(day), time_zone)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with ``Z`` or an offset; return null for any other input."""
    has_seconds = F.substring(text, 17, 1) == ":"
    padded = F.when(has_seconds, text).otherwise(F.overlay(text, F.lit(":00"), 17, 0))
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), padded.try_cast("timestamp"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp; return null if out of range."""
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))
