"""Helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, rpad, when

MICROS_PER_SECOND = 1_000_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def time_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, appending six-digit microseconds only if nonzero."""
    text = timestamp.cast("string")
    return when(
        text.contains("."), rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    ).otherwise(text)
