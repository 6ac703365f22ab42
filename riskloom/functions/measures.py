"""Column expressions shared by reports and dashboards. Times are UTC regardless of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from riskloom.schema import DAY_SECONDS

LOWER_IS_BETTER = ("green", "yellow", "red")
HIGHER_IS_BETTER = ("red", "yellow", "green")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def band(
    value: Column,
    thresholds: tuple[float, float],
    colours: Sequence[str] = LOWER_IS_BETTER,
) -> Column:
    """Map a value to one of three status colours: below the first threshold, below the second, or otherwise."""
    return (
        when(value < thresholds[0], colours[0])
        .when(value < thresholds[1], colours[1])
        .otherwise(colours[2])
    )


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned time bucket that contains the timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def time_bucket_start(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the epoch-aligned time bucket that contains the timestamp."""
    return timestamp_seconds(
        time_bucket_index(timestamp, bucket_seconds) * bucket_seconds
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY_SECONDS).cast("int"))


def is_server_error(status_code: Column) -> Column:
    """Check whether an HTTP status code is in the 5xx range."""
    return status_code.between(500, 599)
