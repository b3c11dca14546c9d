"""UTC timestamp conversions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC timestamp to Unix epoch seconds without losing precision."""
    return (timestamp - F.expr(_EPOCH)).cast("decimal(20, 6)")


def format_year_month(timestamp: Column) -> Column:
    """Format a UTC timestamp as year and month, such as ``2023-04``."""
    return F.date_format(timestamp.cast("date"), "yyyy-MM")


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before a UTC timestamp."""
    return F.trunc(timestamp.cast("date"), "week")
