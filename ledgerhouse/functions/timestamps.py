"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

Most Spark time functions first convert these values to the session time zone, which shifts any that
fall in a daylight-saving gap. Subtraction does not, so these helpers are built on it.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerhouse.functions.columns import as_column


def timestamp_literal(timestamp: datetime) -> Column:
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def time_bucket(timestamp: Column | str, interval: timedelta) -> Column:
    """Return the index of the ``interval``-sized bucket for a timestamp, counted from the epoch."""
    epoch_seconds = F.floor(
        seconds_between(timestamp_literal(datetime(1970, 1, 1)), timestamp)
    )
    return F.floor(epoch_seconds.cast("bigint") / interval.total_seconds())
