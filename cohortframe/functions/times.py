"""Arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``)."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("bigint")


def time_bucket_index(timestamp: Column, bucket_size: timedelta) -> Column:
    """Return the index of the fixed-size time bucket containing the timestamp, counted from the Unix epoch."""
    epoch_seconds = seconds_between(
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp
    )
    return F.floor(epoch_seconds / bucket_size.total_seconds())
