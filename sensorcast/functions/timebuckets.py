"""Time buckets computed on epoch microseconds, so they are UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def truncate(ts: Column, micros: int) -> Column:
    """Start of the ``micros``-long bucket holding ``ts``, as TIMESTAMP."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def second_start(ts: Column) -> Column:
    return truncate(ts, MICROS_PER_SECOND)


def minute_start(ts: Column) -> Column:
    return truncate(ts, MICROS_PER_MINUTE)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of ``ts`` as DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))
