"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to `ts`. Interval arithmetic would apply the session time zone's DST rules."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the fixed-length period containing `ts`, counted from the epoch."""
    return call_function(
        "div", unix_micros(period_start(ts, duration)), lit(to_micros(duration))
    )


def period_start(ts: Column | str, duration: timedelta) -> Column:
    epoch_micros = unix_micros(ts)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def utc_day(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))
