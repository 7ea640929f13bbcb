"""Time expressions: epoch conversions, grid rounding, local weekdays, month keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def from_epoch_nanos(c: str | Column) -> Column:
    """Epoch nanoseconds to a timestamp, truncated to microseconds (integer division, no float loss)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_micros(F.floor(c / F.lit(1000)).cast("bigint"))


def from_epoch_millis(c: str | Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_millis(c.cast("bigint"))


def ceil_to_grid(ts: str | Column, minutes: int) -> Column:
    """Round a timestamp up to the next ``minutes`` grid point counted from its hour start.

    A time already on the grid stays put (10:15 stays 10:15; 10:07 becomes 10:15;
    10:50 becomes 11:00 with a 15-minute grid). Pure integer arithmetic on microseconds.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(ts)
    step = F.lit(minutes * 60 * 1_000_000)
    hour = F.unix_micros(F.date_trunc("hour", ts))
    off = us - hour
    return F.timestamp_micros(hour + F.ceil(off / step).cast("bigint") * step)


def is_weekend(ts: str | Column, tz: str = "America/New_York") -> Column:
    """1 when ``ts`` falls on a Saturday or Sunday in zone ``tz``, else 0 (NULL stays NULL)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    local = F.from_utc_timestamp(ts, tz)
    return F.when(ts.isNull(), None).otherwise((F.weekday(local) >= 5).cast("int"))


def month_key(ts: str | Column) -> Column:
    """``yyyy-MM`` partition id of a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(ts, "yyyy-MM")


def window_start_end(ts: str | Column, duration: str, slide: str | None = None) -> Column:
    """``F.window`` with optional slide; returns the window struct (``start``, ``end``)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.window(ts, duration, slide) if slide else F.window(ts, duration)
