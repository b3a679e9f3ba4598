"""Event-time helpers: epoch milliseconds and tumbling-window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(ts)


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp."""
    return F.timestamp_millis(ms)


def window_bounds(ts: Column, size: str) -> Column:
    """Tumbling, epoch-aligned ``[start, end)`` window of ``size`` over ``ts``.

    Uses ``F.window`` so that a streaming aggregation recognises the event-time
    column and can evict closed windows behind the watermark; for tumbling
    windows Catalyst turns it into plain arithmetic (no row expansion).
    """
    return F.window(ts, size)


def interval_ms(size: str) -> int:
    """Length of a window written as ``"<n> <unit>"`` in milliseconds."""
    number, unit = size.split()
    unit = unit.lower().rstrip("s")
    factor = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000,
              "day": 86_400_000, "week": 604_800_000}[unit]
    return int(number) * factor
