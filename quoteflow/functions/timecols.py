"""Time arithmetic on epoch-millisecond columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WINDOW_MS = 30_000
HOUR_MS = 3_600_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ms: str | Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms`` (floor)."""
    m = col_of(ms)
    size = F.lit(size_ms).cast("long")
    return m - F.pmod(m, size)


def window_end(ms: str | Column, size_ms: int = WINDOW_MS) -> Column:
    return window_start(ms, size_ms) + F.lit(size_ms).cast("long")


def epoch_ms(ts: str | Column) -> Column:
    """Timestamp to epoch milliseconds, truncating sub-millisecond digits."""
    return F.unix_millis(col_of(ts))


def ms_to_timestamp(ms: str | Column) -> Column:
    return F.timestamp_millis(col_of(ms))
