"""Arithmetic on ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime


def timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


EPOCH = timestamp_literal(datetime(1970, 1, 1))


def seconds_between(start: str, end: str) -> str:
    """Return the exact number of seconds from ``start`` to ``end`` as a decimal."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def time_bucket(timestamp: str, window_seconds: int) -> str:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return (
        f"CAST(floor({seconds_between(EPOCH, timestamp)} / {window_seconds}) AS BIGINT)"
    )


def week_start(timestamp: str) -> str:
    """Return the date of the Monday on or before the timestamp."""
    return f"trunc(CAST({timestamp} AS DATE), 'week')"
