"""Calendar periods in UTC, independent of the session time zone."""

from __future__ import annotations

from dealsift.functions.sql import literal

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def period_start(timestamp: str, period: str) -> str:
    """Truncate a timestamp to the first day of its UTC 'week' (Monday), 'month' or 'quarter'."""
    return f"trunc(date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY}))), {literal(period)})"
