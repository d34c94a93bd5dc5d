"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` values.

All differences use interval subtraction. ``timestampdiff`` and ``unix_timestamp`` would first interpret
the values in the session time zone, which shifts times that fall in a daylight-saving gap.
"""

from __future__ import annotations

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def _seconds_between(start: str, end: str) -> str:
    return f"CAST({end} - {start} AS decimal(18, 6))"


def micros_between(start: str, end: str) -> str:
    """Return the exact signed number of microseconds from ``start`` to ``end``."""
    return f"bigint({_seconds_between(start, end)} * 1000000)"


def hours_between(start: str, end: str) -> str:
    """Return the signed fractional hours from ``start`` to ``end``."""
    return f"(double({_seconds_between(start, end)}) / {SECONDS_PER_HOUR})"


def days_between(start: str, end: str) -> str:
    """Return the signed fractional days from ``start`` to ``end``."""
    return f"(double({_seconds_between(start, end)}) / {SECONDS_PER_DAY})"


def date_after(start: str, days: str) -> str:
    """Add fractional ``days`` to ``start`` and return the calendar date, or null on overflow."""
    return f"date(try_add({start}, try_multiply(INTERVAL '1' DAY, {days})))"


def period_start(timestamp: str, grain: str) -> str:
    """Truncate ``timestamp`` to the start date of its day, week, month, quarter or year."""
    if grain == "day":
        return f"date({timestamp})"
    if grain not in ("week", "month", "quarter", "year"):
        raise ValueError(f"Unknown calendar grain {grain!r}")
    return f"trunc(date({timestamp}), '{grain}')"
