"""Numeric SQL expressions with explicit handling of missing, infinite and empty input."""

from __future__ import annotations

from typing import NamedTuple

from parcelwise.functions.sql import double


class Bounds(NamedTuple):
    """Inclusive lower and upper bounds for clamping values."""

    low: float
    high: float


def total(value: str) -> str:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return f"coalesce(sum({value}), 0)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or null if ``denominator`` is 0."""
    return f"try_divide({numerator}, {denominator})"


def percent(numerator: str, denominator: str) -> str:
    """Return ``numerator`` as a percentage of ``denominator``, or null if ``denominator`` is 0."""
    return safe_divide(f"100D * ({numerator})", denominator)


def weighted_mean(value: str, weight: str) -> str:
    """Compute the mean of ``value`` weighted by ``weight``, ignoring null values."""
    return safe_divide(
        f"sum(({value}) * {weight})", f"sum(if({value} IS NULL, 0, {weight}))"
    )


def is_finite(value: str) -> str:
    """Return false for NaN and infinities. Spark orders NaN above infinity, so one comparison is enough."""
    return f"(abs(double({value})) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def clamp(value: str, bounds: Bounds | None) -> str:
    """Clamp ``value`` to ``bounds``, preserving null and NaN. No-op if ``bounds`` is None."""
    if bounds is None:
        return value
    low, high = map(double, bounds)
    too_high = f"{value} > {high} AND NOT isnan({value})"
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {too_high} THEN {high} ELSE {value} END"
