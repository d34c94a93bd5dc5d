"""Outlier bounds for target values, fitted from exact quantiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from parcelwise.functions.numeric import Bounds
from parcelwise.operators.quantiles import WHOLE_TABLE, Quantiles, exact_quantiles


@dataclass(frozen=True)
class CentralRange:
    """Bounds covering the middle ``percent`` of values, with the lower bound floored at ``min_low``."""

    percent: float = 75
    min_low: float = 0.0

    @property
    def fractions(self) -> tuple[float, float]:
        tail = (100 - self.percent) / 200
        return tail, 1 - tail

    def bounds(self, lower: float, upper: float) -> Bounds:
        return Bounds(max(lower, self.min_low), upper)


@dataclass(frozen=True)
class QuartileFences:
    """Tukey fences ``multiplier`` IQRs beyond the quartiles, with the lower bound floored at ``min_low``."""

    multiplier: float = 1.5
    min_low: float = 0.0

    @property
    def fractions(self) -> tuple[float, float]:
        return 0.25, 0.75

    def bounds(self, lower: float, upper: float) -> Bounds:
        margin = self.multiplier * (upper - lower)
        return Bounds(max(lower - margin, self.min_low), upper + margin)


BoundsRule = CentralRange | QuartileFences


def get_required_quantiles(*rules: BoundsRule) -> list[float]:
    """Return the distinct quantile fractions required by ``rules``, in ascending order."""
    return sorted({fraction for rule in rules for fraction in rule.fractions})


def fit_bounds(
    df: DataFrame, column: str, *rules: BoundsRule, found: Quantiles | None = None
) -> tuple[int, list[Bounds | None]]:
    """Return the value count and each rule's bounds for a column of a materialized table.

    Bounds are None if the column has no values. To skip the scan, pass the column's precomputed
    quantiles for :func:`get_required_quantiles` as ``found``.
    """
    fractions = get_required_quantiles(*rules)
    found = found or exact_quantiles(df, [column], fractions).get((WHOLE_TABLE, column))
    if found is None:
        return 0, [None] * len(rules)
    quantile_by_fraction = dict(zip(fractions, found.values))
    return found.n_values, [
        rule.bounds(*map(quantile_by_fraction.get, rule.fractions)) for rule in rules
    ]
