"""Helpers that convert SQL expressions to columns and Python values to SQL literals."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one column per keyword for ``select`` or ``agg``, e.g. ``aliased_columns(n_orders="count(*)")``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def double(value: float | None) -> str:
    """Return a full-precision double literal for ``value``. None becomes null."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Return a string literal for ``value``, hex-encoded so that no character needs escaping."""
    return f"string(X'{value.encode().hex()}')"


def timestamp_literal(value: date) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal for a datetime, or for midnight on a date."""
    return f"TIMESTAMP_NTZ '{value.isoformat()}'"


def array_of(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def column_name_at(names: Iterable[str], index: str) -> str:
    """Look up the column name at the zero-based ``index`` in ``names``."""
    return f"{array_of(repr(name) for name in names)}[{index}]"
