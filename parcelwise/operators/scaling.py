"""Standardise features by their mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from parcelwise.feature_spec import FEATURES
from parcelwise.functions.sql import double, column_name_at, aliased_columns
from parcelwise.operators.quantiles import stack_columns


class Scaler(NamedTuple):
    """The mean and scale of each column, in ``columns`` order, fitted on ``n_rows`` rows."""

    columns: tuple[str, ...]
    mean: tuple[float, ...]
    scale: tuple[float, ...]
    n_rows: int


def scaler_statistics(df: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each column's mean and scale, assuming no missing values. Constant columns get a scale of 1."""
    # Compare min and max to detect constant columns, since floating-point error can make the stddev non-zero.
    is_constant = "min(value) = max(value)"
    return (
        stack_columns(df, columns)
        .groupBy("position")
        .agg(
            *aliased_columns(
                feature=column_name_at(columns, "position"),
                feature_position="position + 1",
                n_rows="count(*)",
                mean_value=f"if({is_constant}, min(value), avg(value))",
                scale_value=f"if({is_constant}, 1D, stddev_pop(value))",
            )
        )
        .drop("position")
    )


def fit_scaler(df: DataFrame, columns: Sequence[str] = FEATURES) -> Scaler:
    """Fit a scaler in one scan. Empty input yields an identity scaler."""
    stats = {row.feature: row for row in scaler_statistics(df, columns).collect()}
    if not stats:
        return Scaler(
            tuple(columns), (0.0,) * len(columns), (1.0,) * len(columns), n_rows=0
        )
    return Scaler(
        tuple(columns),
        mean=tuple(stats[column].mean_value for column in columns),
        scale=tuple(stats[column].scale_value for column in columns),
        n_rows=stats[columns[0]].n_rows,
    )


def standardize(df: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace each of the scaler's columns with its standardised value."""
    scaled_exprs = {
        column: f"({column} - {double(mean)}) / {double(scale)}"
        for column, mean, scale in zip(scaler.columns, scaler.mean, scaler.scale)
    }
    return df.selectExpr(
        *(f"{scaled_exprs.get(column, column)} AS {column}" for column in df.columns)
    )
