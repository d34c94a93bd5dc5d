"""Median imputation for null, NaN and infinite feature values."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from parcelwise.feature_spec import NUMERIC_FEATURES
from parcelwise.functions.numeric import is_finite
from parcelwise.functions.sql import array_of, double, column_name_at, aliased_columns
from parcelwise.operators.quantiles import Quantiles, exact_quantiles, stack_columns
from parcelwise.operators.splitting import SPLITS

# Maps column name to median. Columns without a finite median are omitted.
Medians = Mapping[str, float]
MEDIAN = (0.5,)


def fit_medians(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_FEATURES,
    by: str | None = None,
    found: Mapping[tuple[str, str], Quantiles] | None = None,
) -> dict[str, Medians]:
    """Compute exact medians of a materialized table, keyed by :func:`exact_quantiles` group.

    Nulls and NaNs are ignored, but infinite values are included. Non-finite medians are omitted.
    Pass each column's precomputed :data:`MEDIAN` quantile as ``found`` to skip the scan.
    """
    medians: dict[str, dict[str, float]] = {}
    if found is None:
        found = exact_quantiles(df, columns, MEDIAN, by) if columns else {}
    for (group, column), quantiles in found.items():
        if column in columns and math.isfinite(median := quantiles.values[0]):
            medians.setdefault(group, {})[column] = median
    return medians


def _median_array(medians: Medians, columns: Sequence[str]) -> str:
    return array_of(double(medians.get(column)) for column in columns)


def _split_medians_expr(medians: Mapping[str, Medians], columns: Sequence[str]) -> str:
    medians_expr = _median_array({}, columns)
    for split, split_medians in medians.items():
        medians_expr = f"if(split = '{split}', {_median_array(split_medians, columns)}, {medians_expr})"
    return medians_expr


def _fill_missing(
    df: DataFrame,
    columns: Sequence[str],
    medians_expr: str,
    columns_without_median: list[str],
) -> DataFrame:
    imputed_exprs = {
        column: f"if({is_finite(column)}, {column}, get(fills, {position}))"
        for position, column in enumerate(columns)
    }
    result = df.select("*", *aliased_columns(fills=medians_expr)).selectExpr(
        *(f"{imputed_exprs.get(column, column)} AS {column}" for column in df.columns)
    )
    return (
        result.dropna(subset=columns_without_median)
        if columns_without_median
        else result
    )


def impute(
    df: DataFrame, medians: Medians, columns: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Replace null, NaN and infinite values with ``medians``, dropping rows that cannot be imputed."""
    columns_without_median = [column for column in columns if column not in medians]
    return _fill_missing(
        df, columns, _median_array(medians, columns), columns_without_median
    )


def find_columns_without_median(
    medians: Mapping[str, Medians], columns: Sequence[str]
) -> list[str]:
    """Return the columns that have no median in at least one split."""
    return [
        c for c in columns if any(c not in medians.get(split, {}) for split in SPLITS)
    ]


def impute_by_split(
    df: DataFrame,
    medians: Mapping[str, Medians],
    columns: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Like :func:`impute`, but use the medians of each row's split."""
    return _fill_missing(
        df,
        columns,
        _split_medians_expr(medians, columns),
        find_columns_without_median(medians, columns),
    )


def imputation_report(
    df: DataFrame,
    medians: Mapping[str, Medians],
    columns: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Report missing and infinite value counts and the imputed median per split and column."""
    return (
        stack_columns(df, columns, "split")
        .groupBy("split", "position")
        .agg(
            *aliased_columns(
                feature=column_name_at(columns, "position"),
                n_missing="count_if(value IS NULL OR isnan(value))",
                n_infinite="count_if(abs(value) = double('inf'))",
                median_value=f"{_split_medians_expr(medians, columns)}[position]",
            )
        )
        .drop("position")
    )
