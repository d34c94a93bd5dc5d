"""Equal-width histograms that assign bins with exact arithmetic to avoid rounding errors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.functions.sql import double, aliased_columns


def equal_width_histogram(
    df: DataFrame, column: str, count_col: str, bins: int, unit: int = 1
) -> DataFrame:
    """Count values of the integer ``column`` in ``bins`` equal-width bins between its minimum and maximum.

    Bins are numbered from 1 and empty bins are kept. Each includes its lower edge, and the last also includes
    its upper edge. Edges are reported in multiples of ``unit``. If all values are equal, the range is extended
    by half a unit on each side. Returns no rows if there are no non-null values. ``df`` is scanned twice.
    """
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    values = df.filter(f"{column} IS NOT NULL")
    n_values, low, high = values.selectExpr(
        "count(*)", f"coalesce(min({column}), 0)", f"coalesce(max({column}), 0)"
    ).first()

    if low == high:
        start, range_width, index_expr = low / unit - 0.5, 1.0, str(bins // 2)
    else:
        start, range_width = low / unit, (high - low) / unit
        exact_type = "bigint" if (high - low) * bins < 2**63 else "decimal(30, 0)"
        index_expr = f"least((CAST({column} AS {exact_type}) - ({low})) * {bins} DIV {high - low}, {bins - 1})"

    def build_edge_expr(position: str) -> str:
        return f"{double(start)} + {double(range_width)} * ({position}) / {bins}"

    binned = values.selectExpr(f"int({index_expr}) + 1 AS bin", "1 AS weight")
    all_bins = df.sparkSession.range(0, bins if n_values else 0, numPartitions=1)
    return (
        binned.union(all_bins.selectExpr("int(id) + 1", "0"))
        .groupBy("bin")
        .agg(
            *aliased_columns(
                bin_low=build_edge_expr("bin - 1"),
                bin_high=build_edge_expr("bin"),
                **{count_col: "sum(weight)"},
            )
        )
    )
