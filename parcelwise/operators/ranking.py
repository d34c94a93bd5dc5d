"""Top-k ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_ranked(
    df: DataFrame, metric_expr: str, tiebreaker_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows by ``metric_expr``, with a one-based ``rank`` as the first column.

    Nulls sort last and ties are broken by ascending ``tiebreaker_col``. Each task keeps only its local
    top ``k`` rows, which avoids a global sort, and the ranking window receives at most ``k`` rows.
    """
    sort_cols = [F.expr(metric_expr).desc_nulls_last(), F.col(tiebreaker_col)]
    rank = F.row_number().over(Window.orderBy(*sort_cols))
    return df.orderBy(*sort_cols).limit(k).select(rank.alias("rank"), "*")
