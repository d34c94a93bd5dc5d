"""Column profiling for newly loaded tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from parcelwise.functions.numeric import total
from parcelwise.functions.sql import array_of, aliased_columns
from parcelwise.sources.tables import build_arrow_table

_COLUMN_SCHEMA = "column_id int, table_name string, column_name string, is_text boolean"
_VALUE_COLUMN_BY_TYPE = {
    "string": "text",
    "double": "number",
    "timestamp_ntz": "moment",
}
_IS_NULL = " AND ".join(
    f"{value_col} IS NULL" for value_col in _VALUE_COLUMN_BY_TYPE.values()
)


def _unpivot_values(df: DataFrame, first_id: int) -> DataFrame:
    """Unpivot to one row per value. Doubles and timestamps keep their type to avoid costly string casts."""
    struct_exprs = []
    for column_id, (name, dtype) in enumerate(df.dtypes, first_id):
        values = {
            **dict.fromkeys(_VALUE_COLUMN_BY_TYPE, "NULL"),
            dtype if dtype in _VALUE_COLUMN_BY_TYPE else "string": name,
        }
        fields = (
            f"CAST({value} AS {type_}) AS {_VALUE_COLUMN_BY_TYPE[type_]}"
            for type_, value in values.items()
        )
        struct_exprs.append(f"struct({column_id} AS column_id, {', '.join(fields)})")
    return df.selectExpr(f"inline({array_of(struct_exprs)})")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per table and column, plus total characters for strings.

    All columns share one shuffle by value, with map-side aggregation of duplicate values.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        unpivoted_dfs.append(_unpivot_values(df, first_id=len(column_metadata)))
        column_metadata += [
            {
                "column_id": column_id,
                "table_name": table_name,
                "column_name": name,
                "is_text": dtype == "string",
            }
            for column_id, (name, dtype) in enumerate(df.dtypes, len(column_metadata))
        ]
    stats_df = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("column_id", *_VALUE_COLUMN_BY_TYPE.values())
        .agg(*aliased_columns(n="count(*)"))
        .groupBy("column_id")
        .agg(
            *aliased_columns(
                n_rows="sum(n)",
                n_null=total(f"if({_IS_NULL}, n, 0)"),
                n_distinct=f"count_if(NOT ({_IS_NULL}))",
                total_chars="sum(n * length(text))",
            )
        )
    )
    # Left join from the metadata so that columns of empty tables still appear in the profile.
    metadata_df = stats_df.sparkSession.createDataFrame(
        build_arrow_table(column_metadata, _COLUMN_SCHEMA)
    )
    return metadata_df.join(stats_df, "column_id", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({count_col}, 0) AS {count_col}"
            for count_col in ("n_rows", "n_null", "n_distinct")
        ),
        "if(is_text, coalesce(total_chars, 0), NULL) AS total_chars",
    )
