"""Running aggregates that stay parallel under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.sql import aliased_columns
from parcelwise.sources.scratch import materialize

# Null-safe SQL templates that combine a slice's running value with the aggregate of preceding slices.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
}
# Approximate number of rows sampled per boundary, which balances slice sizes to within about 10%.
_CANDIDATES_PER_BOUNDARY = 100


def _assign_range_slices(
    materialized_df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``slice``, the row's range index within its key, and ``is_cut``, whether the key has a range boundary."""
    n_slices = int(
        materialized_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_stride = max(
        materialized_df.count() // (n_slices * _CANDIDATES_PER_BOUNDARY), 1
    )
    key_expr, sort_key_expr = (
        f"struct({', '.join(fields)})" for fields in ([*keys, "0"], order)
    )
    keyed_df = materialized_df.select(
        "*", *aliased_columns(own_key=key_expr, place=sort_key_expr)
    )
    boundaries_df = (
        keyed_df.filter(f"xxhash64({', '.join([*keys, *order])}) % {sample_stride} = 0")
        .select("own_key", "place")
        .selectExpr("*", f"ntile({n_slices}) OVER (ORDER BY own_key, place) AS part")
        .filter("part > 1")
        .groupBy("part")
        .agg(*aliased_columns(cut="min(struct(own_key, place))"))
        .groupBy(*aliased_columns(cut_key="cut.own_key"))
        .agg(*aliased_columns(cuts="sort_array(collect_list(cut.place))"))
    )
    sliced_df = keyed_df.join(
        F.broadcast(materialize(boundaries_df, "cuts")),
        F.expr("own_key = cut_key"),
        "left",
    )
    # Binary search for the number of boundaries at or before the row.
    sliced_df = sliced_df.withColumn("slice", F.lit(0))
    for step in (2**power for power in reversed(range(n_slices.bit_length()))):
        sliced_df = sliced_df.withColumn(
            "slice",
            F.expr(f"slice + if(get(cuts, slice + {step - 1}) <= place, {step}, 0)"),
        )
    return sliced_df.selectExpr(
        *materialized_df.columns, "slice", "cuts IS NOT NULL AS is_cut"
    )


def running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    agg_func: Literal["sum", "max"] = "sum",
) -> DataFrame:
    """Replace each of ``columns`` with its running aggregate per key, including the current row.

    Equivalent to a window partitioned by ``keys``, which may be empty, and sorted by ``order``, which
    must be unique within a key. A plain window would sort all rows of a key in one task. Instead, rows
    are range-partitioned into evenly sized slices, the window runs within each slice, and the result
    is combined with the prefix aggregate of the key's preceding slices. Only one key can span each
    boundary, so there are fewer prefix rows than shuffle partitions and they can be broadcast.
    """
    # Computing the boundaries takes a separate pass, so materialise ``rows`` to avoid recomputing its lineage.
    sliced_df = _assign_range_slices(materialize(rows, "running"), keys, order)
    key_and_slice = ", ".join([*keys, "slice"])

    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    prefix_window = f"({partition_clause} ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    prefix_df = (
        sliced_df.filter("is_cut")
        .groupBy(*keys, "slice")
        .agg(
            *aliased_columns(**{column: f"{agg_func}({column})" for column in columns})
        )
        .selectExpr(
            f"struct({key_and_slice}) AS carried_into",
            f"count(*) OVER {prefix_window} AS n_earlier_slices",
            *(
                f"{agg_func}({column}) OVER {prefix_window} AS carried_{column}"
                for column in columns
            ),
        )
        .filter("n_earlier_slices > 0")
    )

    slice_window = f"(PARTITION BY {key_and_slice} ORDER BY {', '.join(order)} ROWS UNBOUNDED PRECEDING)"
    partial_df = sliced_df.selectExpr(
        "*", *(f"{agg_func}({c}) OVER {slice_window} AS own_{c}" for c in columns)
    )
    running_exprs = {
        column: _COMBINE_TEMPLATES[agg_func].format(
            f"own_{column}", f"carried_{column}"
        )
        for column in columns
    }
    # Compare structs rather than individual columns to make the join null-safe.
    join_condition = F.expr(f"carried_into = struct({key_and_slice})")
    return partial_df.join(F.broadcast(prefix_df), join_condition, "left").selectExpr(
        *(f"{running_exprs.get(column, column)} AS {column}" for column in rows.columns)
    )
