"""Exact and approximate quantiles of columns too large for one machine.

Spark's exact ``percentile`` collects every distinct value of a group in a single task. This module
uses iterative histogram refinement instead: count the values in ordered buckets, subdivide the
buckets that contain a target rank, and repeat. Only bucket counts are shuffled, a bucket of identical
values needs no further refinement, and a trillion values take about three scans.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.numeric import total
from parcelwise.functions.sql import array_of, double, aliased_columns
from parcelwise.sources.tables import build_arrow_table

BUCKETS_PER_DOUBLING = 128
BUCKETS_PER_REFINEMENT = 65_536
# A KLL sketch of this size has a rank error below 0.0002, with 99% confidence.
SKETCH_SIZE = 16_384
SKETCH_MERGERS = 256

WHOLE_TABLE = "all"


class Quantiles(NamedTuple):
    """A column's value count and its quantiles, in the requested order."""

    n_values: int
    values: tuple[float, ...]


class _Bucket(NamedTuple):
    """A histogram bucket of ``size`` consecutive sorted values, beginning at zero-based rank ``start``."""

    part: str
    position: int
    n_values: int
    start: int
    size: int
    low: float
    high: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at ``rank``, or None if the bucket's min and max do not determine it."""
        if rank == self.start or self.low == self.high:
            return self.low
        return self.high if rank == self.start + self.size - 1 else None


_BUCKET_SCHEMA = "part string, position int, n_values bigint, start bigint, size bigint, low double, high double"


def stack_columns(rows: DataFrame, columns: Sequence[str], *keep: str) -> DataFrame:
    """Unpivot numeric columns into rows of zero-based column ``position`` and ``value``."""
    values_expr = array_of(f"double({column})" for column in columns)
    return rows.selectExpr(*keep, f"posexplode({values_expr}) AS (position, value)")


def exact_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float] | Mapping[str, Sequence[float]],
    by: str | None = None,
) -> dict[tuple[str, str], Quantiles]:
    """Compute exact, linearly interpolated quantiles, keyed by group and column.

    ``by`` names a low-cardinality, non-null string column, such as the split; without it the only
    group is :data:`WHOLE_TABLE`. Nulls and NaNs are ignored and infinities are included. Columns with
    no values are omitted. ``rows`` is scanned several times, so pass a materialised table. All columns
    share those scans, even when ``probabilities`` is specified per column.
    """
    probs_by_position = [
        probabilities[column] if isinstance(probabilities, Mapping) else probabilities
        for column in columns
    ]
    keyed_df = rows.selectExpr(f"{by or repr(WHOLE_TABLE)} AS part", *columns)
    sizes: dict[tuple[str, int], int] = {}
    rank_values: dict[tuple[str, int, int], float] = {}
    histogram_df = _count_log_buckets(keyed_df, columns)
    while True:
        unresolved_buckets = set()
        for bucket in _collect_target_buckets(histogram_df, probs_by_position):
            sizes[bucket.part, bucket.position] = bucket.n_values
            for rank in _get_target_ranks(bucket, probs_by_position[bucket.position]):
                if (value := bucket.value_at(rank)) is None:
                    unresolved_buckets.add(bucket)
                else:
                    rank_values[bucket.part, bucket.position, rank] = value
        if not unresolved_buckets:
            break
        histogram_df = _count_sub_buckets(keyed_df, columns, unresolved_buckets)

    def interpolate(group: str, position: int, rank: float) -> float:
        lower = rank_values[group, position, math.floor(rank)]
        upper = rank_values[group, position, math.ceil(rank)]
        return lower if lower == upper else lower * (1 - rank % 1) + upper * (rank % 1)

    return {
        (group, columns[position]): Quantiles(
            size,
            tuple(
                interpolate(group, position, prob * (size - 1))
                for prob in probs_by_position[position]
            ),
        )
        for (group, position), size in sizes.items()
    }


def _bucket_aggregates() -> list[Column]:
    return aliased_columns(size="count(*)", low="min(value)", high="max(value)")


def _count_log_buckets(keyed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build a logarithmic histogram, which needs no known range and has a bounded size for doubles."""
    bucket_cols = aliased_columns(
        sign="signum(value)", step=f"floor(log2(abs(value)) * {BUCKETS_PER_DOUBLING})"
    )
    return (
        stack_columns(keyed_df, columns, "part")
        .filter("value IS NOT NULL AND NOT isnan(value)")
        .groupBy("part", "position", *bucket_cols)
        .agg(*_bucket_aggregates())
        .selectExpr(
            "*",
            "0L AS start",
            "sum(size) OVER (PARTITION BY part, position) AS n_values",
        )
    )


def _count_sub_buckets(
    keyed_df: DataFrame, columns: Sequence[str], buckets: set[_Bucket]
) -> DataFrame:
    """Split each bucket into equal-width sub-buckets and count their values.

    At most two buckets per group, column and probability are broadcast.
    """
    bucket_table = build_arrow_table(
        (bucket._asdict() for bucket in buckets), _BUCKET_SCHEMA
    )
    range_filters = sorted(
        {
            f"{columns[b.position]} BETWEEN {double(b.low)} AND {double(b.high)}"
            for b in buckets
        }
    )
    sub_bucket_expr = f"floor((value - low) / (high - low) * {BUCKETS_PER_REFINEMENT})"
    # If a bucket has no more values than sub-buckets, group by exact value to avoid another scan.
    step_cols = aliased_columns(
        step=f"if(size <= {BUCKETS_PER_REFINEMENT}, value, {sub_bucket_expr})"
    )
    return (
        stack_columns(keyed_df.filter(" OR ".join(range_filters)), columns, "part")
        .join(
            F.broadcast(keyed_df.sparkSession.createDataFrame(bucket_table)),
            ["part", "position"],
        )
        .filter("value BETWEEN low AND high")
        .groupBy("part", "position", "n_values", "start", *step_cols)
        .agg(*_bucket_aggregates())
    )


def _collect_target_buckets(
    histogram_df: DataFrame, probs_by_position: Sequence[Sequence[float]]
) -> list[_Bucket]:
    cumulative_size_expr = (
        "sum(size) OVER (PARTITION BY part, position, start ORDER BY low)"
    )
    probs_expr = array_of(array_of(map(double, probs)) for probs in probs_by_position)
    rank_expr = "fraction * (n_values - 1)"
    ranked_df = histogram_df.selectExpr(
        "part",
        "position",
        "n_values",
        f"start + {cumulative_size_expr} - size AS start",
        "size",
        "low",
        "high",
    )
    has_target_rank = f"exists({probs_expr}[position], fraction -> ceil({rank_expr}) >= start AND floor({rank_expr}) < start + size)"
    return [_Bucket(*row) for row in ranked_df.filter(has_target_rank).collect()]


def _get_target_ranks(bucket: _Bucket, probabilities: Sequence[float]) -> set[int]:
    fractional_ranks = [prob * (bucket.n_values - 1) for prob in probabilities]
    adjacent_ranks = {
        *map(math.floor, fractional_ranks),
        *map(math.ceil, fractional_ranks),
    }
    return {
        rank
        for rank in adjacent_ranks
        if bucket.start <= rank < bucket.start + bucket.size
    }


def approximate_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Estimate quantiles in a single pass, with a rank error well below 0.001.

    Returns one row per column: ``column_name``, the exact ``n_values`` and the array ``quantiles``,
    which is null if there are no values. Nulls and NaNs are ignored and infinities are included.
    Per-task sketches are merged in two stages; ``percentile_approx`` would send them all to one task.
    """
    probs_expr = array_of(map(double, probabilities))
    sketch_exprs, summary_exprs = {}, []
    for column in columns:
        value_expr = f"nanvl(double({column}), NULL)"
        sketch_exprs[f"n_{column}"] = f"count({value_expr})"
        sketch_exprs[f"sketch_{column}"] = (
            f"kll_sketch_agg_double({value_expr}, {SKETCH_SIZE})"
        )
        n_values = total(f"n_{column}")
        merged_sketch = f"kll_merge_agg_double(sketch_{column}, {SKETCH_SIZE})"
        summary_exprs.append(
            f"struct('{column}' AS column_name, {n_values} AS n_values,"
            f" if({n_values} > 0, kll_sketch_get_quantile_double({merged_sketch}, {probs_expr}), NULL) AS quantiles)"
        )
    return (
        rows.select(
            *columns,
            *aliased_columns(merger=f"spark_partition_id() % {SKETCH_MERGERS}"),
        )
        .groupBy("merger")
        .agg(*aliased_columns(**sketch_exprs))
        .agg(*aliased_columns(summaries=array_of(summary_exprs)))
        .selectExpr("inline(summaries)")
    )


def describe(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quartiles per column of a materialised table."""
    quantiles = exact_quantiles(rows, columns, (0.25, 0.5, 0.75))
    summary_exprs = []
    for column in columns:
        quartiles = quantiles.get(
            (WHOLE_TABLE, column), Quantiles(0, (None, None, None))
        )
        p25, p50, p75 = map(double, quartiles.values)
        summary_exprs.append(
            f"struct('{column}' AS measure, count({column}) AS n_values,"
            f" avg({column}) AS mean_value, stddev_samp({column}) AS std_value,"
            f" double(min({column})) AS min_value, {p25} AS p25, {p50} AS p50, {p75} AS p75,"
            f" double(max({column})) AS max_value)"
        )
    return rows.agg(*aliased_columns(summaries=array_of(summary_exprs))).selectExpr(
        "inline(summaries)"
    )
