"""DataFrame helpers that let operators accept arbitrary extra columns and ids.

Operators return the input columns followed by their output columns. An output column replaces any
input column with the same name; all other columns pass through unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwise.session import apply_defaults

# Broadcast threshold for tables with a few fixed-width columns (about 30 MB).
MAX_BROADCAST_ROWS = 500_000


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def resolve_column_name(df: DataFrame, name: str) -> str:
    """Return ``name`` as it appears in the schema of ``df``, since Spark resolves columns case-insensitively."""
    return (
        name
        if name in df.columns
        else next((col for col in df.columns if col.lower() == name.lower()), name)
    )


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator to stop the optimizer from inlining it at every reference."""
    return F.explode(F.array(expr))


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the named fields of ``struct`` as columns, evaluating the struct once per row."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, evaluate_once(struct))
    return struct_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def with_streamed_fields(
    df: DataFrame,
    input_col: str,
    split_batch: Callable[[pa.Array], Iterator[slice]],
    kernel_factory: Callable[[], Callable[[pa.Array], list[pa.Array]]],
    fields: StructType,
) -> DataFrame:
    """Add ``fields`` computed from ``input_col`` by a kernel that is created once per task.

    Unlike a UDF, which must return a whole Arrow batch at once, this yields each slice from
    ``split_batch`` as soon as it is processed. That matters when the output is larger than the input.
    """
    limit_arrow_batches(df.sparkSession)
    input_idx = df.columns.index(resolve_column_name(df, input_col))
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    passthrough_idx = [
        i
        for i, col in enumerate(df.columns)
        if col.lower() not in map(str.lower, fields.names)
    ]
    schema = StructType([*(renamed_df.schema[i] for i in passthrough_idx), *fields])

    def append_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk in split_batch(batch[input_idx]):
                yield pa.record_batch(
                    [
                        *batch[chunk].select(passthrough_idx).columns,
                        *kernel(batch[input_idx][chunk]),
                    ],
                    schema.names,
                )

    return renamed_df.mapInArrow(append_fields, schema).toDF(
        *(df.columns[i] for i in passthrough_idx), *fields.names
    )


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes documents even when ids are null or duplicated."""
    return F.struct(
        column(id_col).alias("id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    )


def rekey_for_skew_join(aggregated_df: DataFrame, key_col: str) -> DataFrame:
    """Recompute ``key_col`` so that a subsequent join is eligible for skew join optimization.

    Adaptive query execution splits skewed partitions only if both sides of the join are plain shuffles,
    not if one side reuses the partitioning of an aggregation.
    """
    return aggregated_df.withColumn(key_col, evaluate_once(F.col(key_col)))


def with_group_aggregates(
    df: DataFrame, key_col: str, *aggregates: Column
) -> DataFrame:
    """Join per-group aggregates back to each row, as a skew-tolerant alternative to a window function."""
    return df.join(
        rekey_for_skew_join(df.groupBy(key_col).agg(*aggregates), key_col), key_col
    )


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame of at most ``max_rows``; larger ones shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session configures its own limit.

    Spark's default is eight times that, and both the JVM and the worker keep several copies of a batch.
    """
    apply_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8000k"})
