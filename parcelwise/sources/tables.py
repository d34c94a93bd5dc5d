"""Typed input tables, stored at ``<data_dir>/<name>.parquet`` as a file or a folder of files."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from functools import cache, partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelwise.session import concurrently
from parcelwise.sources.files import FileSystem
from parcelwise.sources.schemas import SCHEMAS, to_ddl, require_columns


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def bucket_index_path(folder: str, name: str) -> str:
    """Return the path of a table's bucket index, which lists bucket paths relative to the parent of ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.buckets.json"


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` and cast them to their declared types.

    The inputs use NaN for missing numbers. It is converted to null once, here, because Spark
    propagates NaN through sums and sorts it above every number.
    """
    select_exprs = []
    for column, data_type in SCHEMAS[name].items():
        cast_expr = (
            f"nanvl(double({column}), NULL)"
            if data_type == "double"
            else f"CAST({column} AS {data_type})"
        )
        select_exprs.append(f"{cast_expr} AS {column}")
    return df.selectExpr(*select_exprs)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table, failing fast if it or any of its columns is missing."""
    fs = FileSystem(spark, str(data_dir))
    index_path = bucket_index_path(data_dir, name)
    if fs.exists(index_path):
        parent_dir = index_path.rsplit("/", 2)[0]
        bucket_paths = [
            f"{parent_dir}/{relative_path}"
            for relative_path in json.loads(fs.read(index_path))
            if relative_path
        ]
        return conform_to_schema(
            spark.read.schema(to_ddl(SCHEMAS[name])).parquet(*bucket_paths), name
        )
    path = table_path(data_dir, name)
    raw_df = spark.read.parquet(path)
    require_columns(name, raw_df.columns, path)
    return conform_to_schema(raw_df, name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files and validating their schemas concurrently."""
    return concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


@cache
def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def build_arrow_table(rows: Iterable[Mapping[str, Any]], schema: str) -> pa.Table:
    """Build an Arrow table from a few rows, such as fitted statistics, and a Spark DDL schema.

    ``createDataFrame`` turns it into a relation of known size without starting Python workers,
    and it can be published without running a Spark job.
    """
    return pa.Table.from_pylist(list(rows), _arrow_schema(schema))
