"""Test helpers for building small input datasets and comparing results."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelwise.plans.sql import expected_sql
from parcelwise.sources.schemas import SCHEMAS, to_ddl
from parcelwise.sources.tables import build_arrow_table, table_path


def create_arrow_table(rows: Iterable[Sequence | Mapping], schema: str) -> pa.Table:
    """Create an Arrow table from ``rows`` and a Spark DDL schema.

    Each row is either a tuple in column order or a mapping, which may omit columns.
    """
    names = StructType.fromDDL(schema).names
    records = (
        row if isinstance(row, Mapping) else dict(zip(names, row, strict=True))
        for row in rows
    )
    return build_arrow_table(records, schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a DDL string or the name of an input table."""
    ddl = to_ddl(SCHEMAS[schema]) if schema in SCHEMAS else schema
    return spark.createDataFrame(create_arrow_table(rows, ddl), ddl)


def write_tables(
    data_dir: Path, n_files: int = 1, **tables: Iterable[Sequence | Mapping]
) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        rows = list(tables.get(name, ()))
        path = Path(table_path(data_dir, name))
        path.mkdir(parents=True)
        for part in range(n_files):
            pq.write_table(
                create_arrow_table(rows[part::n_files], to_ddl(columns)),
                path / f"{part}.parquet",
            )
    return str(data_dir)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    """Read the rows of an input table without using Spark."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with the input tables in ``data_dir`` as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL query ``name`` against the tables in ``data_dir``."""
    return run_sql(expected_sql(name), data_dir)


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by non-float columns first so rounding error cannot reorder them."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table[index].type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [_sort_key(row[index]) for index in sort_indices]
    )


def _sort_key(value: object) -> tuple:
    if value is None:
        return (2,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (0, round(value, 6))
    return 0, value


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | pa.Table, expected: Sequence[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``actual``, sorted by :func:`to_sorted_tuples`, equals ``expected``.

    Floats are compared within ``tolerance``.
    """
    rows = to_sorted_tuples(actual)
    assert len(rows) == len(
        expected
    ), f"{len(rows)} rows instead of {len(expected)}: {rows[:10]}"
    for row, expected_row in zip(rows, expected):
        matches = all(
            _values_match(*pair, tolerance)
            for pair in zip(row, expected_row, strict=True)
        )
        assert matches, f"{row} instead of {expected_row}"


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} {expected.schema.names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} {expected.schema.types}"
    assert_rows(actual, to_sorted_tuples(expected), tolerance)


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return Spark's metrics for each of its stages, such as ``inputRecords()``."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        jvm_sc.statusStore().lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows it reads from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))
