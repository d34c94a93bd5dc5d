"""Parse raw CSV exports (one whole file per row) into typed records with a validation status.

Parsing uses only JVM expressions and runs in the task that reads the file. Only records from
unusually large files are repartitioned, to avoid straggler tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from parcelwise.functions.csv_text import (
    null_if_missing,
    split_fields,
    split_records,
    strict_cast,
    unquote,
)
from parcelwise.functions.sql import array_of, aliased_columns
from parcelwise.sources.schemas import SCHEMAS

# Expected schema for each file kind.
EXPORT_SCHEMAS = {
    "orders": SCHEMAS["market_orders"],
    "reviews": SCHEMAS["order_reviews"],
}
# Listed in order of precedence: a record gets the first status that applies.
VALIDATION_STATUSES = ("refused", "bad_width", "no_key", "bad_value", "accepted")
LARGE_FILE_BYTES = 8 * 2**20

_PROVENANCE_COLUMNS = (
    "file_id",
    "file_kind",
    "exported_at",
    "header_ok",
    "record_number",
    "record",
)


def _records_with_layout(exports: DataFrame, file_kind: str) -> DataFrame:
    """Explode files into records, with the header's field count (``width``) and 1-based positions (``places``)."""
    header_expr = (
        f"transform({split_fields('get(records, 0)')}, name -> {unquote('name')})"
    )
    positions_expr = array_of(
        f"int(array_position(header, '{column}'))"
        for column in EXPORT_SCHEMAS[file_kind]
    )
    return (
        exports.select("*", *aliased_columns(records=split_records("csv_text")))
        .select("*", *aliased_columns(header=header_expr))
        .select("*", *aliased_columns(width="size(header)", places=positions_expr))
        .select(
            "*", *aliased_columns(header_ok="coalesce(array_min(places) > 0, false)")
        )
        .selectExpr(
            "*", "posexplode_outer(slice(records, 2, size(records))) AS (place, record)"
        )
        .select("*", *aliased_columns(record_number="place + 1"))
    )


def _rebalance_records(exports: DataFrame, file_kind: str) -> DataFrame:
    files = exports.filter(f"file_kind = '{file_kind}'")
    is_large = f"octet_length(csv_text) > {LARGE_FILE_BYTES}"
    repartitioned = _records_with_layout(files.filter(is_large), file_kind).repartition(
        "file_id", "record_number"
    )
    return _records_with_layout(files.filter(f"NOT {is_large}"), file_kind).union(
        repartitioned
    )


def classify_records(exports: DataFrame, file_kind: str) -> DataFrame:
    """Return every ``file_kind`` record with its provenance, typed columns and validation status (``verdict``).

    Columns are matched by exact header name. Invalid records get one of these statuses:

    - ``refused``: the header is missing an expected column.
    - ``bad_width``: the record's field count differs from the header's.
    - ``no_key``: the order id is missing.
    - ``bad_value``: a timestamp or score cannot be parsed.

    A file with no records produces one row with null ``record`` and ``verdict``, so it can still be audited.
    """
    schema = EXPORT_SCHEMAS[file_kind]
    field_exprs = (
        f"get(fields, places[{index}] - 1) AS {column}"
        for index, column in enumerate(schema)
    )
    records = (
        _rebalance_records(exports, file_kind)
        .select("*", *aliased_columns(fields=split_fields("record")))
        .selectExpr(
            *_PROVENANCE_COLUMNS, "size(fields) = width AS width_ok", *field_exprs
        )
    )
    for clean in (unquote, null_if_missing):
        cleaned_exprs = (f"{clean(column)} AS {column}" for column in schema)
        records = records.selectExpr(*_PROVENANCE_COLUMNS, "width_ok", *cleaned_exprs)

    cast_exprs = ", ".join(
        f"{strict_cast(column, dtype)} AS {column}" for column, dtype in schema.items()
    )
    has_cast_error = " OR ".join(
        f"({column} IS NOT NULL AND typed.{column} IS NULL)" for column in schema
    )
    status_expr = f"""CASE WHEN record IS NULL THEN NULL
                       WHEN NOT header_ok THEN 'refused'
                       WHEN NOT width_ok THEN 'bad_width'
                       WHEN order_id IS NULL THEN 'no_key'
                       WHEN {has_cast_error} THEN 'bad_value'
                       ELSE 'accepted' END"""
    # The generator blocks predicate pushdown, so filtering on status does not repeat the parsing.
    return records.select(
        "*", *aliased_columns(typed=f"struct({cast_exprs})")
    ).selectExpr(
        *_PROVENANCE_COLUMNS,
        f"inline(array(struct(typed.*, {status_expr} AS verdict)))",
    )


def accepted_records(classified: DataFrame) -> DataFrame:
    """Return the accepted records with their source file, export time and record number."""
    return classified.filter("verdict = 'accepted'").drop(
        "file_kind", "header_ok", "record", "verdict"
    )


def quarantined_records(classified: DataFrame) -> DataFrame:
    """Return rejected records as raw text with a ``reason``. An empty file with a bad header also gets a row."""
    return classified.filter("verdict != 'accepted' OR NOT header_ok").selectExpr(
        "file_id",
        "file_kind",
        "record_number",
        "coalesce(verdict, 'refused') AS reason",
        "record",
    )


def audit_files(exports: DataFrame) -> DataFrame:
    """Return each file's header validity and record counts by validation status."""
    statuses = reduce(
        DataFrame.union,
        (
            classify_records(exports, file_kind).select(
                "file_id", "file_kind", "header_ok", "verdict"
            )
            for file_kind in EXPORT_SCHEMAS
        ),
    )
    count_exprs = {
        f"n_{status}": f"count_if(verdict = '{status}')"
        for status in VALIDATION_STATUSES
    }
    return statuses.groupBy("file_id", "file_kind", "header_ok").agg(
        *aliased_columns(n_records="count(verdict)", **count_exprs)
    )
