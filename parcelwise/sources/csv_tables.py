"""Marketplace tables as RFC 4180 CSV with a header row: ``<csv_dir>/<name>.csv``, a file or a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.functions.csv_text import null_if_missing, split_fields, unquote
from parcelwise.functions.sql import aliased_columns
from parcelwise.sources.schemas import SCHEMAS, require_columns
from parcelwise.sources.scratch import materialize
from parcelwise.sources.tables import conform_to_schema

# By default Spark escapes with a backslash and trims whitespace on write; both would alter free text.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_path(csv_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``csv_dir``."""
    return f"{str(csv_dir).rstrip('/')}/{name}.csv"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files, with nulls as empty fields."""
    df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def _quote_count_expr(column: str) -> str:
    return f"""(octet_length({column}) - octet_length(replace({column}, '"')))"""


def _materialize_lines(spark: SparkSession, path: str) -> DataFrame:
    """Materialize the lines of multiline CSV files, flagging single-line records as ``whole``.

    Spark's multiline reader uses one task per file, so the files are read as splittable text instead. Lines
    with an odd quote count alternately open and close a multiline record. A running count of those lines
    within each split, offset by the totals of earlier splits, gives each multiline record its ``number``.
    """
    # The path is often longer than the line, so keep it only on odd-quote lines, for unclosed-quote errors.
    position_cols = aliased_columns(
        file="unhex(md5(_metadata.file_path))",
        split="_metadata.file_block_start",
        line="monotonically_increasing_id()",
        path=f"if({_quote_count_expr('value')} % 2 = 1, _metadata.file_path, NULL)",
    )
    # The per-split totals and the running counts both reuse this shuffle, so the text is scanned once.
    lines = (
        spark.read.text(path, lineSep="\n")
        .select("value", *position_cols)
        .repartition("file", "split")
    )
    counted_lines = _with_prefix_sums(
        lines.select("*", *aliased_columns(odd="int(path IS NOT NULL)"))
    )
    record_cols = aliased_columns(
        number="odd_before DIV 2", closes="(odd_before + odd) % 2 = 0"
    )
    flagged_lines = counted_lines.select(
        *lines.columns,
        *record_cols,
        "is_header",
        *aliased_columns(whole="odd = 0 AND closes"),
    )
    # Partition into headers, single-line records and multiline fragments so later steps can prune partitions.
    return materialize(flagged_lines, "csv-lines", partition_by=["is_header", "whole"])


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble ``lines`` into ``is_header`` and ``record`` columns. Only multiline records are shuffled."""
    concat_expr = (
        r"array_join(sort_array(collect_list(struct(split, line, value))).value, '\n')"
    )
    validated_expr = f"if(any(closes), {concat_expr}, raise_error('Unclosed quote in ' || max(path)))"
    grouped_fragments = lines.filter("NOT whole").groupBy("file", "number")
    multiline_records = grouped_fragments.agg(
        *aliased_columns(value=validated_expr, is_header="any(is_header)")
    )
    records = (
        lines.filter("whole")
        .select("value", "is_header")
        .union(multiline_records.select("value", "is_header"))
    )
    strip_cr_expr = r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    return records.select("is_header", *aliased_columns(record=strip_cr_expr)).filter(
        "record != ''"
    )


def _with_prefix_sums(lines: DataFrame) -> DataFrame:
    """Add ``odd_before`` (sum of ``odd`` over a file's earlier lines) and ``is_header`` (first non-empty line)."""

    def running_agg_expr(aggregate: str, partition_by: str, order_by: str) -> str:
        return f"{aggregate} OVER (PARTITION BY {partition_by} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"

    split_aggs = aliased_columns(
        odd="sum(odd)", first_filled=r"min(line) FILTER (WHERE value NOT IN ('', '\r'))"
    )
    offset_cols = aliased_columns(
        carried_odd=f"{running_agg_expr('sum(odd)', 'file', 'split')} - odd",
        header_line=running_agg_expr(
            "first(first_filled) IGNORE NULLS", "file", "split"
        ),
    )
    split_offsets = (
        lines.groupBy("file", "split")
        .agg(*split_aggs)
        .select("file", "split", *offset_cols)
    )
    prefix_sum_expr = (
        f"carried_odd + {running_agg_expr('sum(odd)', 'file, split', 'line')} - odd"
    )
    new_cols = aliased_columns(
        odd_before=prefix_sum_expr, is_header="line <=> header_line"
    )
    return lines.join(split_offsets, ["file", "split"]).select(
        *lines.columns, *new_cols
    )


def _read_multiline_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    lines = _materialize_lines(spark, path)
    # Of a file's multiline records, only the first can be its header.
    headers = _assemble_records(
        lines.filter("is_header OR NOT whole").filter("number = 0")
    ).filter("is_header")
    header_cols = aliased_columns(
        names=f"transform({split_fields('record')}, field -> {unquote('field')})"
    )
    header, *other_headers = (
        row.names for row in headers.select(*header_cols).distinct().take(2)
    )
    if other_headers:
        raise ValueError(
            f"In {path}, a header does not conform to the others: {other_headers[0]} and {header}"
        )
    require_columns(name, header, path)
    error_expr = f"raise_error('A record of {name} has ' || size(fields) || ' fields instead of {len(header)}')"
    validated_cols = aliased_columns(
        fields=f"if(size(fields) = {len(header)}, fields, {error_expr})"
    )
    validated_df = (
        _assemble_records(lines)
        .filter("NOT is_header")
        .select(*aliased_columns(fields=split_fields("record")))
        .select(*validated_cols)
    )
    return validated_df.select(
        *aliased_columns(
            **{
                column: unquote(f"fields[{header.index(column)}]")
                for column in SCHEMAS[name]
            }
        )
    )


def _read_single_line_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    # charToEscapeQuoteEscaping would default to NUL, which drops NUL characters from quoted fields.
    options = {
        **_CSV_OPTIONS,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "charToEscapeQuoteEscaping": '"',
    }
    raw_df = spark.read.options(**options).csv(path)
    require_columns(name, raw_df.columns, path)
    return raw_df


def _clean_field_expr(column: str, data_type: str) -> str:
    value_expr = null_if_missing(column)
    # DataFrame libraries write integer columns that contain nulls as floats (1.0, 2.0, ...).
    return (
        rf"regexp_replace({value_expr}, r'\.0+$', '')"
        if data_type == "int"
        else value_expr
    )


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared types, matching columns by header name.

    Fields are read as strings first, because a schema passed to the reader matches by position and supports
    only one null marker. A missing file or column, mismatched headers and a value that cannot be cast
    to its type all raise errors. Each record may end in LF or CRLF, and large files are split across tasks.
    """
    is_multiline = (
        not spark.read.text(path)
        .filter(f"{_quote_count_expr('value')} % 2 = 1")
        .isEmpty()
    )
    raw_df = (_read_multiline_csv if is_multiline else _read_single_line_csv)(
        spark, path, name
    )
    field_exprs = (
        f"{_clean_field_expr(column, data_type)} AS {column}"
        for column, data_type in SCHEMAS[name].items()
    )
    return conform_to_schema(raw_df.selectExpr(*field_exprs), name)
