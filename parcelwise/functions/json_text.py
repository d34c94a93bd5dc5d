"""Strict parsing of numeric JSON fields, built on Spark's more lenient parser."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.oversized_json import NUMBER_PATTERN, parse_json_numbers
from parcelwise.functions.sql import array_of

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'broken')"""
_JSON_NUMBER_PATTERN = rf"\A{NUMBER_PATTERN}\z"
# Spark's parser limit on nesting depth and digits per number. The limit on field name length is higher.
_PARSER_LIMIT = 1_000


def with_json_numbers(
    df: DataFrame, json_col: str, field_names: Sequence[str], output_col: str
) -> DataFrame:
    """Parse ``json_col`` into ``output_col`` with :func:`json_numbers`, including JSON that exceeds Spark's limits.

    Only values that Spark rejects and that are long enough to have hit a parser limit fall back to a Python UDF.
    """

    @F.arrow_udf("array<double>")
    def parse_oversized(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and parse_json_numbers(text, field_names)
                for text in texts.to_pylist()
            ],
            pa.list_(pa.float64()),
        )

    # explode() stops the optimizer from re-parsing the JSON for each reference to the output column.
    parsed_df = df.selectExpr(
        "*", f"explode(array({json_numbers(json_col, field_names)})) AS {output_col}"
    )
    fallback_input = f"if({output_col} IS NULL AND octet_length({json_col}) > {_PARSER_LIMIT}, make_valid_utf8({json_col}), NULL)"
    return parsed_df.withColumn(
        output_col, F.coalesce(output_col, parse_oversized(F.expr(fallback_input)))
    )


def json_numbers(text: str, field_names: Sequence[str]) -> str:
    """Extract top-level fields as an array of doubles, or null if ``text`` is not a single strict JSON object.

    Accepts JSON numbers, strings containing exactly one JSON number, and booleans (as 1 and 0). Other
    values become NaN, and missing or null fields become null. For duplicate keys, the last value is used.
    """
    number_expr = f"""CASE WHEN field RLIKE r'{_JSON_NUMBER_PATTERN}' THEN double(field)
                      WHEN field IS NOT NULL THEN double('nan') END"""
    from_strings = f"transform({_fields(_booleans_as_digits(text), field_names, 'string')}, field -> {number_expr})"
    # Fast path: nearly all objects contain plain numbers, which are several times cheaper to parse as doubles.
    return f"coalesce({_fields(text, field_names, 'double')}, {from_strings})"


def _fields(text: str, field_names: Sequence[str], data_type: str) -> str:
    """Extract fields as a ``data_type`` array; null if ``text`` is not a single object or any field fails to parse.

    ``from_json`` recovers from some syntax errors, so the corrupt-record field is checked. It also ignores
    content after the first value, so the text is parsed inside an array, between two sentinels derived
    from its hash. The sentinels end up first and third only if the text is exactly one complete value.
    """
    text_hash = f"string(xxhash64({text}))"
    sentinel = f"""concat('{{"_seal":"', {text_hash}, '"}}')"""
    wrapped = (
        f"""concat('{{"parts":[', {sentinel}, ',', {text}, ',', {sentinel}, ']}}')"""
    )
    fields_ddl = ", ".join(f"{name}: {data_type}" for name in field_names)
    parsed = f"from_json({wrapped}, 'parts array<struct<{fields_ddl}, _seal: string>>, broken string', {_STRICT_JSON_OPTIONS})"
    is_valid = f"""it.broken IS NULL AND get(it.parts, 1) IS NOT NULL
                 AND get(it.parts, 0)._seal = get(it.parts, 2)._seal AND get(it.parts, 0)._seal = {text_hash}"""
    values = array_of(f"it.parts[1].{name}" for name in field_names)
    # The single-element transform binds the parsed value to a variable so it is evaluated only once.
    return f"transform(array({parsed}), it -> if({is_valid}, {values}, NULL))[0]"


def _booleans_as_digits(text: str) -> str:
    """Replace unquoted ``true`` and ``false`` with digits, since they look like quoted values once read as strings.

    The regex also matches those words inside longer strings. This is harmless: the trailing space it
    inserts prevents such a string from parsing as a number, and keeps malformed JSON malformed.
    """
    for literal, digit in (("true", 1), ("false", 0)):
        text = rf"regexp_replace({text}, r'{literal}(?<=[:\s]{literal})', '{digit} ')"
    return text
