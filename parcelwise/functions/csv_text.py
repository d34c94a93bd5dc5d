"""SQL expressions that parse RFC 4180 CSV text stored in a column and cast its fields.

Spark's CSV reader assumes one header for all input, and ``from_csv`` parses a single record. Neither
handles a table of whole files that each have their own schema. These regexes use possessive
quantifiers, so they run in linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

# Field values treated as null, whether or not they are quoted.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

_BYTE_ORDER_MARK = "\ufeff"
_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++|\r(?!\n)|")++'
_FIELD_PATTERN = r'((?:"[^"]*+")*+[^,]*+),'
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_UNSIGNED_INT_PATTERN = r"\A[0-9]{1,9}\z"
_STRICT_FORMATS = {"timestamp_ntz": _TIMESTAMP_PATTERN, "int": _UNSIGNED_INT_PATTERN}


def split_records(text: str) -> str:
    """Split a file into an array of records, header first, dropping the byte-order mark and empty lines."""
    without_bom = (
        f"if(startswith({text}, '{_BYTE_ORDER_MARK}'), substr({text}, 2), {text})"
    )
    return f"regexp_extract_all({without_bom}, r'{_RECORD_PATTERN}', 0)"


def split_fields(record: str) -> str:
    """Split a record into an array of fields, preserving their original quoting."""
    return f"regexp_extract_all(concat({record}, ','), r'{_FIELD_PATTERN}', 1)"


def unquote(field: str) -> str:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""


def null_if_missing(text: str) -> str:
    """Replace ``text`` with null if it is one of the :data:`NULL_TOKENS`."""
    return f"if({text} IN {NULL_TOKENS}, NULL, {text})"


def strict_cast(text: str, data_type: str) -> str:
    """Cast ``text`` to ``data_type``, returning null if it does not match the required format.

    Timestamps must be valid calendar times formatted as ``YYYY-MM-DD HH:MM:SS``; a date alone is read
    as midnight. Integers must consist of one to nine digits.
    """
    if data_type == "string":
        return text
    return f"if({text} RLIKE r'{_STRICT_FORMATS[data_type]}', try_cast({text} AS {data_type}), NULL)"
