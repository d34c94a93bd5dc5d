"""Fallback parser for top-level numbers in JSON objects that exceed standard depth or length limits.

Python's built-in parser is recursive, so it also has a depth limit. This module is pickled by value, so
executors do not need the package installed.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections.abc import Sequence

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_STRING_PATTERN = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_VALUE_START_PATTERN = rf"{_STRING_PATTERN}|{NUMBER_PATTERN}|true|false|null|[\[{{]"
# Matches a closing bracket, or the first token of a value along with any preceding comma and key.
_NEXT_TOKEN_PATTERN = re.compile(
    rf"{_WHITESPACE_PATTERN}(?:([\]}}])|(,)?{_WHITESPACE_PATTERN}(?:({_STRING_PATTERN}){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN})?({_VALUE_START_PATTERN})){_WHITESPACE_PATTERN}"
)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}
_LITERAL_VALUES = {"true": 1.0, "false": 0.0, "null": None}


def parse_json_numbers(
    text: str, field_names: Sequence[str]
) -> list[float | None] | None:
    """Parse numeric fields with the same semantics as ``json_numbers``, but without depth or length limits."""
    fields = _top_level_tokens(text)
    return (
        None
        if fields is None
        else [_parse_number(fields.get(name, "null")) for name in field_names]
    )


def _top_level_tokens(text: str) -> dict[str, str] | None:
    """Map each top-level key to its value's first token; None if ``text`` is not a single strict JSON object."""
    fields = {}
    bracket_stack = []
    expects_comma = False
    pos = 0
    while match := _NEXT_TOKEN_PATTERN.match(text, pos):
        (closing_bracket, comma, key, token), pos = match.groups(), match.end()
        if closing_bracket:
            if not bracket_stack or bracket_stack.pop() != closing_bracket:
                return None
            if not bracket_stack:
                return fields if closing_bracket == "}" and pos == len(text) else None
        elif (
            bool(comma) != expects_comma
            or bool(key) != (bracket_stack[-1:] == ["}"])
            or not (bracket_stack or token == "{")
        ):
            return None
        elif len(bracket_stack) == 1:
            fields[json.loads(key)] = token
        if token in _CLOSING_BRACKETS:
            bracket_stack.append(_CLOSING_BRACKETS[token])
        expects_comma = token not in _CLOSING_BRACKETS
    return None


def _parse_number(token: str) -> float | None:
    if token in _LITERAL_VALUES:
        return _LITERAL_VALUES[token]
    unquoted = json.loads(token) if token.startswith('"') else token
    return float(unquoted) if re.fullmatch(NUMBER_PATTERN, unquoted) else math.nan
