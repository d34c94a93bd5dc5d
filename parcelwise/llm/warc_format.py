"""Serialize and parse individual WARC records (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

_MAX_LINE_BYTES = 1 << 20
_BLANK_LINE_PATTERN = re.compile(rb"\r?\n\r?\n")


def sha1_base32(payload: bytes | memoryview) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def format_fields(fields: Mapping[str, object]) -> str:
    """Format fields as ``name: value`` lines, skipping ``None`` values."""
    return "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    head = f"WARC/1.1\r\n{format_fields(headers)}Content-Length: {len(block)}\r\n\r\n"
    return b"".join([head.encode(), block, b"\r\n\r\n"])


def parse_fields(text: str) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name.

    Folded lines are joined with a space, and the values of repeated fields with a comma.
    """
    fields, name = {}, None
    for line in text.split("\n"):
        if name and line.startswith((" ", "\t")):
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def parse_records(
    stream: BinaryIO, archive_path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and content block. Raise on a corrupt archive instead of silently stopping."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(
                f"{archive_path}: expected a WARC record but found {line[:40]!r}"
            )
        header_lines = []
        while (line := stream.readline(_MAX_LINE_BYTES)).strip():
            header_lines.append(line)
        headers = parse_fields(b"".join(header_lines).decode(errors="replace"))
        length = headers.get("content-length", "")
        if not length.isdigit() or len(block := stream.read(int(length))) < int(length):
            raise ValueError(
                f"{archive_path}: record {headers.get('warc-record-id')} is cut off"
            )
        yield headers, block


def split_http(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split an HTTP message into its start line, headers and body. The body is not decoded."""
    separator = _BLANK_LINE_PATTERN.search(message)
    head, body = (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, b"")
    )
    start_line, _, header_text = head.decode("latin-1").partition("\n")
    return start_line.strip(), parse_fields(header_text), body
