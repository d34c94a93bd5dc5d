"""Write pages to WARC archives as HTTP transactions, and reassemble transactions from WARC records.

A capture consists of a response or revisit record, a request record and metadata records. These may be in
different files and in any order; they are linked only by their ``WARC-Concurrent-To`` identifiers.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelwise.llm.frames import (
    broadcast_if_small,
    column,
    rekey_for_skew_join,
    text_or_empty,
)
from parcelwise.llm.texts import bounded_batches
from parcelwise.llm.warc_format import (
    format_fields,
    format_record,
    parse_fields,
    parse_records,
    sha1_base32,
    split_http,
)
from parcelwise.sources.files import FileSystem
from parcelwise.sources.scratch import materialize

PAGE_ID_FIELD = "page-id"
RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, start_line string, fields map<string, string>, "
    "payload_bytes long, payload_digest string, payload binary"
)

_BATCH_BYTES = 4 << 20
# Spark caps output files by row count, so records are bundled into rows of similar size to bound the file size.
_BUNDLES_PER_ARCHIVE = 32
_URI_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_HOST_AND_PATH_PATTERN = re.compile(
    r"(?:[^:/?#]+:)?(?://(?:[^/?#]*@)?([^/?#]*))?/?([^#]*)"
)
_RECORD_ID_PATTERN = re.compile(r"<[^>]*>|[^\s,]+")
_GZIP_WBITS = 31


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    archive_bytes: int = 32 << 20,
) -> None:
    """Write a request, a response and a metadata record per page to a new ``folder``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id keeps
    its response and the others get a revisit record referring to it. The metadata holds the page id unless it
    is null. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and duplicate rows are
    written again with the same record ids.

    The ``.warc.gz`` files are compressed per record. Regardless of partition size, no file exceeds
    ``archive_bytes`` unless it contains a single page that takes more than 1/32 of that limit.
    """
    captures = pages.select(
        column(id_col).alias("id"),
        column(url_col).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    captures = captures.withColumn(
        "capture", F.unhex(F.md5(F.to_json(F.struct("id", "url", "content"))))
    )
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.max(F.struct("id", "capture"))["capture"].alias("original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
        .drop("n")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    bundles = (
        captures.join(
            broadcast_if_small(materialize(originals, "originals")), "content", "left"
        )
        .selectExpr(
            "id",
            "binary(url) AS url",
            "payload",
            "capture",
            "nullif(original, capture) AS original",
        )
        .mapInArrow(
            partial(_bundle_transactions, date, archive_bytes // _BUNDLES_PER_ARCHIVE),
            "members binary",
        )
    )

    # Use Spark's text writer for its commit protocol, so task retries leave no duplicate files.
    # The line separator restores the trailing zero byte stripped from each row's last gzip member.
    file_system = FileSystem(pages.sparkSession, folder)
    file_system.create_folder(folder)
    writer = bundles.select(F.col("members").cast("string")).write.option(
        "maxRecordsPerFile", _BUNDLES_PER_ARCHIVE
    )
    writer.mode("append").text(folder, "none", lineSep="\0")
    for name in file_system.names_in(folder):
        if name.endswith(".txt"):
            file_system.rename_own_file(
                folder, name, name.removesuffix(".txt") + ".warc.gz"
            )


def read_records(
    spark: SparkSession,
    folder: str,
    with_payloads: bool = True,
    max_loaded_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder`` into one row per record.

    For HTTP messages, ``start_line`` and ``fields`` hold the start line and headers, and the payload is the
    body. For other records the payload is the whole block, which is also parsed into ``fields`` if it is
    ``application/warc-fields``. ``payload_digest`` is the base32 SHA-1 of the bytes read. Spark loads files of
    up to ``max_loaded_bytes``; larger ones are streamed through Arrow's file systems.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files = reader.load(folder).withColumn("path", F.col("_metadata.file_path"))
    small_files = files.where(F.col("length") <= max_loaded_bytes).select(
        "path", "content"
    )
    large_files = files.where(F.col("length") > max_loaded_bytes).select(
        "path", F.lit(None).cast("binary")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    return small_files.union(large_files).mapInArrow(
        partial(_parse_archives, schema, with_payloads), RECORD_SCHEMA
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Build one nested row per response, revisit or resource record in the output of :func:`read_records`.

    ``response`` holds that record. ``request`` and the ``metadata`` list hold the records linked to it in
    either direction; metadata may also be linked through the request. For a revisit, ``original`` describes the
    referenced capture. Missing parts are null or an empty list. If several requests match, the one with the
    smallest record id is used. Linked records are deduplicated, and records that are not linked to any
    capture are dropped.
    """
    records = materialize(records, "warc-records")
    captures = records.where(
        F.col("record_type").isin("response", "revisit", "resource")
    )
    concurrent_records = materialize(
        _join_concurrent_records(records, captures), "warc-companions"
    )
    enriched_captures = captures.join(
        concurrent_records, "record_id", "left"
    ).withColumn("metadata", F.coalesce("metadata", F.array()))
    summary = F.struct(
        "record_id", "target_uri", "date", "payload_bytes", "payload_digest", "metadata"
    )
    originals = (
        enriched_captures.where("record_type != 'revisit'")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.first(summary).alias("original"))
    )
    response_cols = [
        name
        for name in records.columns
        if name not in ("target_uri", "date", "concurrent_to")
    ]
    # Give records with a null refers_to distinct join keys so they are not all shuffled to one partition.
    join_key = F.coalesce(
        F.col("response.refers_to"), F.concat_ws(" ", F.lit(""), "response.record_id")
    )
    return (
        enriched_captures.select(
            "target_uri",
            "date",
            "request",
            F.struct(*response_cols).alias("response"),
            "metadata",
        )
        .join(
            rekey_for_skew_join(originals, "refers_to"),
            join_key == F.col("refers_to"),
            "left",
        )
        .drop("refers_to")
    )


def _join_concurrent_records(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the ``request`` and ``metadata`` linked to each capture's ``record_id``."""
    record_cols = ("record_id", "record_type", "start_line", "fields")
    # Deduplicate first so duplicate records do not fan out in every join.
    candidates = (
        records.where(F.col("record_type").isin("request", "metadata"))
        .withColumn("fields", F.map_entries("fields"))
        .select(*record_cols, F.explode_outer("concurrent_to").alias("owner"))
        .distinct()
    )
    capture_refs = captures.selectExpr(
        "record_id AS owner", "explode(concurrent_to) AS record_id"
    ).distinct()
    direct_links = candidates.where("owner IS NOT NULL").unionByName(
        candidates.drop("owner").join(capture_refs, "record_id")
    )
    direct_links = materialize(direct_links, "warc-ties")
    requests = direct_links.where("record_type = 'request'").selectExpr(
        "record_id AS request_id", "owner"
    )
    request_metadata = direct_links.where("record_type = 'metadata'").withColumnRenamed(
        "owner", "request_id"
    )
    links = direct_links.unionByName(
        request_metadata.join(requests, "request_id").drop("request_id")
    )
    # Many records may reference the same non-capture record, such as the archive's warcinfo, which causes skew.
    links = links.join(
        rekey_for_skew_join(
            captures.selectExpr("record_id AS owner").distinct(), "owner"
        ),
        "owner",
        "left_semi",
    )

    def filter_by_type(record_type: str) -> Column:
        matching_parts = F.filter(
            "parts", lambda part: part["record_type"] == record_type
        )
        return F.transform(
            matching_parts,
            lambda part: part.dropFields("record_type").withField(
                "fields", F.map_from_entries(part["fields"])
            ),
        )

    parts_by_capture = links.groupBy("owner").agg(
        F.array_sort(F.collect_set(F.struct(*record_cols))).alias("parts")
    )
    return parts_by_capture.select(
        F.col("owner").alias("record_id"),
        F.get(filter_by_type("request"), 0).alias("request"),
        F.transform(
            filter_by_type("metadata"), lambda part: part.dropFields("start_line")
        ).alias("metadata"),
    )


def _record_id(capture_id: bytes, record_type: str) -> str:
    return f"<{uuid.uuid5(uuid.UUID(bytes=capture_id), record_type).urn}>"


def _format_transaction(date: str, page: dict) -> list[bytes]:
    uri = quote(page["url"] or b"about:blank", safe=_URI_PUNCTUATION)
    host, path = _HOST_AND_PATH_PATTERN.match(uri).groups("")
    response_id = _record_id(page["capture"], "response")
    payload = page["payload"]
    original = page["original"]

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_headers: dict,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": uri,
        }
        return format_record(
            {**headers, **extra_headers, "Content-Type": content_type}, block
        )

    def build_concurrent_record(
        record_type: str, content_type: str, block: str
    ) -> bytes:
        link_header = {"WARC-Concurrent-To": response_id}
        return build_record(
            record_type,
            _record_id(page["capture"], record_type),
            content_type,
            block.encode(),
            link_header,
        )

    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    payload_headers = {"WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    if original:
        payload_headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        payload_headers["WARC-Refers-To"] = _record_id(original, "response")
    record_type, block = (
        ("revisit", http_head.encode())
        if original
        else ("response", http_head.encode() + payload)
    )
    page_id = None if page["id"] is None else quote(str(page["id"]))
    return [
        build_concurrent_record(
            "request",
            "application/http; msgtype=request",
            f"GET /{path} HTTP/1.1\r\nHost: {host}\r\n\r\n",
        ),
        build_record(
            record_type,
            response_id,
            "application/http; msgtype=response",
            block,
            payload_headers,
        ),
        build_concurrent_record(
            "metadata",
            "application/warc-fields",
            format_fields({PAGE_ID_FIELD: page_id}),
        ),
    ]


def _compress_transactions(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[bytes]:
    for batch in batches:
        for row_slice in bounded_batches(batch["payload"], _BATCH_BYTES):
            for page in batch[row_slice].to_pylist():
                yield b"".join(
                    zlib.compress(record, 1, _GZIP_WBITS)
                    for record in _format_transaction(date, page)
                )


def _bundle_transactions(
    date: str, bundle_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bundle the gzip members of whole pages into rows, dropping each row's last byte.

    That byte is the high byte of the last metadata record's size, which is zero because the record is small.
    """

    def to_record_batch(members: bytearray) -> pa.RecordBatch:
        return pa.record_batch({"members": pa.array([members[:-1]], pa.binary())})

    bundle = bytearray()
    for members in _compress_transactions(date, batches):
        if bundle and len(bundle) + len(members) > bundle_bytes:
            yield to_record_batch(bundle)
            bundle = bytearray()
        bundle += members
    if bundle:
        yield to_record_batch(bundle)


def _open_archive(path: str, content: pa.BinaryScalar) -> io.BufferedReader:
    compression = "gzip" if path.endswith(".gz") else None
    if content.is_valid:
        return io.BufferedReader(pa.input_stream(content.as_buffer(), compression))
    file_system, fs_path = pyarrow.fs.FileSystem.from_uri(
        re.sub(r"^s3[an]:", "s3:", path)
    )
    return io.BufferedReader(file_system.open_input_stream(fs_path, compression))


def _parse_archives(
    schema: pa.Schema, with_payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_archive(path, content) as stream:
                for headers, block in parse_records(stream, path):
                    rows.append(_record_to_row(path, headers, block, with_payloads))
                    buffered_bytes += len(block) + sum(map(len, headers.values()))
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(
    archive_path: str, headers: dict[str, str], block: bytes, with_payloads: bool
) -> dict:
    start_line, fields, payload = None, None, block
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        start_line, fields, payload = split_http(block)
    elif content_type.startswith("application/warc-fields"):
        fields = parse_fields(block.decode(errors="replace"))
    return {
        "archive": archive_path,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri", "").strip("<>") or None,
        "date": headers.get("warc-date"),
        "concurrent_to": _RECORD_ID_PATTERN.findall(
            headers.get("warc-concurrent-to", "")
        ),
        "refers_to": headers.get("warc-refers-to"),
        "start_line": start_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": sha1_base32(payload),
        "payload": payload if with_payloads else None,
    }
