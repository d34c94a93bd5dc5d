"""Queries that run each operator on its full input table in ``data_dir`` with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.llm.decontamination import contamination_report
from parcelwise.llm.language_id import identify_language, fit_language_profiles
from parcelwise.llm.license_scan import scan_licenses
from parcelwise.llm.lm_scoring import score_by_entropy_difference
from parcelwise.llm.near_dedup import near_duplicate_classes
from parcelwise.llm.nearest_neighbours import build_index, search, select_valid_vectors
from parcelwise.llm.piece_model import PieceModel
from parcelwise.llm.substring_dedup import remove_repeated_windows
from parcelwise.llm.suffix_dedup import remove_repeated_bytes
from parcelwise.llm.tokenization import encode_pieces
from parcelwise.llm.warc import (
    PAGE_ID_FIELD,
    assemble_captures,
    read_records,
    write_archives,
)
from parcelwise.sources.scratch import create_scratch_folder
from parcelwise.sources.tables import table_path

# DuckDB reference query for the expected output of :func:`repeated_word_windows`.
REPEATED_WORD_WINDOWS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER twenty AS phrase FROM words
    WINDOW twenty AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER twenty = 20
), removed AS (
    SELECT doc_id, unnest(range(place, place + 20)) AS place
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1)
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def _read(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name)).select(*columns)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "documents", "doc_id", "text")


def tokenized_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to the original text."""
    encoded = encode_pieces(
        _read_documents(spark, data_dir), PieceModel.load(model_path), verify=True
    )
    return encoded.selectExpr(
        "doc_id",
        "coalesce(array_size(token_ids), 0L) AS n_tokens",
        "token_ids",
        "round_trip",
    )


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows, and hash the remaining words."""
    normalized_text = F.concat_ws(
        " ", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    deduplicated = remove_repeated_windows(_read_documents(spark, data_dir), width=20)
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = near_duplicate_classes(_read_documents(spark, data_dir))
    return clusters.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    index = build_index(
        select_valid_vectors(
            _read(spark, data_dir, "embeddings", "vec_id", "embedding")
        )
    )
    return search(index, index.vectors.filter(F.col("id") % 20 == 0), k=20)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license phrases and notices found in each document."""
    return scan_licenses(_read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents when fitting the profiles."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = _read(spark, data_dir, "documents", "doc_id", "text", "lang").withColumn(
        "held_out", is_held_out
    )
    profiles = fit_language_profiles(docs.filter(~F.col("held_out")))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, with revisit records for duplicates, and read back each page's metadata."""
    pages = _read(spark, data_dir, "pages", "page_id", "url", "html")
    archive_dir = archive_dir or f"{create_scratch_folder(spark, 'warc')}/archives"
    write_archives(pages, archive_dir)

    def extract_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0)["fields"][PAGE_ID_FIELD].cast(
            pages.schema["page_id"].dataType
        )

    return assemble_captures(
        read_records(spark, archive_dir, with_payloads=False)
    ).select(
        extract_page_id("metadata").alias("page_id"),
        F.coalesce("original.payload_bytes", "response.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("original.payload_digest", "response.payload_digest").alias(
            "payload_digest"
        ),
        "response.record_type",
        extract_page_id("original.metadata").alias("refers_to"),
        F.col("request.start_line").alias("request_line"),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how much each document overlaps the benchmark."""
    return contamination_report(
        _read_documents(spark, data_dir),
        _read(spark, data_dir, "benchmark", "item_id", "text"),
    )


def entropy_difference_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to those labelled high-quality and not toxic, relative to the full corpus."""
    labels = _read(spark, data_dir, "labels", "doc_id", "quality", "toxic")
    high_quality_ids = labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select(
        "doc_id"
    )
    return score_by_entropy_difference(
        _read_documents(spark, data_dir), high_quality_ids
    ).drop("text")


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), width=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
