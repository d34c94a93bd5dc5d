"""Test typical web crawl schemas: non-numeric ids and extra columns of any type. All rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from parcelwise.llm.lm_scoring import score_by_entropy_difference
from parcelwise.llm.near_dedup import drop_near_duplicates
from parcelwise.llm.piece_model import PieceModel
from parcelwise.llm.substring_dedup import remove_repeated_windows
from parcelwise.llm.suffix_dedup import remove_repeated_bytes
from parcelwise.llm.tokenization import encode_pieces
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    replace_words,
    generate_text,
)
from tests.support import create_df

URL_KEYED_SCHEMA = "url string, text string"
TYPED_COLUMNS = {
    "crawled_at": "timestamp_micros(1699162200000001 + doc_id * 3600000000)",
    "posted_at": "TIMESTAMP_NTZ '2023-03-12 02:30:00'",
    "visits": "array(named_struct('at', timestamp_seconds(doc_id), 'day', DATE '0001-01-01'), NULL)",
    "headers": "if(doc_id = 1, NULL, map('expires', timestamp_seconds(doc_id), 'modified', NULL))",
    "weight": "CAST(doc_id / 8 AS decimal(30, 3))",
    "digest": "unhex('ff00')",
    "annotations": 'parse_json(\'{"tags": [1, "a"]}\')',
}
PYTHON_UDF_TRANSFORMS = {
    "windows": remove_repeated_windows,
    "bytes": remove_repeated_bytes,
    "scores": lambda docs: score_by_entropy_difference(docs, docs.select("doc_id")),
    "pieces": lambda docs: encode_pieces(docs, PieceModel.load()),
}


@pytest.mark.parametrize("operator", PYTHON_UDF_TRANSFORMS)
def test_preserves_extra_column_types_and_values(spark, operator):
    extra_cols = {name: F.expr(expr) for name, expr in TYPED_COLUMNS.items()}
    docs = documents(
        spark, [generate_text(0, 30), generate_text(0, 30), None]
    ).withColumns(extra_cols)
    input_df, output_df = (
        df.select("doc_id", *extra_cols)
        for df in (docs, PYTHON_UDF_TRANSFORMS[operator](docs))
    )
    assert output_df.dtypes == input_df.dtypes
    comparison_cols = [
        "doc_id",
        *(F.col(name).cast("string") for name in extra_cols),
        F.unix_micros("crawled_at"),
    ]
    assert collect_sorted_by_id(
        output_df.select(*comparison_cols)
    ) == collect_sorted_by_id(input_df.select(*comparison_cols))


def test_deduplicates_shared_passage_with_string_ids(spark):
    docs = create_df(
        spark,
        [(url, f"{generate_text(0, 100)} {url}") for url in (None, "a", "b")],
        URL_KEYED_SCHEMA,
    )
    removed_counts = dict(
        remove_repeated_windows(docs, id_col="url").select("url", "n_removed").collect()
    )
    assert removed_counts[None] == 100 and sorted(removed_counts.values()) == [
        0,
        100,
        100,
    ]
    retained_bytes = dict(
        remove_repeated_bytes(docs, id_col="url").select("url", "kept").collect()
    )
    assert retained_bytes == {None: b"None", "a": b"a", "b": b"b"}


def test_near_dedup_keeps_smallest_string_id_per_cluster(spark):
    text = generate_text(0, 100)
    rows = [
        (url, replace_words(text, [50], url)) for url in (None, "d", "b", "c", "e")
    ] + [(None, generate_text(1, 9))] * 2
    deduplicated_df = drop_near_duplicates(
        create_df(spark, rows, URL_KEYED_SCHEMA), id_col="url"
    )
    assert sorted(map(tuple, deduplicated_df.collect()), key=str) == [rows[2], rows[-1]]


def test_string_and_numeric_target_ids_give_same_scores(spark):
    docs = documents(
        spark, [generate_text(seed, 60) for seed in range(9)], [*range(8), None]
    )
    numeric_id_dfs = docs, create_df(spark, [(1,), (5,), (None,)], "doc_id int")
    string_id_dfs = [
        df.withColumn("doc_id", F.expr("'page-' || doc_id")) for df in numeric_id_dfs
    ]
    numeric_id_scores, string_id_scores = (
        dict(score_by_entropy_difference(*dfs).select("text", "score").collect())
        for dfs in (numeric_id_dfs, string_id_dfs)
    )
    assert string_id_scores == pytest.approx(numeric_id_scores) and all(
        numeric_id_scores.values()
    )
