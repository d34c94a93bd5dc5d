"""Test word window deduplication against a brute-force reference that tracks every window seen."""

import hashlib
import re

import duckdb
import numpy as np
import pytest

from parcelwise.llm import queries
from parcelwise.llm.substring_dedup import count_min_estimates, remove_repeated_windows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_input_rows


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_window_dedup(texts, window_size):
    """Yield each text's original word count and retained words. Earlier texts take precedence."""
    seen = set()
    for words in map(words_of, texts):
        removed_indices = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(window)
        yield len(words), [
            word for i, word in enumerate(words) if i not in removed_indices
        ]


@pytest.mark.parametrize("counters_per_window", [4.0, 0.0])
def test_matches_brute_force_across_blocks_even_with_saturated_sketch(
    spark, counters_per_window
):
    passage = generate_text(0, 12)
    texts = (
        [generate_text(seed, 40, "a b c") for seed in range(20)]
        + EDGE_CASE_TEXTS
        + ["ho " * 5_000, generate_text(1, 30_000)]
    )
    texts += [
        f"{generate_text(seed, 9)}\n{passage}\t{generate_text(seed + 50, 3)}"
        for seed in range(100, 130)
    ]
    docs = documents(spark, texts, ids=range(-10, len(texts) - 10))
    rows = collect_sorted_by_id(
        remove_repeated_windows(
            docs, 3, counters_per_window=counters_per_window, block_bytes=20_000
        )
    )
    assert [(row.n_words, words_of(row.text)) for row in rows] == list(
        brute_force_window_dedup(texts, 3)
    )
    assert all(row.n_removed == row.n_words - len(words_of(row.text)) for row in rows)
    assert all(row.text == text for row, text in zip(rows, texts) if not row.n_removed)


def test_removal_preserves_surrounding_whitespace_and_extra_columns(spark):
    docs = with_clashing_columns(
        documents(spark, ["a b c", " x\na  b\tc\ny\n", "c x"])
    ).selectExpr("*", "0 n_words")
    rows = collect_sorted_by_id(remove_repeated_windows(docs, 3))
    expected = [("a b c", 3, 0), (" x\ny\n", 5, 3), ("c x", 2, 0)]
    assert [(row.text, row.n_words, row.n_removed) for row in rows] == expected
    assert preserves_clashing_columns(rows)


def test_text_column_name_is_case_insensitive(spark):
    docs = documents(spark, ["a b", "a b c"]).toDF("doc_id", "Text")
    assert [
        row.Text for row in collect_sorted_by_id(remove_repeated_windows(docs, 2))
    ] == ["a b", "c"]


def test_one_duplicate_row_retains_text_and_null_ids_rank_last(spark):
    docs = documents(
        spark, ["a b", "a b", "a b", "c d", "c d"], ids=[None, 5, 5, None, None]
    )
    rows = remove_repeated_windows(docs, 2).collect()
    assert sorted((str(row.doc_id), row.text) for row in rows if row.text) == [
        ("5", "a b"),
        ("None", "c d"),
    ]
    assert len(rows) == 5


@pytest.mark.parametrize("texts", [[], [None], ["too short"]])
def test_empty_null_or_short_input_is_unchanged(spark, texts):
    assert [
        row.text for row in remove_repeated_windows(documents(spark, texts)).collect()
    ] == texts


def test_count_min_sketch_never_underestimates_and_has_few_false_positives():
    keys = np.append(np.arange(10_000), np.arange(100)).astype(np.uint32)
    estimates = count_min_estimates(
        keys, np.ones(len(keys)), depth=3, n_counters=40_000
    )
    assert (estimates[keys < 100] >= 2).all()
    assert (estimates[keys >= 100] >= 2).mean() < 0.03


def test_sample_document_digests_match_brute_force(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_input_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (
            n_words,
            n_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for n_words, retained in brute_force_window_dedup(texts, 20)
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(
            queries.repeated_word_windows(spark, sample_dir)
        )
    ] == expected


def test_query_matches_reference_sql(spark, tiny_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM read_parquet('{tiny_dir}/documents.parquet')"
        )
        expected = connection.sql(queries.REPEATED_WORD_WINDOWS_SQL).to_arrow_table()
    assert_same_rows(queries.repeated_word_windows(spark, tiny_dir), expected)
