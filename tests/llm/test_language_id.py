"""Test rank-order language profiles against a pure Python reference, and check held-out accuracy."""

import re
import zlib
from collections import Counter

import pytest

from parcelwise.llm import queries
from parcelwise.llm.language_id import (
    identify_language,
    filter_known_languages,
    fit_language_profiles,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, read_input_rows

LABELLED_SCHEMA = "text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ren tu",
    "bb": "sch ung ei ße ka",
    "cc": "да не по ро ст",
    "dd": " ".join(map(chr, range(0x4E00, 0x5800))),
}


def rank_ngrams(texts, size):
    padded_words = [
        f" {word} " for text in texts for word in re.findall(r"[^\W\d_]+", text.lower())
    ]
    counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def compute_profile_similarity(text, profile, size):
    doc_profile = rank_ngrams([text], 30)
    distance = sum(
        abs(rank - profile.index(ngram)) if ngram in profile else size
        for rank, ngram in enumerate(doc_profile)
    )
    return 1 - distance / (size * len(doc_profile))


@pytest.fixture(scope="module")
def examples():
    return [
        (generate_text(seed, 400, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(3)
    ]


@pytest.fixture(scope="module")
def profiles(spark, examples):
    return fit_language_profiles(
        create_df(
            spark,
            [*examples, (None, "aa"), ("123", "zz"), ("ignored", None)],
            LABELLED_SCHEMA,
        ),
        80,
    )


def test_scores_match_out_of_place_distance_reference(spark, examples, profiles):
    texts = [
        generate_text(9, n_words, syllables).upper()
        for syllables in SYLLABLES.values()
        for n_words in (1, 900)
    ]
    texts.append(
        generate_text(9, 100, SYLLABLES["aa"])
        + " 12, "
        + generate_text(9, 150_000, SYLLABLES["bb"])
    )
    expected_profiles = {
        lang: rank_ngrams([text for text, label in examples if label == lang], 80)
        for lang in SYLLABLES
    }
    docs_df = with_clashing_columns(documents(spark, texts)).selectExpr(
        "*", "'old' AS score"
    )
    rows = collect_sorted_by_id(identify_language(docs_df, profiles, document_size=30))
    for row, text in zip(rows, texts, strict=True):
        scores = {
            lang: compute_profile_similarity(text, profile, 80)
            for lang, profile in expected_profiles.items()
        }
        assert (row.lang_pred, row.score) == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )
    assert rows[-1].lang_pred == "bb" and preserves_clashing_columns(rows)


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    docs_df = documents(
        spark, [None, "", "12 _!² 😀", "́", "ɮ", "ɮ"], ids=[1, 2, 3, 4, None, None]
    )
    assert [
        tuple(row)[2:]
        for row in collect_sorted_by_id(identify_language(docs_df, profiles))
    ] == [("und", 0)] * 4 + [("aa", 0)] * 2
    assert identify_language(documents(spark, []), profiles).collect() == []


def test_language_filter_returns_matching_rows_unchanged(spark, profiles):
    docs_df = documents(
        spark, [generate_text(7, 80, SYLLABLES["aa"]), "qqq xxx", None, "42"]
    ).selectExpr("*", "'old' AS score")
    assert (
        collect_sorted_by_id(filter_known_languages(docs_df, profiles))
        == collect_sorted_by_id(docs_df)[:1]
    )
    empty_profiles = fit_language_profiles(create_df(spark, [], LABELLED_SCHEMA))
    assert (
        collect_sorted_by_id(filter_known_languages(docs_df, empty_profiles))
        == collect_sorted_by_id(docs_df)[:2]
    )
    assert {
        row.lang_pred for row in identify_language(docs_df, empty_profiles).collect()
    } == {"und"}


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(sample_dir, "documents")
    }
    rows = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels
    }
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98
