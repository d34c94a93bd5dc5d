"""Test cross-entropy difference scoring against brute-force leave-one-out n-gram models."""

import math
from collections import Counter

import pytest

from parcelwise.llm import queries
from parcelwise.llm.lm_scoring import NgramModel, score_by_entropy_difference
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import read_input_rows


def brute_force_scores(texts, target_indices, model):
    words_by_doc = [(text or "").encode().split() for text in texts]
    vocab = {
        word
        for word, count in Counter(sum(words_by_doc, [])).items()
        if count >= model.min_count
    }
    padded = [
        ["start"] * model.order
        + [word if word in vocab else "rare" for word in words]
        + ["end"]
        for words in words_by_doc
    ]

    def iter_ngrams(tokens):
        for i in range(model.order, len(tokens)):
            yield [
                tuple(tokens[i - history_len : i + 1])
                for history_len in range(model.order)
            ]

    def cross_entropy(tokens, training_docs, target_size):
        counts = Counter(
            ngram
            for doc in training_docs
            for by_order in iter_ngrams(doc)
            for ngram in by_order
        )
        history_counts = Counter(ngram[:-1] for ngram in counts.elements())
        bits = []
        scale = target_size / max(history_counts[()], 1)
        for by_order in iter_ngrams(tokens):
            probability = 1 / (len(vocab) + 2)
            prior = model.word_prior * (len(vocab) + 2)
            for ngram in by_order:
                probability = (counts[ngram] * scale + prior * probability) / (
                    history_counts[ngram[:-1]] * scale + prior
                )
                prior = model.history_prior
            bits.append(-math.log2(probability))
        return sum(bits) / len(bits)

    for i, tokens in enumerate(padded):
        target_docs = [padded[j] for j in target_indices if j != i]
        target_size = sum(len(doc) - model.order for doc in target_docs)
        yield cross_entropy(tokens, target_docs, target_size), cross_entropy(
            tokens, padded[:i] + padded[i + 1 :], target_size
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_matches_brute_force_across_blocks(spark, order):
    texts = [
        generate_text(seed, 60, "a b c" if seed % 3 == 0 else "a b c d")
        for seed in range(24)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0], generate_text(99, 3_000)]
    model = NgramModel(order, history_prior=5)
    docs = with_clashing_columns(documents(spark, texts))
    rows = collect_sorted_by_id(
        score_by_entropy_difference(
            docs, spark.range(-3, 99, 3), model, block_bytes=4_000
        )
    )
    for row, (target, background) in zip(
        rows, brute_force_scores(texts, range(0, len(texts), 3), model), strict=True
    ):
        assert tuple(row)[-3:] == pytest.approx(
            (target, background, target - background)
        )
    assert [row.text for row in rows] == texts and preserves_clashing_columns(rows)


@pytest.mark.parametrize("texts", [[], [None], ["a b", "a b", "c " * 300_000]])
def test_scores_are_zero_without_target_documents(spark, texts):
    docs = documents(spark, texts, ids=[None] * len(texts)).selectExpr(
        "*", "'old' AS score"
    )
    scored_df = score_by_entropy_difference(docs, docs.select("doc_id"))
    assert [row.score for row in scored_df.collect()] == [0] * len(texts)


def test_high_quality_sample_documents_get_lower_scores(spark, sample_dir):
    scores = {
        row.doc_id: row.score
        for row in queries.entropy_difference_scores(spark, sample_dir).collect()
    }
    labels = read_input_rows(sample_dir, "labels")
    bad_scores, good_scores = (
        [scores[row["doc_id"]] for row in labels if row["quality"] == quality]
        for quality in (0, 1)
    )
    assert len(scores) == len(read_input_rows(sample_dir, "documents"))
    assert (
        sum(good < bad for good in good_scores for bad in bad_scores)
        / (len(good_scores) * len(bad_scores))
        > 0.85
    )
