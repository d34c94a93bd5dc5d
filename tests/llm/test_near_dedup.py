"""Test near-duplicate clustering against the connected components of the exact similarity graph."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from parcelwise.llm import queries
from parcelwise.llm.arrays import mix64
from parcelwise.llm.components import connected_components
from parcelwise.llm.dart_minhash import WeightedSets, signatures
from parcelwise.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, read_input_rows


def brute_force_clusters(texts):
    """Return the smallest index in each text's cluster, comparing all pairs that share a shingle."""
    words_by_doc = [(text or "").lower().encode().split() for text in texts]
    shingles = [
        Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        for words in words_by_doc
    ]
    inverted_index, cluster_ids = defaultdict(list), list(range(len(texts)))
    for i, doc_shingles in enumerate(shingles):
        for shingle in doc_shingles:
            inverted_index[shingle].append(i)
    for left, right in {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }:
        overlap = (shingles[left] & shingles[right]).total()
        if (
            overlap / (shingles[left].total() + shingles[right].total() - overlap)
            >= 0.8
        ):
            low, high = sorted((cluster_ids[left], cluster_ids[right]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return cluster_ids


@pytest.mark.parametrize("scale", [0.05, 1, 10**6])
def test_signature_collision_rate_approximates_weighted_jaccard(scale):
    elements = mix64(np.array([1, 2, 3, 2, 3, 4, 1, 2, 3]))
    weights = np.array([1, 5, 2.5, 2, 3, 1.5, 1, 5, 2.5]) * scale
    sets = WeightedSets(elements, weights, np.array([0, 3, 6, 9, 9]))
    base, similar, duplicate, empty = signatures(sets, 4_000)
    assert sets.jaccard(0, 1) == pytest.approx(4.5 / 10.5)
    assert (base == similar).mean() == pytest.approx(4.5 / 10.5, abs=0.03)
    assert (
        np.isfinite(base).all() and (base == duplicate).all() and np.isinf(empty).all()
    )


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (7, 7),
        (500, 500),
    ]
    actual = dict(
        connected_components(create_df(spark, edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )


def test_matches_brute_force_on_large_sparse_clusters_chains_and_edge_cases(spark):
    rng = random.Random(0)
    base = generate_text(0, 120)
    passage = generate_text(1, 100)
    texts = [
        replace_words(base, rng.sample(range(120), rng.randint(0, 6)), tag)
        for tag in range(150)
    ]
    texts += [
        replace_words(base, range(4, 4 + 10 * step, 10), "chain") for step in range(12)
    ]
    texts += [
        f"{passage} {generate_text(seed, rng.randint(8, 60))}" for seed in range(10, 80)
    ]
    texts += [
        generate_text(2, 44),
        generate_text(2, 54),
        generate_text(3, 44),
        generate_text(3, 55),
        "Hi there",
        "hi\nTHERE",
        "hi there you",
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "la " * 50,
        "la " * 500,
        generate_text(4, 60_000),
        replace_words(generate_text(4, 60_000), range(500)),
        *[base] * 90,
    ]
    rows = collect_sorted_by_id(near_duplicate_classes(documents(spark, texts)))
    expected = brute_force_clusters(texts)
    assert [(row.class_id, row.class_size) for row in rows] == [
        (label, expected.count(label)) for label in expected
    ]


def test_keeps_one_row_per_cluster(spark):
    text_a = generate_text(0, 100)
    text_b = generate_text(1, 100)
    text_c = generate_text(2, 100)
    texts = [
        replace_words(text_a, [50]),
        text_a,
        text_a,
        text_b,
        text_c,
        text_c,
        None,
        "",
    ]
    ids = [None, 4, 4, 4, None, None, 8, 9]
    rows = drop_near_duplicates(
        with_clashing_columns(documents(spark, texts, ids))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        [(4, text_a), (4, text_b), (None, text_c), (8, None)]
    )
    assert preserves_clashing_columns(rows)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


def test_matches_brute_force_on_sample_documents(spark, sample_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_input_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    rows = collect_sorted_by_id(queries.near_duplicates(spark, sample_dir))
    expected = [
        (label, label == i) for i, label in enumerate(brute_force_clusters(texts))
    ]
    assert [(row.class_id, row.keep) for row in rows] == expected
