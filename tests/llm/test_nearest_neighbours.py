"""Test the vector index against brute-force inner product search."""

import numpy as np
import pytest

from parcelwise.llm import queries
from parcelwise.llm.centroid_graph import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from parcelwise.llm.nearest_neighbours import (
    IndexSettings,
    build_index,
    measure_recall,
    search,
    select_valid_vectors,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import create_df, read_input_rows

SCHEMA = "vec_id long, embedding array<float>"


def build_test_index(spark, rows, **settings):
    return build_index(
        select_valid_vectors(with_clashing_columns(create_df(spark, rows, SCHEMA))),
        IndexSettings(**settings),
    )


def check_and_compute_recall(result_df, vectors, k):
    """Check each query's scores and ranking, and return recall@k."""
    rows_by_query, hits = {}, 0
    for row in sorted(result_df.collect()):
        rows_by_query.setdefault(row.query_id, []).append(row)
    for query_id, rows in rows_by_query.items():
        scores = (vectors.astype(float) * vectors[query_id].astype(float)).sum(axis=1)
        true_neighbours = [
            i for i in np.argsort(-scores, kind="stable") if i != query_id
        ][:k]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        hits += len({row.vec_id for row in rows} & set(true_neighbours))
    return hits / (k * len(rows_by_query))


def test_clusters_are_balanced_on_skewed_data_and_graph_finds_nearest_centroid():
    rng = np.random.default_rng(0)
    points = np.concatenate(
        [rng.normal(0, 0.05, (3_000, 8)), rng.normal(0.5, 0.2, (1_000, 8))]
    )
    centroids = fit_balanced_centroids(points, 100)
    nearest = squared_distances(points, centroids).argmin(axis=1)
    assert np.bincount(nearest).max() < 2 * 40
    point_indices, list_ids, _ = CentroidGraph.of(centroids).search(points, 1.0)
    assert (
        list_ids[np.unique(point_indices, return_index=True)[1]] == nearest
    ).mean() > 0.99


def test_recall_on_clustered_vectors_with_varying_norms_and_duplicate_skew(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 12))[rng.integers(0, 30, 3_000)] + rng.normal(
        0, 0.3, (3_000, 12)
    )
    vectors = (vectors * rng.lognormal(0, 0.3, (3_000, 1))).astype(np.float32)
    vectors[::3] = vectors[0]
    index = build_test_index(
        spark, enumerate(vectors.tolist()), list_size=40, values_per_task=6_000
    )
    query_df = index.vectors.filter("id % 10 = 0")
    result_df = search(index, query_df, 10)
    assert check_and_compute_recall(result_df, vectors, 10) >= 0.9
    assert measure_recall(index, query_df, result_df, 10) >= 0.9
    assert (
        index.postings.select("id").distinct().count() == 3_000 < index.postings.count()
    )
    assert np.diff(index.list_offsets).max() > index.rows_per_task


def test_strict_pruning_ratio_still_returns_k_results(spark):
    vectors = np.random.default_rng(2).normal(size=(400, 6)).astype(np.float32)
    index = build_test_index(
        spark, enumerate(vectors.tolist()), list_size=8, values_per_task=60
    )
    assert (
        0
        < check_and_compute_recall(
            search(index, index.vectors.filter("id < 25"), 30, ratio=1.0), vectors, 30
        )
        < 1
    )
    assert (
        check_and_compute_recall(
            search(index, index.vectors.filter("id < 2"), 399, ratio=1.0), vectors, 399
        )
        == 1
    )


def test_excludes_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    index = build_test_index(spark, rows + list(enumerate(invalid_vectors, 10)))
    result_df = search(index, index.vectors.filter("id = 0"), 20)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_index_returns_no_rows(spark, rows):
    index = build_test_index(spark, rows)
    assert search(index, index.vectors, 5).collect() == []


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = sorted(
        read_input_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    result_df = queries.nearest_embeddings(spark, sample_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.count() == len(rows)
    assert (
        check_and_compute_recall(
            result_df, np.array([row["embedding"] for row in rows]), 20
        )
        >= 0.9
    )
