"""Tests that compare PCA results with a NumPy SVD of the full feature matrix."""

from __future__ import annotations

from functools import partial
from types import SimpleNamespace

import numpy as np
import pytest

from parcelwise.feature_spec import FEATURES
from parcelwise.operators import pca
from parcelwise.plans import components
from parcelwise.session import concurrently
from parcelwise.sources.published import OutputFolder
from tests.support import (
    assert_rows,
    assert_same_rows,
    run_reference_query,
    create_df,
    to_sorted_tuples,
)


def compute_reference_pca(data_dir: str) -> SimpleNamespace:
    table = (
        run_reference_query("feature_matrix", data_dir)
        .to_pandas()
        .sort_values("order_id")
    )
    values = table[list(FEATURES)].to_numpy()
    standardised = (values - values.mean(axis=0)) / values.std(axis=0)
    _, singular_values, axes = np.linalg.svd(standardised, full_matrices=False)
    axes = np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes[: min(15, len(table) - 1)]]
    )
    scores = standardised @ axes.T
    correlations = np.array(
        [np.corrcoef(column, table.is_late)[0, 1] for column in scores.T]
    )
    return SimpleNamespace(
        table=table,
        axes=axes,
        scores=scores,
        shares=(singular_values**2 / (singular_values**2).sum())[: len(axes)],
        correlations=correlations,
        by_strength=np.argsort(-np.abs(correlations)),
    )


@pytest.fixture(scope="module")
def svd(sample_dir):
    return compute_reference_pca(sample_dir)


@pytest.fixture(scope="module")
def report(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("components"))
    components.pca_report(spark, sample_dir, output_dir)
    return OutputFolder(spark, output_dir)


def test_loadings(spark, sample_dir, svd):
    expected = [
        (c + 1, FEATURES[f], loading) for (c, f), loading in np.ndenumerate(svd.axes)
    ]
    assert_rows(components.pca_loadings(spark, sample_dir), sorted(expected))


def test_scores(spark, sample_dir, svd):
    expected = [
        (order_id, *row, is_late)
        for order_id, row, is_late in zip(
            svd.table.order_id, svd.scores, svd.table.is_late
        )
    ]
    assert_rows(components.pca_scores(spark, sample_dir), expected)


def test_cohort(report, svd):
    assert_rows(report.read("pca_cohort"), [(len(svd.table), svd.table.is_late.mean())])


def test_scree(report, svd):
    variance_ratios = enumerate(zip(svd.shares, svd.shares.cumsum()), 1)
    expected = [
        (n, f"PC{n}", ratio, cumulative, svd.shares.sum())
        for n, (ratio, cumulative) in variance_ratios
    ]
    assert_rows(report.read("pca_scree"), expected)


def test_correlation_ranking(report, svd):
    expected = [
        (c + 1, svd.correlations[c], rank, rank <= 3)
        for rank, c in enumerate(svd.by_strength, 1)
    ]
    assert_rows(report.read("pca_late_correlation"), sorted(expected))


def test_top_loadings(report, svd):
    expected = [
        (
            c + 1,
            component_rank,
            svd.correlations[c],
            FEATURES[f],
            feature_rank,
            svd.axes[c, f],
        )
        for component_rank, c in enumerate(svd.by_strength[:3], 1)
        for feature_rank, f in enumerate(np.argsort(-np.abs(svd.axes[c]))[:10], 1)
    ]
    assert_rows(report.read("pca_top_loadings"), sorted(expected))


def test_loading_panel(report, svd):
    first, second = svd.by_strength[:2]
    top_features = np.argsort(-np.abs(svd.axes[[first, second]]).max(axis=0))[:14]
    expected = [
        (
            rank,
            FEATURES[f],
            first + 1,
            svd.axes[first, f],
            second + 1,
            svd.axes[second, f],
        )
        for rank, f in enumerate(top_features, 1)
    ]
    assert_rows(report.read("pca_loading_panel"), expected)


def test_importance(report, svd):
    importance = np.abs(svd.correlations) @ np.abs(svd.axes)
    expected = [
        (FEATURES[f], importance[f], rank)
        for rank, f in enumerate(np.argsort(-importance), 1)
    ]
    assert_rows(report.read("pca_importance"), sorted(expected))


def test_fewer_orders_than_features(spark, odd_dir):
    reference = compute_reference_pca(odd_dir)
    null_padding = [None] * (15 - len(reference.axes))
    rows = zip(reference.table.order_id, reference.scores, reference.table.is_late)
    assert_rows(
        components.pca_scores(spark, odd_dir),
        [(order_id, *row, *null_padding, is_late) for order_id, row, is_late in rows],
    )


def test_standalone_queries_match_report_tables(spark, sample_dir, report):
    jobs = (
        components.pca_scree,
        components.pca_late_correlation,
        components.pca_top_loadings,
        components.pca_loading_panel,
    )
    for job, result_df in zip(
        jobs, concurrently(spark, *(partial(job, spark, sample_dir) for job in jobs))
    ):
        assert_same_rows(result_df, report.read(job.__name__))


def fit(spark, rows):
    features_df = create_df(spark, rows, "a double, b double, flat double, is_late int")
    return pca.fit_components(features_df, ["a", "b", "flat"]).table(spark)


def test_tied_loadings_and_zero_variance_components(spark):
    components_df = fit(
        spark, [(1, -10, 0.1, 0), (2, -20, 0.1, 0), (3, -30, 0.1, 1), (4, -40, 0.1, 1)]
    )
    pc1_df = pca.loadings(components_df).where("component = 1")
    assert_rows(pc1_df, [(1, "a", 0.5**0.5), (1, "b", -(0.5**0.5)), (1, "flat", 0)])
    assert_rows(
        pca.target_correlation(components_df),
        [(1, 0.8**0.5, 1, True), (2, None, 2, True), (3, None, 3, True)],
    )


def test_explained_variance_is_null_for_constant_features(spark):
    components_df = fit(spark, [(1, 2, 3, 0), (1, 2, 3, 1)])
    assert_rows(pca.scree(components_df), [(1, "PC1", None, None, None)])
    assert to_sorted_tuples(pca.loading_panel(components_df)) == []


@pytest.mark.parametrize(
    "rows", [[], [(1, 2, 3, 1)], [(1, 2, 3, 0), (2, 5, 3, 0), (4, 1, 3, 0)]]
)
def test_importance_is_null_without_any_defined_correlation(spark, rows):
    importance_df = pca.feature_importance(fit(spark, rows), ["a", "b", "flat"])
    assert_rows(importance_df, [("a", None, 1), ("b", None, 2), ("flat", None, 3)])
