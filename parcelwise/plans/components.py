"""Principal component analysis (PCA) of order features and their correlation with late delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.functions.sql import aliased_columns
from parcelwise.operators import pca
from parcelwise.plans.features import feature_matrix
from parcelwise.sources.published import publish


def _fit_component_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pca.fit_components(feature_matrix(spark, data_dir)).table(spark)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loading of each standardised feature on each principal component."""
    return pca.loadings(_fit_component_table(spark, data_dir))


def pca_scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual and cumulative explained variance of each component."""
    return pca.scree(_fit_component_table(spark, data_dir))


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each order onto the principal components."""
    matrix = feature_matrix(spark, data_dir)
    return pca.project(matrix, pca.fit_components(matrix))


def pca_late_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the components by the strength of their correlation with late delivery."""
    return pca.target_correlation(_fit_component_table(spark, data_dir))


def pca_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top feature loadings of the three components most correlated with late delivery."""
    return pca.top_loadings(_fit_component_table(spark, data_dir))


def pca_loading_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data comparing loadings on the two components most correlated with late delivery."""
    return pca.loading_panel(_fit_component_table(spark, data_dir))


def pca_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit PCA once, publish the report tables and return the features ranked by importance for late delivery."""
    matrix = feature_matrix(spark, data_dir)
    components = pca.fit_components(matrix).table(spark)
    tables = {
        "pca_cohort": matrix.agg(
            *aliased_columns(n_orders="count(*)", late_rate="avg(is_late)")
        ),
        "pca_scree": pca.scree(components),
        "pca_late_correlation": pca.target_correlation(components),
        "pca_top_loadings": pca.top_loadings(components),
        "pca_loading_panel": pca.loading_panel(components),
        "pca_importance": pca.feature_importance(components),
    }
    return publish(spark, output_dir, tables).read("pca_importance")
