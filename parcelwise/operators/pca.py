"""Principal components of the order features and their correlation with late delivery.

Spark computes the joint correlation matrix of the features and the target. Everything else is derived
from that small matrix, including each component's correlation with the target, so the components can
be ranked without projecting the rows. The result tables have at most one row per component
and feature, so they are kept in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.feature_spec import FEATURES
from parcelwise.functions.sql import array_of, aliased_columns
from parcelwise.models.network import to_list_array, to_matrix
from parcelwise.operators.quantiles import stack_columns
from parcelwise.operators.scaling import Scaler, fit_scaler, standardize
from parcelwise.sources.tables import build_arrow_table

MAX_COMPONENTS = 15
TOP_COMPONENTS = 3
# Standardised features have unit variance, so further digits are floating-point noise and must not break ties.
SIGNIFICANT_PLACES = 12

_COMPONENT_SCHEMA = """component int, variance_ratio double, correlation double,
                       loadings array<struct<feature: string, loading: double, position: int>>"""


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA model. ``axes`` has one unit-length row per component, in descending order of variance."""

    features: tuple[str, ...]
    scaler: Scaler
    axes: np.ndarray
    variance_ratios: Sequence[float | None]
    correlations: Sequence[float | None]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``component`` with its ``variance_ratio``, ``correlation`` and ``loadings``.

        ``rank`` orders the components by descending absolute correlation with the target.
        """
        rows = (
            {
                "component": index + 1,
                "variance_ratio": self.variance_ratios[index],
                "correlation": self.correlations[index],
                "loadings": list(zip(self.features, axis.tolist(), range(len(axis)))),
            }
            for index, axis in enumerate(self.axes)
        )
        components = spark.createDataFrame(
            build_arrow_table(rows, _COMPONENT_SCHEMA)
        ).coalesce(1)
        return components.select(
            "*", *aliased_columns(rank=_rank_by("abs(correlation)", "component"))
        )


def _rank_by(metric: str, tiebreaker: str, within: str = "") -> str:
    order_by = f"round({metric}, {SIGNIFICANT_PLACES}) DESC NULLS LAST, {tiebreaker}"
    return f"row_number() OVER ({within} ORDER BY {order_by})"


def _mean_products(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the mean product of each pair of columns in a single scan."""
    products = (
        stack_columns(df, columns, *columns)
        .groupBy("position")
        .agg(
            *aliased_columns(
                means=array_of(
                    f"sum(value * {column}) / count(*)" for column in columns
                )
            )
        )
    )
    matrix = np.zeros((len(columns), len(columns)))
    for position, means in products.collect():
        matrix[position] = means
    return matrix


def fit_components(
    feature_matrix: DataFrame,
    features: Sequence[str] = FEATURES,
    target: str = "is_late",
    max_components: int = MAX_COMPONENTS,
) -> PrincipalComponents:
    """Fit PCA on data with no missing values. The target is used only to compute correlations.

    Keeps fewer components than there are rows, each signed so that its largest-magnitude loading is
    positive. A correlation is None if the component or the target has zero variance.
    """
    columns = [*features, target]
    scaler = fit_scaler(feature_matrix, columns)
    joint_corr = _mean_products(standardize(feature_matrix, scaler), columns)
    covariance = joint_corr[:-1, :-1]
    target_corr = joint_corr[:-1, -1]
    target_varies = joint_corr[-1, -1] > 0

    n_components = max(min(max_components, len(features), scaler.n_rows - 1), 0)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    variances, axes = (
        eigenvalues[::-1][:n_components].clip(min=0),
        eigenvectors.T[::-1][:n_components],
    )
    max_loading_indices = np.abs(axes).round(SIGNIFICANT_PLACES).argmax(axis=1)
    axes = axes * np.sign(axes[np.arange(n_components), max_loading_indices])[:, None]

    total_variance = covariance.trace()
    return PrincipalComponents(
        tuple(features),
        scaler,
        axes,
        variance_ratios=[
            float(variance / total_variance) if total_variance else None
            for variance in variances
        ],
        correlations=[
            (
                float(np.clip(axis @ target_corr / np.sqrt(variance), -1, 1))
                if target_varies and round(variance, SIGNIFICANT_PLACES)
                else None
            )
            for axis, variance in zip(axes, variances)
        ],
    )


def project(
    feature_matrix: DataFrame,
    model: PrincipalComponents,
    n_columns: int = MAX_COMPONENTS,
) -> DataFrame:
    """Replace the features with scores ``pc1``, ``pc2``, etc. Columns beyond the fitted components are null."""
    n_features, axes = len(model.features), model.axes
    mean, scale = np.array([model.scaler.mean, model.scaler.scale])[:, :n_features]

    @F.arrow_udf("array<double>")
    def component_scores(features: pa.Array) -> pa.Array:
        return to_list_array((to_matrix(features, n_features) - mean) / scale @ axes.T)

    scores = component_scores(
        F.expr(array_of(f"double({feature})" for feature in model.features))
    )
    columns = (f"get(scores, {index}) AS pc{index + 1}" for index in range(n_columns))
    return feature_matrix.withColumn("scores", scores).selectExpr(
        "order_id", *columns, "is_late"
    )


def _explode_loadings(components: DataFrame) -> DataFrame:
    return components.selectExpr("component", "rank", "correlation", "inline(loadings)")


def loadings(components: DataFrame) -> DataFrame:
    """Return each feature's loading on each unit-length component."""
    return _explode_loadings(components).select("component", "feature", "loading")


def scree(components: DataFrame) -> DataFrame:
    """Return the individual and cumulative explained variance ratio for each component."""
    return components.selectExpr(
        "component",
        "concat('PC', component) AS component_name",
        "variance_ratio",
        "sum(variance_ratio) OVER (ORDER BY component) AS cumulative_ratio",
        "sum(variance_ratio) OVER () AS total_kept_ratio",
    )


def target_correlation(components: DataFrame, top_n: int = TOP_COMPONENTS) -> DataFrame:
    """Return the components ranked by absolute correlation with the target, flagging the first ``top_n``."""
    return components.selectExpr(
        "component", "correlation", "rank", f"rank <= {top_n} AS is_top{top_n}"
    )


def top_loadings(
    components: DataFrame, top_n: int = TOP_COMPONENTS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` features by absolute loading for each of the ``top_n`` components by target correlation."""
    feature_rank = _rank_by("abs(loading)", "position", within="PARTITION BY component")
    return (
        _explode_loadings(components.filter(F.col("rank") <= top_n))
        .selectExpr(
            "component",
            "rank AS component_rank",
            "correlation",
            "feature",
            f"{feature_rank} AS feature_rank",
            "loading",
        )
        .filter(F.col("feature_rank") <= k)
    )


def loading_panel(components: DataFrame, k: int = 14) -> DataFrame:
    """Return chart data for the top ``k`` features by absolute loading on either of the two top-ranked components."""
    pivoted_loadings = (
        _explode_loadings(components)
        .groupBy("feature", "position")
        .agg(
            *aliased_columns(
                first_component="max(component) FILTER (WHERE rank = 1)",
                first_loading="max(loading) FILTER (WHERE rank = 1)",
                second_component="max(component) FILTER (WHERE rank = 2)",
                second_loading="max(loading) FILTER (WHERE rank = 2)",
            )
        )
        .filter("second_component IS NOT NULL")
    )
    rank = aliased_columns(
        rank=_rank_by("greatest(abs(first_loading), abs(second_loading))", "position")
    )
    return (
        pivoted_loadings.select(*rank, "*").filter(F.col("rank") <= k).drop("position")
    )


def feature_importance(
    components: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Rank features by the sum of their absolute loadings, weighted by each component's absolute correlation.

    Every feature gets a row; its importance is null if no correlation is defined.
    """
    all_features = components.sparkSession.range(1, numPartitions=1).selectExpr(
        f"posexplode({array_of(map(repr, features))}) AS (position, feature)"
    )
    return (
        _explode_loadings(components)
        .unionByName(all_features, allowMissingColumns=True)
        .coalesce(1)
        .groupBy("feature", "position")
        .agg(*aliased_columns(importance="sum(abs(loading * correlation))"))
        .select(
            "feature",
            "importance",
            *aliased_columns(rank=_rank_by("importance", "position")),
        )
    )
