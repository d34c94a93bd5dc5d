"""Logistic regression models for order risk and reviews, fitted with MLlib.

The solver is iteratively reweighted least squares (IRLS), which needs only a few passes over
the data and converges tightly enough to give reproducible probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.feature_spec import CATEGORICAL_SOURCE_COLUMNS, NUMERIC_FEATURES
from parcelwise.functions.numeric import is_finite
from parcelwise.functions.sql import (
    array_of,
    double,
    aliased_columns,
    timestamp_literal,
)
from parcelwise.functions.temporal import days_between
from parcelwise.operators.orders import APPROVED, MAX_BAD_REVIEW_SCORE, order_scores
from parcelwise.operators.quantiles import stack_columns
from parcelwise.operators.segments import BEST_SCORE
from parcelwise.operators.splitting import IS_TRAIN, assign_split
from parcelwise.session import concurrently
from parcelwise.sources.scratch import cached, materialize

# Columns that are target-encoded using the training split. Null is treated as its own category.
GROUPED_COLUMNS = (*CATEGORICAL_SOURCE_COLUMNS.values(), "purchase_month")
# Prior strength, in rows, used to shrink target encodings and coefficients towards zero.
SMOOTHING_WEIGHT = 100
# Clip z-scores: prices, weights and basket sizes have long tails that would dominate a linear model.
MAX_Z_SCORE = 4

_POST_DELIVERY_FEATURES = (*NUMERIC_FEATURES, "delivery_days", "is_late", "days_late")


@dataclass(frozen=True)
class TargetEncoding:
    """A materialized ``table`` of category effects, and the ``GROUPED_COLUMNS`` positions whose effects vary."""

    table: DataFrame | None = None
    positions: Sequence[int] = ()

    @property
    def inputs(self) -> list[str]:
        """SQL expressions for the encoded features of :meth:`joined` rows. Unseen categories map to 0."""
        return [f"coalesce(effect_{position}, 0)" for position in self.positions]

    def joined(self, df: DataFrame) -> DataFrame:
        """Left-join the effects onto ``df``. Spark knows the table's size and broadcasts it only if it fits."""
        for position in self.positions:
            effects = self.table.filter(f"position = {position}").selectExpr(
                "value", f"effect AS effect_{position}"
            )
            df = df.join(
                effects,
                F.expr(f"value <=> string({GROUPED_COLUMNS[position]})"),
                "left",
            ).drop("value")
        return df


@dataclass(frozen=True)
class LogisticModel:
    """A fitted model, stored as a ``probability`` SQL expression over rows joined to its ``effects``."""

    probability: str
    effects: TargetEncoding = TargetEncoding()

    def apply(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column to ``df``."""
        return self.effects.joined(df).select(
            *df.columns, *aliased_columns(probability=self.probability)
        )


def _standardized_input_exprs(examples: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return a clipped z-score SQL expression for each non-constant column. Nulls are imputed with the mean."""
    stats_df = (
        stack_columns(examples, columns)
        .filter(is_finite("value"))
        .groupBy("position")
        .agg(
            *aliased_columns(
                mean="avg(value)",
                deviation="stddev_pop(value)",
                varies="min(value) < max(value)",
            )
        )
        .filter("varies")
    )
    input_exprs = []
    for position, mean, stddev, _ in sorted(stats_df.collect()):
        z_score = f"({columns[position]} - {double(mean)}) * {double(1 / stddev)}"
        clipped = f"least(greatest({z_score}, -{MAX_Z_SCORE}), {MAX_Z_SCORE})"
        input_exprs.append(f"if({columns[position]} IS NULL, 0, {clipped})")
    return input_exprs


def fit_target_encoding(
    examples: DataFrame, label_col: str, rate: float
) -> TargetEncoding:
    """Encode each category in ``GROUPED_COLUMNS`` as its approximate log-odds shift from the base ``rate``."""
    values = array_of(f"string({column})" for column in GROUPED_COLUMNS)
    residual = f"(sum({label_col}) - count(*) * {double(rate)})"
    effects = (
        examples.selectExpr(label_col, f"posexplode({values}) AS (position, value)")
        .groupBy("position", "value")
        .agg(
            *aliased_columns(
                effect=f"{residual} / (count(*) + {SMOOTHING_WEIGHT}) / {double(rate * (1 - rate))}"
            )
        )
    )
    table = materialize(effects, "effects")
    non_constant = (
        table.groupBy("position")
        .agg(*aliased_columns(varies="min(effect) < max(effect)"))
        .filter("varies")
    )
    return TargetEncoding(table, sorted(row.position for row in non_constant.collect()))


def fit_logistic(
    examples: DataFrame, label_col: str, numeric_cols: Sequence[str]
) -> LogisticModel:
    """Fit a logistic regression on a materialized table. ``label_col`` is binary or a fraction in [0, 1].

    If the labels are all 0 or all 1, or no feature varies, predict the Laplace-smoothed base rate.
    """
    n_rows, label_sum = examples.selectExpr(
        "count(*)", f"coalesce(sum({label_col}), 0)"
    ).first()
    input_exprs = []
    if 0 < label_sum < n_rows:
        # Exclude constant features: even one makes MLlib fall back from its exact solver to an approximate one.
        numeric_exprs, encoding = concurrently(
            examples.sparkSession,
            lambda: _standardized_input_exprs(examples, numeric_cols),
            lambda: fit_target_encoding(examples, label_col, label_sum / n_rows),
        )
        input_exprs = numeric_exprs + encoding.inputs
    if not input_exprs:
        return LogisticModel(double((label_sum + 1) / (n_rows + 2)))

    regression = GeneralizedLinearRegression(
        family="binomial", labelCol=label_col, regParam=SMOOTHING_WEIGHT / n_rows
    )
    feature_vector = array_to_vector(F.expr(array_of(input_exprs)))
    with cached(
        encoding.joined(examples).select(label_col, feature_vector.alias("features"))
    ) as train_df:
        model = regression.fit(train_df)
    terms = (
        f"{expr} * {double(weight)}"
        for expr, weight in zip(input_exprs, model.coefficients)
    )
    return LogisticModel(
        f"1 / (1 + exp(-({double(model.intercept)} + {' + '.join(terms)})))", encoding
    )


def _fit_on_train(
    df: DataFrame, label_col: str, numeric_cols: Sequence[str]
) -> LogisticModel:
    return fit_logistic(
        df.filter(f"{IS_TRAIN} AND {label_col} IS NOT NULL"), label_col, numeric_cols
    )


def late_delivery_risk(features: DataFrame) -> DataFrame:
    """Predict each order's ``late_probability``. ``features`` should include seller history as of approval."""
    split_df = assign_split(features)
    scored_df = _fit_on_train(split_df, "is_late", NUMERIC_FEATURES).apply(split_df)
    return scored_df.selectExpr(
        "order_id", "split", "is_late", "probability AS late_probability"
    )


def open_order_late_risk(cohort_and_open: DataFrame, as_of: datetime) -> DataFrame:
    """Score the orders that are open at ``as_of`` with the :func:`late_delivery_risk` model.

    Orders that have reached their estimated delivery time are flagged ``overdue`` and get probability 1.
    """
    split_df = assign_split(cohort_and_open, among="NOT is_open")
    is_overdue = f"coalesce(estimated_days <= {days_between(APPROVED, timestamp_literal(as_of))}, false)"
    scored_df = _fit_on_train(split_df, "is_late", NUMERIC_FEATURES).apply(
        split_df.filter("is_open")
    )
    risk_cols = aliased_columns(
        overdue=is_overdue, late_probability=f"if({is_overdue}, 1D, probability)"
    )
    return scored_df.select(
        "order_id", "primary_seller_id", "customer_state", *risk_cols
    )


def _predict_reviews(
    features: DataFrame, reviews: DataFrame, label_expr: str
) -> DataFrame:
    """Label orders with ``label_expr`` (SQL over ``review_score``), fit a model and add its ``probability``."""
    orders_with_scores = features.join(order_scores(reviews), "order_id", "left")
    derived_cols = aliased_columns(
        label=label_expr, days_late="greatest(delivery_days - estimated_days, 0)"
    )
    split_df = assign_split(orders_with_scores.select("*", *derived_cols))
    return _fit_on_train(split_df, "label", _POST_DELIVERY_FEATURES).apply(split_df)


def bad_review_risk(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Predict each order's ``bad_probability`` from its features and delivery outcome."""
    scored_df = _predict_reviews(
        features, reviews, f"int(review_score <= {MAX_BAD_REVIEW_SCORE})"
    )
    return scored_df.selectExpr(
        "order_id", "split", "label AS bad_review", "probability AS bad_probability"
    )


def expected_review_scores(features: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each order's ``predicted_score`` from a model fitted on review scores normalized to [0, 1].

    This keeps predictions within the valid range. Out-of-range scores are reported but excluded from training.
    """
    score_range = BEST_SCORE - 1
    normalized_score = f"if(review_score BETWEEN 1 AND {BEST_SCORE}, (review_score - 1) / {score_range}, NULL)"
    scored_df = _predict_reviews(features, reviews, normalized_score)
    return scored_df.selectExpr(
        "order_id",
        "split",
        "review_score",
        f"1 + {score_range} * probability AS predicted_score",
    )
