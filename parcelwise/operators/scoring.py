"""Predict delivery days for requests and compute feature attributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.feature_spec import FEATURES
from parcelwise.functions.numeric import clamp
from parcelwise.functions.sql import array_of, double, column_name_at, aliased_columns
from parcelwise.functions.temporal import period_start
from parcelwise.models.delivery_model import DeliveryModel
from parcelwise.models.inference import explain_prediction
from parcelwise.operators.requests import IS_VALID

TOP_FEATURES = 5
RESPONSE_PLACES = 4
# Values more than this many standard deviations from the training mean count as outliers.
OUTLIER_Z_THRESHOLD = 3
TOP_FEATURE_NAMES = "array_join(top_contributing_features.feature, ',')"


def _with_explanation(
    requests_df: DataFrame, model: DeliveryModel, top_k: int
) -> DataFrame:
    return requests_df.withColumn("why", explain_prediction(model, "features", top_k))


def served_prediction_expr(output_expr: str, model: DeliveryModel) -> str:
    """Build a SQL expression that clips the raw output to the model's bounds and rounds it half-even."""
    return f"bround({clamp(output_expr, model.clip)}, {RESPONSE_PLACES})"


def build_responses(
    requests_df: DataFrame, model: DeliveryModel, top_k: int = TOP_FEATURES
) -> DataFrame:
    """Score a batch or stream of requests, replacing ``features`` with the response columns.

    Adds ``prediction_delivery_days`` and ``top_contributing_features``, the ``top_k`` pairs of
    ``feature`` and ``contribution`` by absolute contribution. A contribution is the feature's
    standardised value times the gradient of the unclipped output with respect to that value.
    """
    top_features_expr = array_of(
        f"struct({column_name_at(FEATURES, index)} AS feature,"
        f" bround(why.scaled[{index}] * why.gradient[{index}], {RESPONSE_PLACES}) AS contribution)"
        for index in (f"why.leaders[{rank}]" for rank in range(top_k))
    )
    response_cols = aliased_columns(
        prediction_delivery_days=served_prediction_expr("why.output", model),
        top_contributing_features=top_features_expr,
    )
    return (
        _with_explanation(requests_df, model, top_k)
        .select("*", *response_cols)
        .drop("features", "why")
    )


def answer(checked_df: DataFrame, model: DeliveryModel) -> DataFrame:
    """Apply :func:`build_responses` to all requests, with null response columns for rejected ones."""
    responses_df = build_responses(checked_df, model)
    masked_cols = {
        column: F.expr(f"if({IS_VALID}, {column}, NULL)")
        for column in ("prediction_delivery_days", "top_contributing_features")
    }
    return responses_df.withColumns(masked_cols)


def response_bodies(responses_df: DataFrame) -> DataFrame:
    """Serialise each response to JSON. Rejected requests list their violations under ``detail``."""
    success_expr = (
        "to_json(struct(prediction_delivery_days, top_contributing_features))"
    )
    error_expr = "to_json(struct(split(violations, ',') AS detail))"
    return responses_df.select(
        "request_id",
        *aliased_columns(
            is_valid=IS_VALID,
            response_body=f"if({IS_VALID}, {success_expr}, {error_expr})",
        ),
    )


def ranked_contributions(responses_df: DataFrame) -> DataFrame:
    """Explode each response into one row per top contributing feature, with a one-based ``rank``."""
    exploded_df = responses_df.selectExpr(
        "request_id", "posexplode_outer(top_contributing_features) AS (index, top)"
    )
    return exploded_df.selectExpr(
        "request_id", "index + 1 AS rank", "top.feature", "top.contribution"
    )


def _contributions(valid_df: DataFrame, model: DeliveryModel) -> DataFrame:
    return (
        _with_explanation(valid_df, model, TOP_FEATURES)
        .selectExpr(
            "request_id",
            "why",
            "posexplode_outer(why.scaled) AS (position, scaled_value)",
        )
        .selectExpr(
            "request_id",
            "position",
            "scaled_value",
            "why.gradient[position] AS gradient",
            "why.gradient[position] * scaled_value AS contribution",
            "array_position(why.leaders, position) AS rank",
        )
    )


def attributions(valid_df: DataFrame, model: DeliveryModel) -> DataFrame:
    """Return the standardised value, gradient and unrounded contribution for each request and feature."""
    feature_name = aliased_columns(feature=column_name_at(FEATURES, "position"))
    return _contributions(valid_df, model).select(
        "request_id", *feature_name, "scaled_value", "gradient", "contribution"
    )


def attribution_summary(valid_df: DataFrame, model: DeliveryModel) -> DataFrame:
    """Return each feature's mean contribution over all requests and how often it is a top contributor."""
    return (
        _contributions(valid_df, model)
        .groupBy("position")
        .agg(
            *aliased_columns(
                feature=column_name_at(FEATURES, "position"),
                n_requests="count(*)",
                mean_contribution="avg(contribution)",
                mean_abs_contribution="avg(abs(contribution))",
                n_top5="count_if(rank > 0)",
                n_top1="count_if(rank = 1)",
            )
        )
        .drop("position")
    )


def input_drift(valid_df: DataFrame, model: DeliveryModel) -> DataFrame:
    """Compute drift metrics per month and feature from request values standardised with the model's scaler.

    On the data the scaler was fitted to, ``mean_shift`` is 0 and ``spread_ratio`` is 1.
    """
    mean_expr, scale_expr = (
        array_of(map(double, values))
        for values in (model.scaler_mean, model.scaler_scale)
    )
    model_features_expr = array_of(
        f"features[{FEATURES.index(name)}]" for name in model.feature_cols
    )
    return (
        valid_df.selectExpr(
            "received_at", f"posexplode({model_features_expr}) AS (position, value)"
        )
        .select(
            "*",
            *aliased_columns(
                scaled=f"(value - {mean_expr}[position]) / {scale_expr}[position]"
            ),
        )
        .groupBy(
            *aliased_columns(request_month=period_start("received_at", "month")),
            "position",
        )
        .agg(
            *aliased_columns(
                feature=column_name_at(model.feature_cols, "position"),
                n_requests="count(*)",
                mean_shift="avg(scaled)",
                spread_ratio="stddev_pop(scaled)",
                n_unusual=f"count_if(abs(scaled) > {OUTLIER_Z_THRESHOLD})",
            )
        )
        .drop("position")
    )
