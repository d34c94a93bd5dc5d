"""Delivery date forecasts for open orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.feature_spec import FEATURES
from parcelwise.functions.numeric import clamp
from parcelwise.functions.sql import array_of, aliased_columns
from parcelwise.functions.temporal import date_after
from parcelwise.models.delivery_model import DeliveryModel
from parcelwise.models.inference import predict_from_raw
from parcelwise.operators.orders import APPROVED
from parcelwise.operators.preparation import FeatureEncoder
from parcelwise.operators.segments import by_dimension


def with_prediction(
    features: DataFrame,
    encoder: FeatureEncoder,
    model: DeliveryModel,
    output_column: str,
) -> DataFrame:
    """Add the clamped prediction as ``output_column``. Missing values are imputed for inference only."""
    return (
        encoder.transform(features.selectExpr("*", "struct(*) AS given"))
        .select(
            "given",
            *aliased_columns(
                features=array_of(f"double({feature})" for feature in FEATURES)
            ),
        )
        .withColumn("outputs", predict_from_raw([model], "features"))
        .selectExpr("given.*", f"{clamp('outputs[0]', model.clip)} AS {output_column}")
    )


def forecast_orders(
    features: DataFrame, encoder: FeatureEncoder, model: DeliveryModel
) -> DataFrame:
    """Return ``predicted_days``, the ``expected_by`` date and an ``at_risk`` flag for each open order.

    An order is at risk if it is predicted to take longer than its estimate. A missing estimate is
    imputed for inference only: it stays null in the output and the order is not flagged. The order's
    category, state and seller are kept for :func:`risk_by_segment`.
    """
    return with_prediction(features, encoder, model, "predicted_days").selectExpr(
        "order_id",
        "predicted_days",
        f"{date_after(APPROVED, 'predicted_days')} AS expected_by",
        "estimated_days",
        "coalesce(predicted_days > estimated_days, false) AS at_risk",
        "category_mode",
        "customer_state",
        "primary_seller_id",
    )


def risk_by_segment(forecasts: DataFrame) -> DataFrame:
    """Compute open and at-risk order counts and mean slack in days per category, state and seller."""
    return by_dimension(
        forecasts,
        {
            "category": "category_mode",
            "state": "customer_state",
            "seller": "primary_seller_id",
        },
        *aliased_columns(
            n_open="count(*)",
            n_at_risk="count_if(at_risk)",
            mean_margin_days="avg(estimated_days - predicted_days)",
        ),
    )
