"""Evaluate model predictions on held-out orders, with the platform's delivery estimate as the baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from parcelwise.functions.numeric import clamp, safe_divide
from parcelwise.functions.sql import array_of, double, aliased_columns
from parcelwise.models.delivery_model import DeliveryModel
from parcelwise.models.inference import predict_from_scaled
from parcelwise.operators.quantiles import WHOLE_TABLE, exact_quantiles
from parcelwise.operators.segments import by_dimension
from parcelwise.operators.splitting import IS_TEST, IS_TRAIN, IS_VAL
from parcelwise.sources.scratch import materialize

# Maps each source of delivery estimates to the column holding its estimate in days.
DELIVERY_ESTIMATE_COLUMNS = {"platform": "estimated_days", "model": "predicted_days"}


def predict_prepared(prepared_orders: DataFrame, model: DeliveryModel) -> DataFrame:
    """Return unclamped ``actual_days``, clamped ``predicted_days`` and ``estimated_days`` per prepared order.

    The features are already standardised, so the model's stored scaler is not used. ``split`` and ``raw``
    are passed through.
    """
    return prepared_orders.withColumn(
        "outputs", predict_from_scaled([model])
    ).selectExpr(
        "order_id",
        "split",
        "raw.delivery_days AS actual_days",
        f"{clamp('outputs[0]', model.clip)} AS predicted_days",
        "raw.estimated_days",
        "raw",
    )


def regression_errors() -> list[Column]:
    """Return count, MSE and MAE aggregates of the error that training minimises: unclamped ``output - target``."""
    return aliased_columns(
        n_rows="count(*)",
        mse="avg((output - target) * (output - target))",
        mae="avg(abs(output - target))",
    )


def _absolute_errors() -> list[Column]:
    return aliased_columns(
        mae_model="avg(abs(predicted_days - actual_days))",
        mae_estimate="avg(abs(estimated_days - actual_days))",
    )


def compare_mae_to_estimate(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error, in days, of the model and of the platform's estimate."""
    return predictions.agg(*aliased_columns(n_test="count(*)"), *_absolute_errors())


def errors_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute model MAE, platform MAE and model bias per customer state and per main category."""
    return by_dimension(
        predictions,
        {"state": "raw.customer_state", "category": "raw.category_mode"},
        *aliased_columns(n_orders="count(*)"),
        *_absolute_errors(),
        *aliased_columns(bias_days="avg(predicted_days - actual_days)"),
    )


def backtest_delivery_estimates(predictions: DataFrame) -> DataFrame:
    """Return the mean estimate, late rate and mean days late and early per :data:`DELIVERY_ESTIMATE_COLUMNS` entry."""
    metrics_expr = array_of(
        f"""struct(
            '{source}' AS promise,
            count(*) AS n_orders,
            count_if(actual_days > {estimate_col}) AS n_late,
            {safe_divide(f'count_if(actual_days > {estimate_col})', 'count(*)')} AS late_rate,
            avg({estimate_col}) AS mean_promised_days,
            avg(actual_days - {estimate_col}) FILTER (WHERE actual_days > {estimate_col}) AS mean_days_late,
            avg({estimate_col} - actual_days) FILTER (WHERE actual_days <= {estimate_col}) AS mean_days_early)"""
        for source, estimate_col in DELIVERY_ESTIMATE_COLUMNS.items()
    )
    return predictions.agg(*aliased_columns(outcomes=metrics_expr)).selectExpr(
        "inline(outcomes)"
    )


def promise_margins(
    predictions: DataFrame, on_time_targets: Sequence[float]
) -> DataFrame:
    """Calibrate the days to add to predictions for each target on-time rate, and evaluate on the test split.

    Each margin is the corresponding quantile of the validation residuals, so the test split gives an
    unbiased evaluation. Returns no rows if the validation split is empty.
    """
    residuals = predictions.filter(f"NOT {IS_TRAIN}").selectExpr(
        "split",
        "predicted_days",
        "estimated_days",
        "actual_days - predicted_days AS overrun",
    )
    held_out = materialize(residuals, "overruns")
    quantiles = exact_quantiles(held_out.filter(IS_VAL), ["overrun"], on_time_targets)
    margins = (
        quantiles[WHOLE_TABLE, "overrun"].values
        if quantiles
        else [None] * len(on_time_targets)
    )
    margins_expr = array_of(
        f"struct({double(target)} AS target_on_time_rate, {double(margin)} AS margin_days)"
        for target, margin in zip(on_time_targets, margins)
    )
    return (
        held_out.selectExpr("*", f"inline({margins_expr})")
        .filter(f"{IS_TEST} AND margin_days IS NOT NULL")
        .groupBy("target_on_time_rate", "margin_days")
        .agg(
            *aliased_columns(
                n_orders="count(*)",
                on_time_rate="avg(int(overrun <= margin_days))",
                mean_promised_days="avg(predicted_days + margin_days)",
                mean_days_saved="avg(estimated_days - predicted_days - margin_days)",
            )
        )
    )
