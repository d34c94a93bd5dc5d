"""Validate and score prediction requests, and forecast delivery dates for open orders.

Models are loaded from the ``model_runs`` input table, or from the model store in ``model_dir`` if
provided. The default model is used when ``run_name`` is omitted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.model_store import ModelStore, load_model, load_servable_runs
from parcelwise.operators import requests, scoring
from parcelwise.operators.features import cohort_and_open_features, open_order_features
from parcelwise.operators.model_runs import compare_to_serving_model
from parcelwise.operators.open_orders import forecast_orders, risk_by_segment
from parcelwise.operators.preparation import FeatureEncoder
from parcelwise.operators.reloads import reload_outcomes
from parcelwise.operators.splitting import IS_TRAIN, assign_split
from parcelwise.plans.features import read_feature_tables
from parcelwise.sources.published import publish
from parcelwise.sources.scratch import cached
from parcelwise.sources.tables import read_table, read_tables


def _read_checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_requests = read_table(spark, data_dir, "scoring_requests")
    return requests.check_requests(requests.deduplicate_requests(raw_requests))


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.valid_requests(_read_checked_requests(spark, data_dir))


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish valid and rejected requests as separate tables, and return each request's violations."""
    with cached(_read_checked_requests(spark, data_dir)) as checked_requests:
        tables = {
            "valid_requests": requests.feature_columns(
                requests.valid_requests(checked_requests)
            ),
            "rejected_requests": requests.rejected_requests(checked_requests),
        }
        published = publish(spark, output_dir, tables)
    return requests.validation_summary(*map(published.read, tables))


def request_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by field and violation type, and report when each was first seen."""
    return requests.violation_counts(_read_checked_requests(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid requests as a typed table of model features."""
    return requests.feature_columns(_read_valid_requests(spark, data_dir))


def score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Publish ``responses`` and ``rejected_requests``; return each prediction and its top contributing features."""
    model = load_model(spark, data_dir, model_dir, run_name)
    with cached(_read_checked_requests(spark, data_dir)) as checked_requests:
        responses = scoring.build_responses(
            requests.valid_requests(checked_requests), model
        )
        tables = {
            "responses": responses.withColumn("run_name", F.lit(model.run_name)),
            "rejected_requests": requests.rejected_requests(checked_requests),
        }
        published = publish(spark, output_dir, tables)
    return published.read("responses").selectExpr(
        "request_id",
        "run_name",
        "prediction_delivery_days",
        f"{scoring.TOP_FEATURE_NAMES} AS top_features",
        "top_contributing_features[0].contribution AS top_contribution",
    )


def response_json(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the JSON response body for each request."""
    model = load_model(spark, data_dir, model_dir)
    return scoring.response_bodies(
        scoring.answer(_read_checked_requests(spark, data_dir), model)
    )


def top_contributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the five most influential features for each prediction, with their signed contributions."""
    model = load_model(spark, data_dir, model_dir)
    return scoring.ranked_contributions(
        scoring.build_responses(_read_valid_requests(spark, data_dir), model)
    )


def feature_attribution(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the contribution of every feature to every prediction."""
    model = load_model(spark, data_dir, model_dir)
    return scoring.attributions(_read_valid_requests(spark, data_dir), model)


def attribution_summary(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Summarize feature importance across all served predictions."""
    model = load_model(spark, data_dir, model_dir)
    return scoring.attribution_summary(_read_valid_requests(spark, data_dir), model)


def model_swap_impact(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure how much predictions would change if each stored model replaced the serving model."""
    runs = load_servable_runs(spark, data_dir, model_dir)
    return compare_to_serving_model(
        runs,
        _read_valid_requests(spark, data_dir),
        serving=load_model(spark, data_dir, model_dir),
    )


def reload_audit(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Report failed reload commands and count the requests received while each successful reload was active."""
    raw_requests, reloads = read_tables(
        spark, data_dir, "scoring_requests", "model_reloads"
    )
    deduped_requests = requests.deduplicate_requests(raw_requests.drop("request_body"))
    return reload_outcomes(
        deduped_requests, load_servable_runs(spark, data_dir, model_dir), reloads
    )


def request_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Measure the monthly drift of each request feature relative to the model's training data."""
    return scoring.input_drift(
        _read_valid_requests(spark, data_dir), load_model(spark, data_dir, model_dir)
    )


def _build_forecasts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    run_name: str | None = None,
) -> DataFrame:
    model = load_model(spark, data_dir, model_dir, run_name)
    tables = read_feature_tables(spark, data_dir)
    encoder = ModelStore(spark, model_dir).load_encoder(model) if model_dir else None
    if encoder is None:
        # The model has no saved encoder, so fit category codes and medians on the current train split.
        split_df = assign_split(cohort_and_open_features(tables), among="NOT is_open")
        return forecast_orders(
            split_df.filter("is_open"),
            FeatureEncoder.fit(split_df.filter(IS_TRAIN)),
            model,
        )
    if model.recipe.history == "as_of":
        return forecast_orders(
            cohort_and_open_features(tables, "as_of").filter("is_open"), encoder, model
        )
    return forecast_orders(open_order_features(tables), encoder, model)


def score_open_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    run_name: str | None = None,
) -> DataFrame:
    """Publish and return ``expected_by``: the predicted delivery time and date for each open order."""
    forecasts = _build_forecasts(spark, data_dir, model_dir, run_name).select(
        "order_id", "predicted_days", "expected_by", "estimated_days", "at_risk"
    )
    return publish(spark, output_dir, {"expected_by": forecasts}).read("expected_by")


def at_risk_order_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Summarize open orders predicted to miss their delivery estimate by category, state and seller."""
    return risk_by_segment(_build_forecasts(spark, data_dir, model_dir))
