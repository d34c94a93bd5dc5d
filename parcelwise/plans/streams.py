"""Streaming jobs that use an input table's files as their source.

Each job processes the available files and returns its cumulative result. Rerunning it with the same
``output_dir`` processes only new files. If ``every`` is set to a trigger interval such as '1 minute',
the job runs until it is stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.model_store import load_model, load_servable_runs
from parcelwise.operators.scoring import TOP_FEATURE_NAMES
from parcelwise.sources.scratch import create_scratch_folder
from parcelwise.sources.tables import read_table, read_tables
from parcelwise.streaming import requests, reviews, sellers
from parcelwise.streaming.runner import stream_table


def score_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score a stream of prediction requests, processing each exactly once."""
    model = load_model(spark, data_dir, model_dir)
    stream_dir = output_dir or create_scratch_folder(spark, "stream")
    request_stream = stream_table(spark, data_dir, "scoring_requests")
    requests.start_scoring(request_stream, model, stream_dir, every).awaitTermination()
    return requests.read_responses(spark, stream_dir).selectExpr(
        "request_id",
        "received_at",
        "status",
        "prediction_delivery_days",
        f"{TOP_FEATURE_NAMES} AS top_features",
        "violations",
    )


def score_stream_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score requests while reload commands switch the serving model without a restart."""

    def read_control_tables() -> tuple[DataFrame, DataFrame]:
        return load_servable_runs(spark, data_dir, model_dir), read_table(
            spark, data_dir, "model_reloads"
        )

    default_run = load_model(spark, data_dir, model_dir).run_name
    stream_dir = output_dir or create_scratch_folder(spark, "stream")
    request_stream = stream_table(spark, data_dir, "scoring_requests")
    query = requests.start_scoring_with_reloads(
        request_stream, read_control_tables, default_run, stream_dir, every
    )
    query.awaitTermination()
    return requests.read_reload_responses(spark, stream_dir)


def stream_daily_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the daily counts of scored and rejected requests and the mean prediction."""
    model = load_model(spark, data_dir, model_dir)
    stream_dir = output_dir or create_scratch_folder(spark, "stream")
    request_stream = stream_table(spark, data_dir, "scoring_requests")
    requests.start_daily_counts(
        request_stream, model, stream_dir, every
    ).awaitTermination()
    return requests.read_daily_counts(spark, stream_dir)


def stream_seller_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each seller's mean delivery time and late rate as order items arrive."""
    orders = read_table(spark, data_dir, "market_orders")
    stream_dir = output_dir or create_scratch_folder(spark, "stream")
    item_stream = stream_table(spark, data_dir, "order_items")
    sellers.start_seller_history(
        item_stream, orders, stream_dir, every
    ).awaitTermination()
    return sellers.read_seller_history(spark, stream_dir)


def stream_state_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update review metrics per customer state as reviews arrive."""
    orders, customers = read_tables(spark, data_dir, "market_orders", "customers")
    stream_dir = output_dir or create_scratch_folder(spark, "stream")
    review_stream = stream_table(spark, data_dir, "order_reviews")
    reviews.start_state_reviews(
        review_stream, orders, customers, stream_dir, every
    ).awaitTermination()
    return reviews.read_state_reviews(spark, stream_dir)
