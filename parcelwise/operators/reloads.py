"""Resolve the active model for each request from the history of reload commands."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.sql import aliased_columns
from parcelwise.models.delivery_model import (
    SERVING_PREFERENCE,
    DeliveryModel,
    select_model,
)
from parcelwise.models.inference import predict_by_run_name
from parcelwise.operators.model_runs import map_model_batches
from parcelwise.operators.running import running_aggregate
from parcelwise.operators.scoring import served_prediction_expr
from parcelwise.sources.tables import build_arrow_table

RELOAD_RESPONSE_SCHEMA = "request_id bigint, run_name string, reload_id bigint, prediction_delivery_days double"
# Maximum number of reloads for an inline binary search; longer schedules require shuffling the requests.
SHORT_SCHEDULE = 200


def _fill_default_run_name(reloads_df: DataFrame) -> DataFrame:
    return reloads_df.fillna({"run_name": SERVING_PREFERENCE[0]})


def failed_reloads(reloads_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return reloads whose run name has no exact match in ``runs_df``. These leave the active model unchanged."""
    return (
        _fill_default_run_name(reloads_df)
        .join(runs_df, "run_name", "left_anti")
        .select(*reloads_df.columns)
    )


def successful_reloads(reloads_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Return reloads that match a stored run. A null run name defaults to the most preferred run."""
    return _fill_default_run_name(reloads_df).join(runs_df, "run_name", "left_semi")


def _binary_search_expr(timestamps: Sequence[datetime], offset: int = 0) -> str:
    """Build a SQL binary search that counts the sorted ``timestamps`` at or before ``received_at``."""
    if not timestamps:
        return str(offset)
    mid = len(timestamps) // 2
    left_expr = _binary_search_expr(timestamps[:mid], offset)
    right_expr = _binary_search_expr(timestamps[mid + 1 :], offset + mid + 1)
    return f"if(received_at < TIMESTAMP_NTZ '{timestamps[mid]}', {left_expr}, {right_expr})"


def with_active_reload(
    requests_df: DataFrame, successful_reloads_df: DataFrame
) -> DataFrame:
    """As-of join each request to the latest reload at or before its ``received_at``.

    Adds ``reload_id`` and ``run_name``, both null before the first reload. Timestamp ties are broken
    by the highest ``reload_id``.
    """
    schedule_df = successful_reloads_df.select("requested_at", "reload_id", "run_name")
    commands = sorted(schedule_df.take(SHORT_SCHEDULE + 1))
    if len(commands) <= SHORT_SCHEDULE:
        lookup_rows = (
            {**command.asDict(), "n_passed": n} for n, command in enumerate(commands, 1)
        )
        lookup_df = requests_df.sparkSession.createDataFrame(
            build_arrow_table(
                lookup_rows, "n_passed int, reload_id bigint, run_name string"
            )
        )
        join_key_cols = aliased_columns(
            n_passed=_binary_search_expr([command.requested_at for command in commands])
        )
        keyed_df = requests_df.select("*", *join_key_cols)
        return keyed_df.join(F.broadcast(lookup_df), "n_passed", "left").drop(
            "n_passed"
        )

    timeline_df = requests_df.selectExpr("*", "received_at AS moment").unionByName(
        schedule_df.selectExpr(
            "struct(*) AS reload", "requested_at AS moment", "reload_id"
        ),
        allowMissingColumns=True,
    )
    # Reloads have a null request_id, so they sort before requests with the same timestamp.
    sort_cols = ["moment", "request_id", "reload_id"]
    assigned_df = running_aggregate(
        timeline_df, [], sort_cols, ["reload"], "max"
    ).filter("request_id IS NOT NULL")
    return assigned_df.select(
        *requests_df.columns, "reload.reload_id", "reload.run_name"
    )


def score_with_active_model(
    valid_df: DataFrame, runs_df: DataFrame, reloads_df: DataFrame, initial_run: str
) -> DataFrame:
    """Score each request with the model active when it was received, or ``initial_run`` before any reload.

    The model is selected by event time, so the result does not depend on processing time. Raises an
    error if ``initial_run`` is not in ``runs_df``. Other runs are loaded only if a reload references them.
    """
    successful_reloads_df = successful_reloads(reloads_df, runs_df)
    assigned_df = with_active_reload(valid_df, successful_reloads_df).withColumn(
        "run_name",
        F.coalesce("run_name", F.lit(select_model(runs_df, initial_run).run_name)),
    )

    def score_batch(models: Sequence[DeliveryModel]) -> DataFrame:
        run_name = F.col("run_name")
        predictions = [
            F.when(
                run_name == model.run_name,
                F.expr(served_prediction_expr("output", model)),
            )
            for model in models
        ]
        return (
            assigned_df.filter(run_name.isin([model.run_name for model in models]))
            .withColumn("output", predict_by_run_name(models, "run_name", "features"))
            .withColumn("prediction_delivery_days", F.coalesce(*predictions))
            .select("request_id", "run_name", "reload_id", "prediction_delivery_days")
        )

    is_initial = F.col("run_name") == initial_run
    required_runs_df = runs_df.filter(is_initial).union(
        runs_df.filter(~is_initial).join(
            _fill_default_run_name(reloads_df), "run_name", "left_semi"
        )
    )
    return map_model_batches(
        required_runs_df.coalesce(1), score_batch, RELOAD_RESPONSE_SCHEMA
    )


def reload_outcomes(
    requests_df: DataFrame, runs_df: DataFrame, reloads_df: DataFrame
) -> DataFrame:
    """Return each reload with a ``succeeded`` flag and the ``n_requests`` received while it was active."""
    successful_reloads_df = successful_reloads(reloads_df, runs_df)
    assigned_df = with_active_reload(requests_df, successful_reloads_df)
    request_counts_df = assigned_df.groupBy("reload_id").agg(
        *aliased_columns(n_requests="count(*)")
    )
    return (
        reloads_df.join(
            successful_reloads_df.selectExpr("reload_id", "true AS succeeded"),
            "reload_id",
            "left",
        )
        .join(request_counts_df, "reload_id", "left")
        .fillna({"succeeded": False, "n_requests": 0})
    )
