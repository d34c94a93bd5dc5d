"""Exactly-once scoring of a stream of prediction requests.

Duplicate requests can arrive arbitrarily late, so deduplication uses no watermark. Its state
contains only the request id and is evenly partitioned by it. State is stored off-heap in RocksDB
unless the session configures a different state store.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelwise.functions.numeric import safe_divide
from parcelwise.functions.sql import aliased_columns
from parcelwise.models.delivery_model import DeliveryModel
from parcelwise.models.inference import predict_from_raw
from parcelwise.operators.reloads import (
    RELOAD_RESPONSE_SCHEMA,
    failed_reloads,
    score_with_active_model,
)
from parcelwise.operators.requests import IS_VALID, check_requests, valid_requests
from parcelwise.operators.scoring import answer, served_prediction_expr
from parcelwise.session import STATE_STORE_DEFAULTS, apply_defaults
from parcelwise.streaming.runner import start_query
from parcelwise.streaming.sinks import (
    upsert_totals,
    append_to_log,
    make_idempotent_handler,
    read_log,
    get_output_folder,
)

_RESPONSE_SCHEMA = """request_id bigint, received_at timestamp_ntz, prediction_delivery_days double,
    top_contributing_features array<struct<feature: string, contribution: double>>,
    violations string, request_body string, status string"""
_DAILY_SCHEMA = (
    "request_date date, n_requests bigint, n_scored bigint, total_prediction double"
)


def deduplicate_request_stream(requests: DataFrame) -> DataFrame:
    """Deduplicate the stream by request id.

    Streaming deduplication has no map-side step, so a heavily retried request would cause skew in
    a single task. Duplicates within each Arrow batch are therefore dropped before the shuffle.
    """

    @F.arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        is_first = np.zeros(len(ids), bool)
        is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(is_first)

    apply_defaults(requests.sparkSession, STATE_STORE_DEFAULTS)
    return requests.filter(
        is_first_in_batch.asNondeterministic()("request_id")
    ).dropDuplicates(["request_id"])


def start_scoring(
    requests: DataFrame,
    model: DeliveryModel,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes a response or rejection for each request, partitioned by ``status``."""
    responses = answer(
        check_requests(deduplicate_request_stream(requests)), model
    ).select("*", *aliased_columns(status=f"if({IS_VALID}, 'scored', 'rejected')"))
    writer = responses.writeStream.format("parquet").partitionBy("status")
    return start_query(
        writer.option("path", f"{folder}/answers"), folder, trigger_interval
    )


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses committed by :func:`start_scoring`."""
    return spark.read.schema(_RESPONSE_SCHEMA).parquet(f"{folder}/answers")


def start_scoring_with_reloads(
    requests: DataFrame,
    read_control_tables: Callable[[], tuple[DataFrame, DataFrame]],
    initial_run: str,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that scores each valid request with the model that was active when it was received.

    ``read_control_tables`` returns the stored runs and the reload commands. It is called for every
    micro-batch, so new models and commands take effect without a restart. ``initial_run`` is active until
    the first reload. Each version appends to the ``responses`` log and stores a snapshot of ``failed_reloads``.
    """
    output = get_output_folder(requests.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        runs, reloads = read_control_tables()
        responses = score_with_active_model(batch_df, runs, reloads, initial_run)
        append_to_log(
            output,
            "responses",
            responses,
            batch_id,
            {"failed_reloads": failed_reloads(reloads, runs)},
        )

    valid_df = valid_requests(check_requests(deduplicate_request_stream(requests)))
    return start_query(
        valid_df.writeStream.foreachBatch(
            make_idempotent_handler(output, process_batch)
        ),
        folder,
        trigger_interval,
    )


def read_reload_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read the responses committed by :func:`start_scoring_with_reloads`."""
    return read_log(
        get_output_folder(spark, folder), "responses", RELOAD_RESPONSE_SCHEMA
    )


def start_daily_counts(
    requests: DataFrame,
    model: DeliveryModel,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains daily request counts and prediction sums. Late data is never dropped."""
    output = get_output_folder(requests.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            batch_df.withColumn("outputs", predict_from_raw([model], "features"))
            .groupBy(*aliased_columns(request_date="date(received_at)"))
            .agg(
                *aliased_columns(
                    n_requests="count(*)",
                    n_scored=f"count_if({IS_VALID})",
                    total_prediction=f"sum(if({IS_VALID}, {served_prediction_expr('outputs[0]', model)}, 0))",
                )
            )
        )
        stored_totals = output.read_or_empty("daily_scoring", _DAILY_SCHEMA)
        output.publish(
            {"daily_scoring": upsert_totals(stored_totals, increments, "request_date")},
            batch_id,
        )
        output.drop_own_superseded()

    checked_df = check_requests(deduplicate_request_stream(requests))
    return start_query(
        checked_df.writeStream.foreachBatch(
            make_idempotent_handler(output, process_batch)
        ),
        folder,
        trigger_interval,
    )


def read_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total, scored and rejected request counts and the mean prediction for each date."""
    totals = get_output_folder(spark, folder).read_or_empty(
        "daily_scoring", _DAILY_SCHEMA
    )
    return totals.selectExpr(
        "request_date",
        "n_requests",
        "n_scored",
        "n_requests - n_scored AS n_rejected",
        f"{safe_divide('total_prediction', 'n_scored')} AS mean_prediction",
    )
