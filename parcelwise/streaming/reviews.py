"""Incremental review metrics per customer state.

Only an order's highest score counts, so a later, higher review must retract the contribution of
the previous one. Each batch therefore rewrites the buckets of orders whose score increased and
applies only the delta to the per-state totals. Both tables are committed atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelwise.functions.sql import aliased_columns
from parcelwise.operators.orders import (
    MAX_BAD_REVIEW_SCORE,
    delivered_orders,
    order_scores,
    with_customer_state,
)
from parcelwise.sources.keyed import KeyedTable
from parcelwise.sources.scratch import cached
from parcelwise.streaming.runner import start_query
from parcelwise.streaming.sinks import (
    upsert_totals,
    make_idempotent_handler,
    get_output_folder,
)

_SCORE_SCHEMA = "order_id string, review_score int"
_TOTALS_SCHEMA = (
    "customer_state string, n_reviewed bigint, total_score bigint, n_bad bigint"
)


def _find_increased_scores(
    scores: DataFrame, previous_scores: DataFrame, order_states: DataFrame
) -> DataFrame:
    """Return known orders with a new or higher score, with their state and previous score (``earlier``), if any."""
    return (
        scores.join(order_states, "order_id")
        .join(
            previous_scores.withColumnRenamed("review_score", "earlier"),
            "order_id",
            "left",
        )
        .filter("earlier IS NULL OR review_score > earlier")
    )


def _state_increments(increased_scores: DataFrame) -> DataFrame:
    is_bad, was_bad = (
        f"{score} <= {MAX_BAD_REVIEW_SCORE}" for score in ("review_score", "earlier")
    )
    return increased_scores.groupBy("customer_state").agg(
        *aliased_columns(
            n_reviewed="count_if(earlier IS NULL)",
            total_score="sum(bigint(review_score) - coalesce(earlier, 0))",
            n_bad=f"count_if({is_bad}) - count_if({was_bad})",
        )
    )


def start_state_reviews(
    reviews: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges ``reviews`` of delivered orders into the stored per-state totals."""
    output = get_output_folder(reviews.sparkSession, folder)
    orders_with_state = with_customer_state(delivered_orders(orders), customers).filter(
        "customer_state IS NOT NULL"
    )
    order_states = KeyedTable.lookup(
        orders_with_state.select("order_id", "customer_state"), "order_id"
    )
    scores = KeyedTable(
        output, "order_scores", _SCORE_SCHEMA, "order_id", order_states.n_buckets
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_scores, states = (
            table.read(table.buckets_of(batch_df)) for table in (scores, order_states)
        )
        with cached(
            _find_increased_scores(order_scores(batch_df), previous_scores, states)
        ) as updates:
            affected_buckets = scores.buckets_of(updates)
            max_scores = order_scores(
                scores.read(affected_buckets).union(
                    updates.select("order_id", "review_score")
                )
            )
            stored_totals = output.read_or_empty("state_totals", _TOTALS_SCHEMA)
            totals = upsert_totals(
                stored_totals, _state_increments(updates), "customer_state"
            )
            scores.replace(affected_buckets, max_scores, batch_id, state_totals=totals)

    writer = reviews.select("order_id", "review_score").writeStream
    return start_query(
        writer.foreachBatch(make_idempotent_handler(output, process_batch)),
        folder,
        trigger_interval,
    )


def read_state_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the reviewed order count, mean score and bad review count for each customer state."""
    totals = get_output_folder(spark, folder).read_or_empty(
        "state_totals", _TOTALS_SCHEMA
    )
    return totals.selectExpr(
        "customer_state",
        "n_reviewed",
        "total_score / n_reviewed AS mean_review",
        "n_bad",
    )
