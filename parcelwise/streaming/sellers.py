"""Incremental delivery history per seller, computed from a stream of order items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelwise.operators.orders import model_cohort
from parcelwise.operators.seller_history import (
    delivery_totals,
    seller_features_from_totals,
)
from parcelwise.sources.keyed import KeyedTable
from parcelwise.sources.scratch import cached
from parcelwise.streaming.runner import start_query
from parcelwise.streaming.sinks import (
    upsert_totals,
    make_idempotent_handler,
    get_output_folder,
)

_TOTALS_SCHEMA = "seller_id string, n_item_rows bigint, total_delivery_days double, n_late_rows bigint"


def start_seller_history(
    items: DataFrame,
    orders: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that merges each micro-batch of ``items`` into the stored per-seller totals.

    All state is in the stored table. The query itself is stateless, so adaptive query execution can
    plan each batch's join, and the sums match the batch job's. Each batch reads only the cohort buckets
    containing its orders and rewrites only the totals buckets containing its sellers.
    """
    output = get_output_folder(items.sparkSession, folder)
    cohort = KeyedTable.lookup(
        model_cohort(orders).select("order_id", "delivery_days", "is_late"), "order_id"
    )
    totals = KeyedTable(
        output, "seller_totals", _TOTALS_SCHEMA, "seller_id", cohort.n_buckets
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            delivery_totals(cohort.read(cohort.buckets_of(batch_df)), batch_df)
        ) as increments:
            affected_buckets = totals.buckets_of(increments)
            totals.replace(
                affected_buckets,
                upsert_totals(totals.read(affected_buckets), increments, "seller_id"),
                batch_id,
            )

    writer = items.select("order_id", "seller_id").writeStream
    return start_query(
        writer.foreachBatch(make_idempotent_handler(output, process_batch)),
        folder,
        trigger_interval,
    )


def read_seller_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each seller's mean delivery time and late rate over the item rows processed so far."""
    totals = KeyedTable(
        get_output_folder(spark, folder), "seller_totals", _TOTALS_SCHEMA, "seller_id"
    ).read()
    return seller_features_from_totals(totals, "seller_id")
