"""Upsert exported records into the stored order table, keeping each order's latest state.

Each stored row tracks its source record and is only replaced by a newer one. The upsert is therefore
idempotent, and exports can be applied in any order and in any batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.functions.sql import aliased_columns
from parcelwise.sources.schemas import SCHEMAS, to_ddl

ORDER_COLUMNS = tuple(SCHEMAS["market_orders"])
_SOURCE = "struct<exported_at: timestamp_ntz, file_id: bigint, record_number: int>"
STORED_SCHEMA = f"{to_ddl(SCHEMAS['market_orders'])}, source {_SOURCE}, change string"


def build_initial_table(orders: DataFrame) -> DataFrame:
    """Convert an orders snapshot to the stored schema, with a null ``source`` and ``change`` set to 'kept'."""
    return orders.select(
        *ORDER_COLUMNS,
        *aliased_columns(source=f"CAST(NULL AS {_SOURCE})", change="'kept'"),
    )


def get_latest_records(valid_records: DataFrame) -> DataFrame:
    """Return the latest record for each order, by export time, then file id, then record number."""
    source_expr = "struct(exported_at, file_id, record_number)"
    record_expr = f"struct({', '.join(ORDER_COLUMNS[1:])}, {source_expr} AS source)"
    latest = valid_records.groupBy("order_id").agg(
        *aliased_columns(latest=f"max_by({record_expr}, {source_expr})")
    )
    return latest.select("order_id", "latest.*")


def merge_records(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_records` into ``target``. A newer record replaces the entire row.

    ``change`` is relative to the initial table: an inserted order stays 'inserted' after later
    updates. ``updates`` is read several times and should be materialized. Spark can then broadcast
    it if it is small and rewrite the order table without a shuffle, which would not be possible
    with a single full outer join.
    """
    is_newer = "incoming IS NOT NULL AND (source IS NULL OR incoming.source > source)"
    update_exprs = {
        name: f"if({is_newer}, incoming.{name}, {name})"
        for name in (*ORDER_COLUMNS[1:], "source")
    }
    change_expr = "if(change = 'kept' AND incoming IS NOT NULL, 'updated', change)"
    existing = target.join(
        updates.selectExpr("order_id", "struct(*) AS incoming"), "order_id", "left"
    )
    matched_keys = target.select("order_id").join(updates, "order_id", "left_semi")
    inserted = updates.join(matched_keys, "order_id", "left_anti").select(
        "*", *aliased_columns(change="'inserted'")
    )
    return existing.select(
        "order_id", *aliased_columns(**update_exprs, change=change_expr)
    ).unionByName(inserted)
