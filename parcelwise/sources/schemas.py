"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

MARKETPLACE_SCHEMAS = {
    "market_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        "order_purchase_timestamp": "timestamp_ntz",
        "order_approved_at": "timestamp_ntz",
        "order_delivered_carrier_date": "timestamp_ntz",
        "order_delivered_customer_date": "timestamp_ntz",
        "order_estimated_delivery_date": "timestamp_ntz",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "order_reviews": {
        "order_id": "string",
        "review_score": "int",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "customers": {"customer_id": "string", "customer_state": "string"},
    "sellers": {"seller_id": "string", "seller_state": "string"},
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_weight_g": "double",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

SCHEMAS = {
    **MARKETPLACE_SCHEMAS,
    "csv_exports": {
        "file_id": "bigint",
        "file_kind": "string",
        "exported_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "scoring_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "request_body": "string",
    },
    "model_runs": {
        "run_name": "string",
        "hidden_dim": "int",
        "num_hidden": "int",
        "feature_cols": "array<string>",
        "scaler_mean": "array<double>",
        "scaler_scale": "array<double>",
        "layers": "array<struct<weight: array<array<double>>, bias: array<double>>>",
        "clip_low": "double",
        "clip_high": "double",
        "train_losses": "array<double>",
        "val_losses": "array<double>",
    },
    "model_reloads": {
        "reload_id": "bigint",
        "requested_at": "timestamp_ntz",
        "run_name": "string",
    },
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a column declared in its schema."""


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format ``columns`` as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def require_columns(table: str, actual_columns: Iterable[str], location: str) -> None:
    """Raise unless ``actual_columns`` contains every declared column of ``table``, matched by exact name."""
    missing = sorted(set(SCHEMAS[table]) - set(actual_columns))
    if missing:
        raise MissingColumnError(f"{table} at {location} lacks {', '.join(missing)}")
