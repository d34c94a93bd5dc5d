"""Order feature definitions shared by training, evaluation, analysis and scoring."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from parcelwise.feature_spec import CATEGORICAL_SOURCE_COLUMNS, HistoryMode
from parcelwise.functions.temporal import days_between, hours_between
from parcelwise.operators.items import (
    item_lines,
    repartition_lines_by_order,
    product_catalog,
    with_item_profile,
)
from parcelwise.operators.orders import (
    APPROVED,
    DELIVERED,
    ESTIMATE,
    CARRIER_HANDOVER,
    IS_LATE,
    IS_MODELLED,
    IS_OPEN,
    PURCHASED,
    model_cohort,
    with_customer_state,
)
from parcelwise.operators.seller_history import (
    SELLER_FEATURES,
    all_time_history,
    with_history_at_approval,
)

_FEATURE_COLUMNS = (
    "order_id",
    f"{days_between(APPROVED, ESTIMATE)} AS estimated_days",
    f"{hours_between(PURCHASED, APPROVED)} AS approval_delay_hours",
    f"weekday({PURCHASED}) AS purchase_weekday",
    f"hour({PURCHASED}) AS purchase_hour",
    f"month({PURCHASED}) AS purchase_month",
    "total_price",
    "total_freight",
    "n_items",
    "n_sellers",
    "shipping_slack_days",
    "total_weight_g",
    *SELLER_FEATURES,
    "if(customer_state = primary_seller_state, 1, 0) AS same_state",
    "category_mode",
    "customer_state",
    "primary_seller_id",
    "primary_seller_state",
)
_OUTCOME_COLUMNS = (
    f"{days_between(APPROVED, DELIVERED)} AS delivery_days",
    f"int({IS_LATE}) AS is_late",
)


class FeatureTables(NamedTuple):
    """The input tables used to build features. Field names match the table names."""

    market_orders: DataFrame
    order_items: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    category_translation: DataFrame


def _build_item_lines(tables: FeatureTables) -> DataFrame:
    return item_lines(
        tables.order_items,
        product_catalog(tables.products, tables.category_translation),
    )


def _build_order_profiles(
    tables: FeatureTables, predicate: str, lines: DataFrame
) -> DataFrame:
    return with_item_profile(
        with_customer_state(tables.market_orders.filter(predicate), tables.customers),
        lines,
    )


def _with_primary_seller(orders: DataFrame, sellers: DataFrame) -> DataFrame:
    column_mapping = {
        "seller_id": "primary_seller_id",
        "seller_state": "primary_seller_state",
    }
    return orders.join(
        sellers.withColumnsRenamed(column_mapping), "primary_seller_id", "left"
    )


def _sellers_with_history(tables: FeatureTables, items: DataFrame) -> DataFrame:
    """Combine seller state and delivery history so that orders are joined to sellers only once.

    The outer join also forces a separate shuffle on the seller side of that downstream join, which
    adaptive query execution (AQE) needs to split partitions skewed by a high-volume seller.
    """
    history = all_time_history(model_cohort(tables.market_orders), items)
    return history.join(tables.sellers, "seller_id", "full")


def _enrich_orders(
    tables: FeatureTables,
    predicate: str,
    history: HistoryMode,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the orders matching ``predicate``, enriched with item aggregates and seller history."""
    lines = _build_item_lines(tables)
    if history == "all_time":
        return _with_primary_seller(
            _build_order_profiles(tables, predicate, lines),
            _sellers_with_history(tables, lines),
        )
    if history == "as_of":
        lines = repartition_lines_by_order(lines)
        # The timeline is materialized, so Spark cannot prune unused columns automatically.
        unused_cols = (
            name for name in ("customer_id", CARRIER_HANDOVER) if name not in extra_cols
        )
        orders = _build_order_profiles(tables, predicate, lines).drop(*unused_cols)
        orders_with_history = with_history_at_approval(
            orders, model_cohort(tables.market_orders), lines
        )
        return _with_primary_seller(orders_with_history, tables.sellers)
    raise ValueError(f"history must be 'all_time' or 'as_of', not {history!r}")


def order_features(
    tables: FeatureTables,
    history: HistoryMode = "all_time",
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return features, ``delivery_days`` and ``is_late`` for each model-cohort order that has items.

    No imputation or encoding is applied. With ``history="as_of"``, the two seller features use only
    deliveries made before the order's approval, which prevents target leakage.
    ``extra_cols`` lists additional order columns to keep.
    """
    return _enrich_orders(tables, IS_MODELLED, history, extra_cols).selectExpr(
        *_FEATURE_COLUMNS, *_OUTCOME_COLUMNS, *extra_cols
    )


def categorical_features(tables: FeatureTables) -> DataFrame:
    """Return only the category and state columns of :func:`order_features`, without computing seller history."""
    orders = _with_primary_seller(
        _build_order_profiles(tables, IS_MODELLED, _build_item_lines(tables)),
        tables.sellers,
    )
    return orders.select("order_id", *CATEGORICAL_SOURCE_COLUMNS.values())


def open_order_features(tables: FeatureTables) -> DataFrame:
    """Return the features and approval time for each open order that has items."""
    # Few items remain after the semi join, but shuffling them anyway lets AQE split a skewed join.
    items = tables.order_items.join(
        tables.market_orders.filter(IS_OPEN), "order_id", "left_semi"
    ).hint("rebalance")
    orders = _build_order_profiles(
        tables, IS_OPEN, _build_item_lines(tables._replace(order_items=items))
    )
    sellers = _sellers_with_history(tables, tables.order_items)
    return _with_primary_seller(orders, sellers).selectExpr(*_FEATURE_COLUMNS, APPROVED)


def cohort_and_open_features(
    tables: FeatureTables, history: HistoryMode = "all_time"
) -> DataFrame:
    """Build the rows of :func:`order_features` and :func:`open_order_features` in one pass, flagged by ``is_open``."""
    orders = _enrich_orders(tables, f"({IS_OPEN}) OR ({IS_MODELLED})", history)
    return orders.selectExpr(
        *_FEATURE_COLUMNS, *_OUTCOME_COLUMNS, APPROVED, f"{IS_OPEN} AS is_open"
    )
