"""Seller history features: mean delivery time and late rate, weighted by item row count."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.functions.numeric import safe_divide
from parcelwise.functions.sql import aliased_columns
from parcelwise.operators.items import item_row_count_expr, order_lines, primary_sellers
from parcelwise.operators.orders import APPROVED, DELIVERED
from parcelwise.operators.running import running_aggregate

SELLER_FEATURES = ("seller_mean_delivery_days", "seller_late_rate")
_TOTALS = ("n_item_rows", "total_delivery_days", "n_late_rows")


def delivery_totals(cohort: DataFrame, items: DataFrame) -> DataFrame:
    """Sum item rows, delivery days and late rows per seller. Totals are additive across disjoint item sets."""
    row_count_expr = item_row_count_expr(items)
    return (
        items.filter("seller_id IS NOT NULL")
        .join(cohort, "order_id")
        .groupBy("seller_id")
        .agg(
            *aliased_columns(
                n_item_rows=f"sum({row_count_expr})",
                total_delivery_days=f"sum({row_count_expr} * delivery_days)",
                n_late_rows=f"sum({row_count_expr} * int(is_late))",
            )
        )
    )


def seller_features_from_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Derive the two seller features from :func:`delivery_totals`. Both are null if there are no deliveries."""
    return totals.select(
        *keys,
        *aliased_columns(
            n_item_rows="coalesce(n_item_rows, 0)",
            seller_mean_delivery_days=safe_divide("total_delivery_days", "n_item_rows"),
            seller_late_rate=safe_divide("n_late_rows", "n_item_rows"),
        ),
    )


def all_time_history(cohort: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each seller's history features over the whole cohort.

    For a cohort order these include its own outcome. This target leakage inflates model performance.
    """
    return seller_features_from_totals(delivery_totals(cohort, items), "seller_id")


def history_at_approval(cohort: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the primary seller's history features as of approval for each cohort order with items."""
    orders = cohort.join(primary_sellers(items), "order_id").select(
        "order_id", "primary_seller_id", APPROVED
    )
    return with_history_at_approval(orders, cohort, items).drop(APPROVED)


def with_history_at_approval(
    orders: DataFrame, cohort: DataFrame, items: DataFrame
) -> DataFrame:
    """Add point-in-time primary seller features to ``orders``, using cohort deliveries before approval.

    Approvals and deliveries are unioned into one event timeline per seller to compute running totals. This
    avoids a range join of orders to earlier deliveries and spreads a skewed seller key over many tasks.
    """
    key_exprs = {
        "primary_seller_id": "primary_seller_id",
        APPROVED: f"moment AS {APPROVED}",
        "order_id": "order_id",
    }
    passthrough_cols = [name for name in orders.columns if name not in key_exprs]
    approvals = orders.selectExpr(
        "primary_seller_id",
        f"{APPROVED} AS moment",
        "false AS is_delivery",
        "order_id",
        *(
            [f"struct({', '.join(passthrough_cols)}) AS approved"]
            if passthrough_cols
            else []
        ),
    )
    deliveries = cohort.join(order_lines(items, "seller_id"), "order_id").selectExpr(
        "seller_id AS primary_seller_id",
        f"{DELIVERED} AS moment",
        "true AS is_delivery",
        "order_id",
        "n_item_rows",
        "n_item_rows * delivery_days AS total_delivery_days",
        "n_item_rows * int(is_late) AS n_late_rows",
    )
    timeline = running_aggregate(
        approvals.unionByName(deliveries, allowMissingColumns=True),
        keys=["primary_seller_id"],
        # Approvals sort first on ties, so deliveries with the same timestamp are excluded from their totals.
        order=["moment", "is_delivery", "order_id"],
        columns=_TOTALS,
    )
    select_exprs = (key_exprs.get(name, f"approved.{name}") for name in orders.columns)
    return seller_features_from_totals(
        timeline.filter("NOT is_delivery").selectExpr(*select_exprs, *_TOTALS),
        *orders.columns,
    )
