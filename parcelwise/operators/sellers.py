"""Seller volume, quality and risk metrics for delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.functions.numeric import percent, total, weighted_mean
from parcelwise.functions.sql import double, aliased_columns
from parcelwise.functions.temporal import days_between
from parcelwise.operators.histogram import equal_width_histogram
from parcelwise.operators.items import delivered_items, order_lines
from parcelwise.operators.orders import (
    APPROVED,
    DELIVERED,
    CARRIER_HANDOVER,
    model_cohort,
)
from parcelwise.operators.quantiles import describe
from parcelwise.operators.ranking import top_ranked

# A seller is at risk strictly above this late rate or strictly below this mean review score.
LATE_RATE_THRESHOLD = 0.15
LOW_REVIEW_THRESHOLD = 4.0

DESCRIBED_MEASURES = ("n_orders", "late_rate", "mean_review")


def seller_volumes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count distinct delivered orders per seller as ``n_orders``."""
    lines = delivered_items(order_lines(items, "seller_id"), orders)
    return lines.groupBy("seller_id").agg(*aliased_columns(n_orders="count(*)"))


def seller_metrics(items: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Aggregate volume, revenue, lateness and review metrics by seller for the orders in ``outcomes``.

    Rates and means are weighted by item row count, and ``total_revenue`` includes the full order
    revenue once per item row. ``item_revenue`` covers only the seller's own items.
    """
    return (
        order_lines(items, "seller_id")
        .join(outcomes, "order_id")
        .groupBy("seller_id")
        .agg(
            *aliased_columns(
                n_orders="count(*)",
                total_revenue="sum(revenue * n_item_rows)",
                item_revenue="sum(item_revenue)",
                late_rate=weighted_mean("int(is_late)", "n_item_rows"),
                mean_review=weighted_mean("review_score", "n_item_rows"),
                mean_delay_days=weighted_mean("delay_days", "n_item_rows"),
            )
        )
    )


def attribute_late_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count each seller's late orders by whether the carrier handover missed the shipping deadline.

    An order counts once per seller, using the earliest deadline among that seller's items in the order.
    Mean handling and transit days cover all of the seller's orders with a handover timestamp.
    """
    items_by_order_seller = items.filter("seller_id IS NOT NULL").groupBy(
        "order_id", "seller_id"
    )
    missed_deadline = f"({CARRIER_HANDOVER} > deadline)"
    return (
        items_by_order_seller.agg(*aliased_columns(deadline="min(shipping_limit_date)"))
        .join(model_cohort(orders), "order_id")
        .groupBy("seller_id")
        .agg(
            *aliased_columns(
                n_orders="count(*)",
                n_late="count_if(is_late)",
                n_late_missed_deadline=f"count_if(is_late AND {missed_deadline})",
                n_late_met_deadline=f"count_if(is_late AND NOT {missed_deadline})",
                n_late_unknown=f"count_if(is_late AND {missed_deadline} IS NULL)",
                mean_handling_days=f"avg({days_between(APPROVED, CARRIER_HANDOVER)})",
                mean_transit_days=f"avg({days_between(CARRIER_HANDOVER, DELIVERED)})",
            )
        )
    )


def top_sellers(volumes: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers by order count."""
    return top_ranked(
        volumes.select("seller_id", "n_orders"), "n_orders", "seller_id", k
    )


def concentration(volumes: DataFrame, k: int = 10) -> DataFrame:
    """Return one row with the top ``k`` sellers' share of all seller orders.

    An order with multiple sellers counts once per seller. ``volumes`` is read twice.
    """
    top_k_total = top_sellers(volumes, k).agg(
        *aliased_columns(n_orders=total("n_orders"))
    )
    return (
        volumes.agg(
            *aliased_columns(n_sellers="count(*)", total_orders=total("n_orders"))
        )
        .withColumn(f"top{k}_orders", top_k_total.scalar())
        .selectExpr("*", f"{percent(f'top{k}_orders', 'total_orders')} AS top{k}_pct")
    )


def risk_flags(
    metrics: DataFrame,
    max_late_rate: float = LATE_RATE_THRESHOLD,
    min_mean_review: float = LOW_REVIEW_THRESHOLD,
) -> DataFrame:
    """Compute each seller's ``often_late`` and ``low_review`` flags. ``low_review`` is false without reviews."""
    return metrics.selectExpr(
        "seller_id",
        "n_orders",
        "late_rate",
        "mean_review",
        f"late_rate > {double(max_late_rate)} AS often_late",
        f"coalesce(mean_review < {double(min_mean_review)}, false) AS low_review",
    )


def at_risk(seller_flags: DataFrame) -> DataFrame:
    """Filter to sellers with at least one of the :func:`risk_flags` set."""
    return seller_flags.filter("often_late OR low_review")


def risk_summary(seller_flags: DataFrame) -> DataFrame:
    """Return one row with the count and percentage of sellers for each of the :func:`risk_flags`."""
    return seller_flags.agg(
        *aliased_columns(
            n_sellers="count(*)",
            n_late_sellers="count_if(often_late)",
            late_sellers_pct=percent("count_if(often_late)", "count(*)"),
            n_low_review_sellers="count_if(low_review)",
            low_review_sellers_pct=percent("count_if(low_review)", "count(*)"),
        )
    )


def describe_sellers(metrics: DataFrame) -> DataFrame:
    """Return summary statistics for order count, late rate and mean review from materialized seller metrics."""
    return describe(metrics, DESCRIBED_MEASURES).withColumnRenamed(
        "n_values", "n_sellers"
    )


def order_histogram(volumes: DataFrame, bins: int = 50) -> DataFrame:
    """Build a histogram of orders per seller. ``volumes`` is read twice."""
    return equal_width_histogram(volumes, "n_orders", "n_sellers", bins)
