"""Metrics and priority rankings for product categories and customer states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.operators import segments
from parcelwise.operators.items import product_catalog, with_product
from parcelwise.operators.orders import (
    delivered_orders,
    model_cohort,
    order_outcomes,
    with_customer_state,
    with_item_totals,
)
from parcelwise.operators.segments import RevenueBasis
from parcelwise.sources.scratch import materialize
from parcelwise.sources.tables import read_tables


def category_metrics(
    spark: SparkSession, data_dir: str, revenue_basis: RevenueBasis = "order"
) -> DataFrame:
    """Aggregate revenue, volume, lateness and reviews of delivered orders by product category."""
    table_names = (
        "market_orders",
        "order_items",
        "order_reviews",
        "products",
        "category_translation",
    )
    orders, items, reviews, products, translation = read_tables(
        spark, data_dir, *table_names
    )
    categorized_items = with_product(items, product_catalog(products, translation))
    return segments.category_metrics(
        categorized_items, order_outcomes(orders, items, reviews), revenue_basis
    )


def state_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, volume, lateness and reviews of delivered orders by customer state."""
    table_names = ("market_orders", "order_items", "order_reviews", "customers")
    orders, items, reviews, customers = read_tables(spark, data_dir, *table_names)
    orders_with_state = with_customer_state(orders, customers)
    return segments.state_metrics(order_outcomes(orders_with_state, items, reviews))


def lane_delivery_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lateness, transit time and freight by seller and customer state to find underperforming lanes."""
    table_names = ("market_orders", "order_items", "sellers", "customers")
    orders, items, sellers, customers = read_tables(spark, data_dir, *table_names)
    return segments.lane_metrics(
        with_customer_state(model_cohort(orders), customers), items, sellers
    )


def worst_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories with the highest bad review rate, excluding low-volume ones."""
    return segments.worst_categories(category_metrics(spark, data_dir))


def focus_categories(
    spark: SparkSession, data_dir: str, revenue_basis: RevenueBasis = "order"
) -> DataFrame:
    """Return the priority categories, ranked by a combined score of revenue, bad reviews and lateness."""
    metrics = category_metrics(spark, data_dir, revenue_basis)
    return segments.focus_categories(materialize(metrics, "categories"))


def focus_category_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data comparing revenue and bad reviews for the highest-priority categories."""
    return segments.focus_category_panel(focus_categories(spark, data_dir))


def focus_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the priority customer states, ranked by a combined score of revenue, bad reviews and lateness."""
    return segments.focus_states(materialize(state_metrics(spark, data_dir), "states"))


def _read_sales_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    table_names = ("market_orders", "order_items", "products", "category_translation")
    orders, items, products, translation = read_tables(spark, data_dir, *table_names)
    return orders, items, product_catalog(products, translation)


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered item revenue per category, counting each item's price once."""
    return segments.revenue_by_category(*_read_sales_tables(spark, data_dir))


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered order revenue per customer state and each state's share of the total."""
    table_names = ("market_orders", "order_items", "customers")
    orders, items, customers = read_tables(spark, data_dir, *table_names)
    orders_with_totals = with_item_totals(
        with_customer_state(delivered_orders(orders), customers), items
    )
    return segments.with_revenue_share(
        materialize(segments.state_revenue(orders_with_totals), "states")
    )


def approx_segment_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct delivered orders per seller and per category, avoiding an exact count's extra shuffle."""
    return segments.approximate_order_counts(*_read_sales_tables(spark, data_dir))
