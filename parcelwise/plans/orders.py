"""Queries for orders, delivery timing, margins and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.operators import items as item_ops
from parcelwise.operators import margins
from parcelwise.operators import orders as order_ops
from parcelwise.operators import reviews as review_ops
from parcelwise.sources.scratch import materialize
from parcelwise.sources.tables import read_table, read_tables


def delivery_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and estimated days from approval, the delay and a late flag for each delivered order."""
    return order_ops.delivered_orders(
        read_table(spark, data_dir, "market_orders")
    ).selectExpr(
        "order_id",
        "delivery_days",
        "estimated_days",
        "delay_days",
        "is_late",
        f"{order_ops.IS_APPROVED} AS in_model_cohort",
    )


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per delivered order with its timing, revenue, payments, customer state and review."""
    table_names = (
        "market_orders",
        "order_items",
        "order_payments",
        "order_reviews",
        "customers",
    )
    return order_ops.order_facts(*read_tables(spark, data_dir, *table_names))


def item_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered item with its category, weight and order-level outcomes."""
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
    outcomes = order_ops.order_outcomes(orders, items, reviews).select(
        "order_id", "is_late", "review_score", "bad_review", "revenue"
    )
    catalog = item_ops.product_catalog(products, translation)
    return item_ops.item_outcomes(items, catalog, materialize(outcomes, "outcomes"))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and late rate after each filter used to build the feature table."""
    return order_ops.cohort_funnel(
        *read_tables(spark, data_dir, "market_orders", "order_items")
    )


def order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders by status."""
    return order_ops.status_counts(read_table(spark, data_dir, "market_orders"))


def orders_over_time(
    spark: SparkSession, data_dir: str, grain: str = "month"
) -> DataFrame:
    """Return order volume per calendar period of purchase."""
    return order_ops.volume_over_time(
        read_table(spark, data_dir, "market_orders"), grain
    )


def on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of delivered orders that were on time and late."""
    delivered = order_ops.delivered_orders(read_table(spark, data_dir, "market_orders"))
    return order_ops.on_time_share(delivered)


def repeat_purchase_by_lateness(
    spark: SparkSession, data_dir: str, within_days: int = 180
) -> DataFrame:
    """Compare repeat purchases between customers with late and on-time first deliveries."""
    return order_ops.repeat_purchases(
        read_table(spark, data_dir, "market_orders"), within_days
    )


def delay_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Return an equal-width histogram of days early or late relative to the estimated delivery date."""
    return order_ops.delay_histogram(read_table(spark, data_dir, "market_orders"), bins)


def margin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, payments, freight share and installments of delivered orders in one row."""
    table_names = ("market_orders", "order_items", "order_payments")
    orders, items, payments = read_tables(spark, data_dir, *table_names)
    orders_with_totals = order_ops.with_item_totals(
        order_ops.delivered_orders(orders), items
    )
    return margins.margin_summary(
        order_ops.with_payment_totals(orders_with_totals, payments)
    )


def installment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their longest installment plan; long plans delay cash flow."""
    return margins.installment_distribution(
        read_table(spark, data_dir, "order_payments")
    )


def installment_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly booked, due and outstanding amounts to show how installments delay cash flow."""
    return margins.cash_flow(
        *read_tables(spark, data_dir, "market_orders", "order_payments")
    )


def review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all reviews by score."""
    return review_ops.score_distribution(read_table(spark, data_dir, "order_reviews"))


def _read_reviewed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    orders, reviews = read_tables(spark, data_dir, "market_orders", "order_reviews")
    return order_ops.with_review(order_ops.delivered_orders(orders), reviews)


def review_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review metrics for late and on-time orders."""
    return review_ops.by_lateness(_read_reviewed_orders(spark, data_dir))


def review_by_delay_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score per delay bucket, from very early to very late."""
    return review_ops.by_delay_bucket(_read_reviewed_orders(spark, data_dir))
