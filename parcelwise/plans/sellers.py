"""Queries for seller volume, quality and risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.operators import sellers
from parcelwise.operators.orders import order_outcomes
from parcelwise.sources.scratch import materialize
from parcelwise.sources.tables import read_tables


def _load_seller_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sellers.seller_volumes(
        *read_tables(spark, data_dir, "market_orders", "order_items")
    )


def seller_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, revenue, lateness and reviews of delivered orders by seller."""
    table_names = ("market_orders", "order_items", "order_reviews")
    orders, items, reviews = read_tables(spark, data_dir, *table_names)
    return sellers.seller_metrics(items, order_outcomes(orders, items, reviews))


def top_sellers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers by delivered order count."""
    return sellers.top_sellers(_load_seller_volumes(spark, data_dir), k)


def seller_concentration(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers' share of delivered order volume."""
    return sellers.concentration(
        materialize(_load_seller_volumes(spark, data_dir), "sellers"), k
    )


def seller_order_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Return an equal-width histogram of delivered orders per seller."""
    return sellers.order_histogram(
        materialize(_load_seller_volumes(spark, data_dir), "sellers"), bins
    )


def at_risk_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sellers with a high late rate or low review scores, for support to prioritize."""
    return sellers.at_risk(sellers.risk_flags(seller_metrics(spark, data_dir)))


def seller_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sellers with a high late rate and sellers with low review scores."""
    return sellers.risk_summary(sellers.risk_flags(seller_metrics(spark, data_dir)))


def seller_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for order count, late rate and mean review score across sellers."""
    measures = seller_metrics(spark, data_dir).select(*sellers.DESCRIBED_MEASURES)
    return sellers.describe_sellers(materialize(measures, "sellers"))


def seller_late_blame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each seller's late orders to either a late carrier handoff or a delay in transit."""
    return sellers.attribute_late_orders(
        *read_tables(spark, data_dir, "market_orders", "order_items")
    )
