"""Queries for order features and their intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise.feature_spec import NUMERIC_FEATURES, HistoryMode
from parcelwise.operators import features, preparation
from parcelwise.operators.features import FeatureTables
from parcelwise.operators.items import item_lines, product_catalog, with_item_profile
from parcelwise.operators.orders import model_cohort
from parcelwise.operators.quantiles import approximate_quantiles
from parcelwise.operators.seller_history import all_time_history, history_at_approval
from parcelwise.sources.tables import read_tables


def read_feature_tables(spark: SparkSession, data_dir: str) -> FeatureTables:
    """Read the source tables used to build features."""
    return FeatureTables(*read_tables(spark, data_dir, *FeatureTables._fields))


def order_features(
    spark: SparkSession, data_dir: str, history: HistoryMode = "all_time"
) -> DataFrame:
    """Build the model features and both targets for each delivered, approved order with items."""
    return features.order_features(read_feature_tables(spark, data_dir), history)


def order_item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort order's totals, primary seller, shipping slack, weight and most frequent category."""
    table_names = ("market_orders", "order_items", "products", "category_translation")
    orders, items, *catalog_tables = read_tables(spark, data_dir, *table_names)
    return with_item_profile(
        model_cohort(orders), item_lines(items, product_catalog(*catalog_tables))
    ).selectExpr(
        "order_id",
        "total_price",
        "total_freight",
        "n_items",
        "n_sellers",
        "primary_seller_id",
        "shipping_slack_days",
        "total_weight_g",
        "category_mode",
    )


def seller_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's all-time mean delivery time and late rate."""
    orders, items = read_tables(spark, data_dir, "market_orders", "order_items")
    return all_time_history(model_cohort(orders), items)


def seller_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's primary seller features as of approval, without leaking future data."""
    orders, items = read_tables(spark, data_dir, "market_orders", "order_items")
    return history_at_approval(model_cohort(orders), items)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full feature table as numeric columns with no missing values, for use as PCA input."""
    return preparation.feature_matrix(order_features(spark, data_dir))


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median of each numeric feature in one pass, without materializing the features."""
    quantiles = approximate_quantiles(
        order_features(spark, data_dir), NUMERIC_FEATURES, [0.5]
    )
    return quantiles.selectExpr(
        "column_name AS feature", "n_values", "quantiles[0] AS approx_median"
    )
