"""Join order items to products and order outcomes, and aggregate them per order."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.functions.numeric import total
from parcelwise.functions.sql import aliased_columns
from parcelwise.functions.temporal import days_between
from parcelwise.operators.orders import APPROVED, IS_DELIVERED

UNKNOWN_CATEGORY = "unknown"

# The seller with the lowest order_item_id. Ties are broken by the lowest seller_id.
_PRIMARY_SELLER = (
    "min(if(seller_id IS NULL, NULL, struct(order_item_id, seller_id))).seller_id"
)


def product_catalog(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Return each product's English ``category`` (null if untranslated) and weight."""
    return products.join(translation, "product_category_name", "left").selectExpr(
        "product_id", "product_category_name_english AS category", "product_weight_g"
    )


def with_product(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog's columns, null for an unknown product.

    The catalog grows with the marketplace, so Spark decides whether to broadcast it based on its size.
    If it is not broadcast, adaptive query execution (AQE) splits partitions skewed by best-selling products.
    """
    return items.join(catalog, "product_id", "left")


def delivered_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the rows of ``items`` that belong to a delivered order."""
    return items.join(orders.filter(IS_DELIVERED), "order_id", "left_semi")


def item_outcomes(
    items: DataFrame, catalog: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return the items of orders in ``outcomes``, with product attributes and order-level outcomes.

    ``outcomes`` should be materialized: AQE splits partitions skewed by bulk orders only
    when both sides of the join read directly from a shuffle.
    """
    return (
        with_product(items, catalog)
        .join(outcomes, "order_id")
        .selectExpr(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            "price",
            "category",
            "product_weight_g",
            "is_late",
            "review_score",
            "bad_review",
            "revenue AS order_revenue",
        )
    )


def item_row_count_expr(items: DataFrame) -> str:
    """Return SQL for each row's item count: ``n_item_rows`` for :func:`item_lines` output, otherwise 1."""
    return "n_item_rows" if "n_item_rows" in items.columns else "1L"


def order_lines(items: DataFrame, segment: str) -> DataFrame:
    """Aggregate ``n_item_rows`` and ``item_revenue`` per order and non-null ``segment``.

    Item-level metrics are computed from these lines, weighted by ``n_item_rows``. Repeated items are
    then combined before any shuffle, and a segment's line count equals its distinct order count.
    """
    return (
        items.filter(f"{segment} IS NOT NULL")
        .groupBy("order_id", segment)
        .agg(
            *aliased_columns(
                n_item_rows=f"sum({item_row_count_expr(items)})",
                item_revenue=total("price"),
            )
        )
    )


def primary_sellers(items: DataFrame) -> DataFrame:
    """Return each order's ``primary_seller_id``, the first non-null seller by item position."""
    return items.groupBy("order_id").agg(
        *aliased_columns(primary_seller_id=_PRIMARY_SELLER)
    )


def item_lines(items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Pre-aggregate items by order, seller and category for feature computation.

    Sums amounts and weights and takes the minimum position and deadline. ``listed`` flags products in the
    catalog. The result can be used in place of item rows, and all consumers in a query share one items scan.
    """
    lines = (
        with_product(items, catalog.selectExpr("*", "true AS listed"))
        .groupBy("order_id", "seller_id", "category", "listed")
        .agg(
            *aliased_columns(
                n_item_rows="count(*)",
                price="sum(price)",
                freight_value="sum(freight_value)",
                product_weight_g="sum(product_weight_g)",
                order_item_id="min(order_item_id)",
                shipping_limit_date="min(shipping_limit_date)",
            )
        )
    )
    # The generator blocks column pruning and predicate pushdown, so all consumers reuse the same shuffle.
    return lines.selectExpr("inline(array(struct(*)))")


def repartition_lines_by_order(lines: DataFrame) -> DataFrame:
    """Repartition :func:`item_lines` by order, in one shuffle shared by all consumers in a query."""
    non_key_columns = ", ".join(name for name in lines.columns if name != "order_id")
    # Keep the partition key outside the generator so that Spark still tracks the output partitioning.
    return lines.repartition("order_id").selectExpr(
        "order_id", f"inline(array(struct({non_key_columns})))"
    )


def _aggregate_order_items(lines: DataFrame) -> DataFrame:
    # For the category mode, untranslated products count as 'unknown'; products not in the catalog are ignored.
    per_seller = (
        lines.repartition("order_id")
        .select(
            "*",
            *aliased_columns(
                vote=f"if(listed, coalesce(category, '{UNKNOWN_CATEGORY}'), NULL)"
            ),
        )
        .select(
            "*",
            *aliased_columns(
                votes="sum(if(listed, n_item_rows, 0)) OVER (PARTITION BY order_id, vote)"
            ),
        )
        .groupBy("order_id", "seller_id")
        .agg(
            *aliased_columns(
                price="sum(price)",
                freight="sum(freight_value)",
                weight="sum(product_weight_g)",
                n_item_rows="sum(n_item_rows)",
                order_item_id="min(order_item_id)",
                deadline="min(shipping_limit_date)",
                favourite="min(struct(-votes, vote))",
            )
        )
    )
    return per_seller.groupBy("order_id").agg(
        *aliased_columns(
            total_price=total("price"),
            total_freight=total("freight"),
            n_items="sum(n_item_rows)",
            n_sellers="count(seller_id)",
            primary_seller_id=_PRIMARY_SELLER,
            first_deadline="min(deadline)",
            total_weight_g=total("weight"),
            category_mode=f"coalesce(min(favourite).vote, '{UNKNOWN_CATEGORY}')",
        )
    )


def with_item_profile(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add per-order aggregates of :func:`item_lines`, dropping orders without items.

    The columns are ``total_price``, ``total_freight``, ``n_items``, ``n_sellers``,
    ``primary_seller_id``, ``total_weight_g``, ``category_mode`` (the most frequent category, with ties
    broken by code-point order) and ``shipping_slack_days`` (from approval to the earliest deadline).
    Distinct sellers and category frequencies are counted in stages with fixed-size aggregation buffers,
    so no task collects an order's items into a list.
    """
    return (
        orders.join(_aggregate_order_items(lines), "order_id")
        .select(
            "*",
            *aliased_columns(
                shipping_slack_days=days_between(APPROVED, "first_deadline")
            ),
        )
        .drop("first_deadline")
    )
