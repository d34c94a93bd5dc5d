"""Product categories and customer states: how they perform and which to fix first."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame

from parcelwise.functions.numeric import (
    finite_or_null,
    percent,
    safe_divide,
    total,
    weighted_mean,
)
from parcelwise.functions.sql import double, aliased_columns
from parcelwise.functions.temporal import days_between
from parcelwise.operators.items import delivered_items, order_lines, with_product
from parcelwise.operators.orders import DELIVERED, CARRIER_HANDOVER
from parcelwise.operators.ranking import top_ranked

RevenueBasis = Literal["order", "item"]

BEST_SCORE = 5
# 2**14 registers give a relative standard error of 0.8%; small segments are counted almost exactly.
DISTINCT_SKETCH_BITS = 14


class FocusWeights(NamedTuple):
    """How much size, poor reviews and lateness each add to a segment's focus score."""

    revenue: float
    review: float
    lateness: float


CATEGORY_WEIGHTS = FocusWeights(revenue=0.4, review=0.35, lateness=0.25)
STATE_WEIGHTS = FocusWeights(revenue=0.4, review=0.3, lateness=0.3)


def _segment_metrics(
    outcomes: DataFrame, segment: str, weight: str, revenue: str
) -> DataFrame:
    return (
        outcomes.filter(f"{segment} IS NOT NULL")
        .groupBy(segment)
        .agg(
            *aliased_columns(
                revenue=total(revenue),
                n_orders="count(*)",
                late_rate=weighted_mean("int(is_late)", weight),
                mean_review=weighted_mean("review_score", weight),
                bad_review_rate=weighted_mean("int(bad_review)", weight),
            )
        )
    )


def category_metrics(
    items: DataFrame, outcomes: DataFrame, revenue_basis: RevenueBasis = "order"
) -> DataFrame:
    """Per English ``category``, which ``items`` must carry: revenue, distinct orders, lateness and reviews.

    Every item row carries its order's values, so rates weigh item rows and ``revenue`` counts a
    whole order once per row. With ``revenue_basis="item"`` it counts each row's own price instead.
    """
    revenue = {"order": "revenue * n_item_rows", "item": "item_revenue"}[revenue_basis]
    lines = order_lines(items, "category").join(outcomes, "order_id")
    return _segment_metrics(lines, "category", weight="n_item_rows", revenue=revenue)


def state_metrics(outcomes: DataFrame) -> DataFrame:
    """Per customer state: revenue, orders, lateness and reviews, each order counting once."""
    return _segment_metrics(outcomes, "customer_state", weight="1", revenue="revenue")


def lane_metrics(cohort: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per lane from a seller's state to a customer's: orders, lateness, transit time and freight.

    ``cohort`` must carry ``customer_state``. An order counts once on each lane that it uses, with the
    freight of the items sent along it. Orders of which either state is unknown are left out.
    """
    per_seller = items.groupBy("order_id", "seller_id").agg(
        *aliased_columns(freight="sum(freight_value)")
    )
    shipments = (
        per_seller.join(sellers.filter("seller_state IS NOT NULL"), "seller_id")
        .groupBy("order_id", "seller_state")
        .agg(*aliased_columns(freight=total("freight")))
    )
    return (
        shipments.join(cohort.filter("customer_state IS NOT NULL"), "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            *aliased_columns(
                n_orders="count(*)",
                late_rate="avg(int(is_late))",
                mean_transit_days=f"avg({days_between(CARRIER_HANDOVER, DELIVERED)})",
                mean_delay_days="avg(delay_days)",
                mean_freight="avg(freight)",
            )
        )
    )


def revenue_by_category(
    orders: DataFrame, items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Per English category: the summed prices of its delivered items."""
    per_product = (
        delivered_items(items, orders)
        .groupBy("product_id")
        .agg(*aliased_columns(item_revenue="sum(price)", n_item_rows="count(*)"))
    )
    return (
        with_product(per_product, catalog)
        .filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            *aliased_columns(
                item_revenue=total("item_revenue"), n_item_rows="sum(n_item_rows)"
            )
        )
    )


def state_revenue(orders_with_totals: DataFrame) -> DataFrame:
    """Per customer state: the summed ``revenue`` of its orders."""
    located = orders_with_totals.filter("customer_state IS NOT NULL")
    return located.groupBy("customer_state").agg(
        *aliased_columns(revenue=total("revenue"))
    )


def with_revenue_share(segments: DataFrame) -> DataFrame:
    """Add each segment's percentage of the revenue of all of them. ``segments`` is read twice."""
    overall = segments.agg(*aliased_columns(revenue="sum(revenue)")).scalar()
    return segments.withColumn("overall", overall).select(
        *segments.columns, *aliased_columns(revenue_pct=percent("revenue", "overall"))
    )


def worst_categories(
    metrics: DataFrame, min_orders: int = 100, k: int = 10
) -> DataFrame:
    """The ``k`` categories of at least ``min_orders`` with the highest share of bad reviews."""
    sizeable = metrics.filter(f"n_orders >= {min_orders:d}").select(
        "category", "n_orders", "bad_review_rate", "mean_review", "late_rate"
    )
    return top_ranked(sizeable, "bad_review_rate", "category", k)


def focus_scores(metrics: DataFrame, segment: str, weights: FocusWeights) -> DataFrame:
    """Score each segment by revenue relative to the largest, review shortfall and late rate.

    The score is null for an unreviewed segment, and for all if the largest revenue is 0 or
    infinite. ``metrics`` is read twice.
    """
    largest = metrics.agg(
        *aliased_columns(revenue=finite_or_null("max(revenue)"))
    ).scalar()
    score = (
        f"{double(weights.revenue)} * {safe_divide('revenue', 'largest_revenue')}"
        f" + {double(weights.review)} * (1 - mean_review / {BEST_SCORE})"
        f" + {double(weights.lateness)} * late_rate"
    )
    return metrics.withColumn("largest_revenue", largest).selectExpr(
        segment,
        f"{score} AS focus_score",
        "revenue",
        "n_orders",
        "mean_review",
        "late_rate",
        "bad_review_rate",
    )


def focus_categories(
    metrics: DataFrame,
    min_orders: int = 200,
    k: int = 15,
    weights: FocusWeights = CATEGORY_WEIGHTS,
) -> DataFrame:
    """The ``k`` categories to fix first. Small ones cannot rank but still set the revenue scale."""
    scored = focus_scores(metrics, "category", weights).filter(
        f"n_orders >= {min_orders:d}"
    )
    return top_ranked(scored, "focus_score", "category", k)


def focus_states(
    metrics: DataFrame, k: int = 10, weights: FocusWeights = STATE_WEIGHTS
) -> DataFrame:
    """The ``k`` customer states to fix first, however small."""
    scored = focus_scores(metrics, "customer_state", weights)
    return top_ranked(scored, "focus_score", "customer_state", k)


def focus_category_panel(ranked: DataFrame, k: int = 8) -> DataFrame:
    """Chart data for the first ``k`` :func:`focus_categories`: revenue against bad reviews."""
    return ranked.filter(f"rank <= {k:d}").selectExpr(
        "rank",
        "category",
        "revenue / 1e6 AS revenue_millions",
        "bad_review_rate * 100 AS bad_review_pct",
    )


def by_dimension(
    rows: DataFrame, dimensions: Mapping[str, str], *measures: Column
) -> DataFrame:
    """Aggregate ``rows`` by several text columns in one pass, keyed by ``dimension`` and ``segment``.

    ``dimensions`` gives each dimension's column. A row whose column is null is left out of that
    dimension only.
    """
    pairs = ", ".join(
        f"'{dimension}', {column}" for dimension, column in dimensions.items()
    )
    return (
        rows.selectExpr(
            "*", f"stack({len(dimensions)}, {pairs}) AS (dimension, segment)"
        )
        .filter("segment IS NOT NULL")
        # Should the aggregation have to sort, the selective key is the one to compare first.
        .groupBy("segment", "dimension")
        .agg(*measures)
        .selectExpr("dimension", "* EXCEPT (dimension)")
    )


def approximate_order_counts(
    orders: DataFrame, items: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Distinct delivered orders per seller and per category, from mergeable HyperLogLog sketches.

    These sketches start sparse, unlike those of ``approx_count_distinct``, so the many small
    sellers cost bytes each rather than kilobytes.
    """
    sold = with_product(delivered_items(items, orders), catalog)
    sketch = f"hll_sketch_agg(xxhash64(order_id), {DISTINCT_SKETCH_BITS})"
    estimate = aliased_columns(approx_orders=f"hll_sketch_estimate({sketch})")
    return by_dimension(
        sold, {"seller": "seller_id", "category": "category"}, *estimate
    )
