"""Order cohorts, delivery time metrics and the order-level fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.numeric import percent, safe_divide, total
from parcelwise.functions.sql import aliased_columns, timestamp_literal
from parcelwise.functions.temporal import (
    MICROS_PER_DAY,
    days_between,
    micros_between,
    period_start,
)
from parcelwise.operators.histogram import equal_width_histogram

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER_HANDOVER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"

HAS_DELIVERED_STATUS = "order_status = 'delivered'"
IS_DELIVERED = (
    f"{HAS_DELIVERED_STATUS} AND {DELIVERED} IS NOT NULL AND {ESTIMATE} IS NOT NULL"
)
IS_APPROVED = f"{APPROVED} IS NOT NULL"
IS_MODELLED = f"{IS_DELIVERED} AND {IS_APPROVED}"
# Delay is the actual minus the estimated duration, both measured from approval. Neither is defined
# for an order without an approval time, so it counts as on time regardless of its delivery date.
IS_LATE = f"{IS_APPROVED} AND {DELIVERED} > {ESTIMATE}"

OPEN_STATUSES = ("invoiced", "processing", "shipped")
IS_OPEN = f"{IS_APPROVED} AND {DELIVERED} IS NULL AND order_status IN {OPEN_STATUSES}"

MAX_BAD_REVIEW_SCORE = 2


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Return the reporting cohort: delivered orders with both a delivery time and an estimate.

    Adds ``delivery_days`` and ``estimated_days`` (measured from approval), ``delay_days``
    (their difference) and ``is_late`` (never null).
    """
    return orders.filter(IS_DELIVERED).select(
        "*",
        *aliased_columns(
            delivery_days=days_between(APPROVED, DELIVERED),
            estimated_days=days_between(APPROVED, ESTIMATE),
            delay_days=f"if({IS_APPROVED}, {days_between(ESTIMATE, DELIVERED)}, NULL)",
            is_late=IS_LATE,
        ),
    )


def model_cohort(orders: DataFrame) -> DataFrame:
    """Return the model cohort: delivered orders with a non-null approval time."""
    return delivered_orders(orders.filter(IS_APPROVED))


def get_latest_event_time(orders: DataFrame) -> datetime | None:
    """Return the latest purchase, approval or delivery timestamp in ``orders``."""
    return orders.selectExpr(
        f"max(greatest({PURCHASED}, {APPROVED}, {DELIVERED}))"
    ).first()[0]


def orders_as_of(orders: DataFrame, cutoff: datetime) -> DataFrame:
    """Return a point-in-time view of orders approved by ``cutoff``. Later deliveries revert to 'shipped'."""
    in_transit = F.expr(f"{DELIVERED} > {timestamp_literal(cutoff)}")
    return orders.filter(f"{APPROVED} <= {timestamp_literal(cutoff)}").withColumns(
        {
            "order_status": F.when(
                in_transit & F.expr(HAS_DELIVERED_STATUS), "shipped"
            ).otherwise(orders.order_status),
            DELIVERED: F.when(~in_transit, orders[DELIVERED]),
        }
    )


def filter_orders_with_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the orders with at least one item row."""
    return orders.join(items.select("order_id").distinct(), "order_id", "left_semi")


def with_customer_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_state``, null for an unknown customer.

    Call this before any join on ``order_id``: a shuffle follows anyway, so adaptive query
    execution (AQE) can split partitions skewed by customers with many orders.
    """
    return orders.join(
        customers.select("customer_id", "customer_state"), "customer_id", "left"
    )


def item_totals(items: DataFrame) -> DataFrame:
    """Aggregate ``revenue``, ``freight`` and ``n_items`` per order. Missing amounts count as zero."""
    return items.groupBy("order_id").agg(
        *aliased_columns(
            revenue=total("price"), freight=total("freight_value"), n_items="count(*)"
        )
    )


def payment_totals(payments: DataFrame) -> DataFrame:
    """Return each order's total payment, maximum instalment count and highest payment sequence number."""
    return payments.groupBy("order_id").agg(
        *aliased_columns(
            payment_value=total("payment_value"),
            max_installments="max(payment_installments)",
            n_payments="max(payment_sequential)",
        )
    )


def order_scores(reviews: DataFrame) -> DataFrame:
    """Return the highest ``review_score`` for each reviewed order."""
    scored_reviews = reviews.filter("review_score IS NOT NULL")
    return scored_reviews.groupBy("order_id").agg(
        *aliased_columns(review_score="max(review_score)")
    )


def with_review(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``review_score`` and ``bad_review``, which is false for an unreviewed order."""
    return orders.join(order_scores(reviews), "order_id", "left").select(
        "*",
        *aliased_columns(
            bad_review=f"coalesce(review_score <= {MAX_BAD_REVIEW_SCORE}, false)"
        ),
    )


def with_item_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add the columns of :func:`item_totals`, null for an order without items."""
    return orders.join(item_totals(items), "order_id", "left")


def with_payment_totals(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the columns of :func:`payment_totals`, null for an order without payments."""
    return orders.join(payment_totals(payments), "order_id", "left")


def order_outcomes(
    orders: DataFrame, items: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per delivered order with its delivery metrics, item totals and review."""
    return with_review(with_item_totals(delivered_orders(orders), items), reviews)


def order_facts(
    orders: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Return one row per delivered order with its delay, revenue, payments, customer state and review.

    Items, payments and reviews are aggregated to one row per order before they are joined, so bulk
    orders are combined map-side and the three joins share the same partitioning.
    """
    outcomes = order_outcomes(with_customer_state(orders, customers), items, reviews)
    return with_payment_totals(outcomes, payments).selectExpr(
        "order_id",
        "delay_days",
        "is_late",
        "revenue",
        "freight",
        "n_items",
        "payment_value",
        "max_installments",
        "n_payments",
        "customer_state",
        "review_score",
        "bad_review",
    )


def cohort_funnel(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return a single row counting the orders that pass each filter used to build the feature table."""
    orders_with_items = (
        items.select("order_id").distinct().selectExpr("order_id", "true AS has_items")
    )
    counts = orders.join(orders_with_items, "order_id", "left").agg(
        *aliased_columns(
            n_orders="count(*)",
            n_delivered_status=f"count_if({HAS_DELIVERED_STATUS})",
            n_report_cohort=f"count_if({IS_DELIVERED})",
            n_model_cohort=f"count_if({IS_MODELLED})",
            n_feature_rows=f"count_if({IS_MODELLED} AND has_items)",
            n_late=f"count_if({IS_MODELLED} AND has_items AND {IS_LATE})",
        )
    )
    return counts.select(
        "*", *aliased_columns(late_rate=safe_divide("n_late", "n_feature_rows"))
    )


def status_counts(orders: DataFrame) -> DataFrame:
    """Count orders per raw status value, excluding nulls."""
    orders_with_status = orders.filter("order_status IS NOT NULL")
    return orders_with_status.groupBy("order_status").agg(
        *aliased_columns(n_orders="count(*)")
    )


def volume_over_time(orders: DataFrame, grain: str = "month") -> DataFrame:
    """Count orders of any status per calendar period of purchase."""
    period = aliased_columns(**{f"purchase_{grain}": period_start(PURCHASED, grain)})
    return (
        orders.filter(f"{PURCHASED} IS NOT NULL")
        .groupBy(*period)
        .agg(*aliased_columns(n_orders="count(*)"))
    )


def on_time_share(delivered: DataFrame) -> DataFrame:
    """Return the count and percentage of late and on-time orders."""
    counts = delivered.groupBy("is_late").agg(*aliased_columns(n_orders="count(*)"))
    return counts.select(
        "*", *aliased_columns(order_pct=percent("n_orders", "sum(n_orders) OVER ()"))
    )


def repeat_purchases(orders: DataFrame, within_days: int = 180) -> DataFrame:
    """Compute repeat purchase rates, grouped by whether the customer's first delivery was late.

    A purchase of any status counts if it was made after that delivery and within ``within_days`` of it.
    Customers whose observation window ends after the latest purchase in the table are excluded.
    """
    first_delivery = aliased_columns(
        first=f"min(struct({DELIVERED} AS delivered, order_id, is_late))"
    )
    window_end = f"first.delivered + make_dt_interval({within_days:d})"
    eligible_customers = (
        model_cohort(orders.filter("customer_id IS NOT NULL"))
        .groupBy("customer_id")
        .agg(*first_delivery)
        .filter(F.expr(window_end) <= orders.agg(F.max(PURCHASED)).scalar())
        # Regenerate the join key to force a separate shuffle, so AQE can split skewed customer partitions.
        .selectExpr("first", "explode(array(customer_id)) AS customer_id")
    )
    is_repeat = f"order_id != first.order_id AND {PURCHASED} > first.delivered AND {PURCHASED} <= {window_end}"
    return (
        eligible_customers.join(
            orders.select("customer_id", "order_id", PURCHASED), "customer_id"
        )
        .groupBy("customer_id", *aliased_columns(first_was_late="first.is_late"))
        .agg(*aliased_columns(returned=f"count_if({is_repeat}) > 0"))
        .groupBy("first_was_late")
        .agg(
            *aliased_columns(
                n_customers="count(*)",
                n_returned="count_if(returned)",
                return_rate="avg(int(returned))",
            )
        )
    )


def delay_histogram(orders: DataFrame, bins: int = 50) -> DataFrame:
    """Build a histogram of days from estimated to actual delivery for the model cohort."""
    delays = model_cohort(orders).select(
        *aliased_columns(delay=micros_between(ESTIMATE, DELIVERED))
    )
    return equal_width_histogram(delays, "delay", "n_orders", bins, unit=MICROS_PER_DAY)
