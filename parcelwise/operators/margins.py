"""Margin pressure metrics: freight share and long instalment plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelwise.functions.numeric import finite_or_null, percent, total
from parcelwise.functions.sql import aliased_columns
from parcelwise.functions.temporal import period_start
from parcelwise.operators.orders import APPROVED, IS_MODELLED, payment_totals


def margin_summary(facts: DataFrame) -> DataFrame:
    """Aggregate per-order item and payment totals into a single row of totals and means."""
    return facts.agg(
        *aliased_columns(
            total_revenue=total("revenue"),
            total_payment=total("payment_value"),
            freight_pct=percent(total("freight"), total("payment_value")),
            mean_payment="avg(payment_value)",
            mean_installments="avg(max_installments)",
        )
    )


def installment_distribution(payments: DataFrame, n_plans: int = 12) -> DataFrame:
    """Count orders of any status by their longest instalment plan, for the ``n_plans`` shortest plans."""
    return (
        payment_totals(payments.filter("payment_installments IS NOT NULL"))
        .groupBy("max_installments")
        .agg(*aliased_columns(n_orders="count(*)"))
        .orderBy("max_installments")
        .limit(n_plans)
    )


def cash_flow(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute monthly payments ``booked``, instalments ``due`` and the month-end ``outstanding`` balance.

    A payment for a delivered order is booked in the approval month and is due in one or more equal monthly
    instalments starting that month. Payments are pre-aggregated by month and instalment count, so only
    the totals are exploded.
    """
    group_keys = aliased_columns(
        booking_month=period_start(APPROVED, "month"),
        n_parts="greatest(payment_installments, 1)",
    )
    return (
        payments.join(orders.filter(IS_MODELLED), "order_id")
        .groupBy(*group_keys)
        .agg(*aliased_columns(value=total(finite_or_null("payment_value"))))
        .selectExpr("*", "explode(sequence(1, n_parts)) AS part")
        .groupBy(*aliased_columns(cash_month="add_months(booking_month, part - 1)"))
        .agg(
            *aliased_columns(
                booked="sum(if(part = 1, value, 0))",
                due="sum(value / n_parts)",
                outstanding="sum(value / n_parts * (n_parts - part))",
            )
        )
    )
