"""Tests against hand-computed results, to catch bugs shared by the queries and their reference SQL."""

from __future__ import annotations

from datetime import date

import pytest

from parcelwise.operators import segments as segment_ops
from parcelwise.operators import sellers as seller_ops
from parcelwise.plans import features, orders, segments, sellers
from tests.small_market import at, order
from tests.support import assert_rows, create_df, write_tables

METRICS_SCHEMA = """category string, revenue double, n_orders bigint, late_rate double, mean_review double,
             bad_review_rate double"""


def test_late_flag_is_strict_and_requires_approval_time(spark, small_dir):
    assert_rows(
        orders.delivery_timing(spark, small_dir),
        [
            ("o1", 5, 9.5, -4.5, False, True),
            ("o2", 10.5, 10, 0.5, True, True),
            ("o3", None, None, None, False, False),
            ("o4", 4, 4, 0, False, True),
        ],
    )


def test_order_facts_use_max_payment_number_and_review_score(spark, small_dir):
    assert_rows(
        orders.order_facts(spark, small_dir),
        [
            ("o1", -4.5, False, 250, 25, 3, 275, 3, 3, "SP", 5, False),
            ("o2", 0.5, True, 100, 20, 2, 120, 10, 1, "RJ", 1, True),
            ("o3", None, False, 30, 5, 1, 35, 1, 1, "SP", None, False),
            ("o4", 0, False, None, None, None, None, None, None, None, 4, False),
        ],
    )


def test_cohort_summary_applies_filters_cumulatively(spark, small_dir):
    assert_rows(orders.cohort_summary(spark, small_dir), [(5, 4, 4, 3, 2, 1, 0.5)])


def test_margin_means_exclude_orders_without_payments(spark, small_dir):
    assert_rows(
        orders.margin_summary(spark, small_dir),
        [(380, 430, 5000 / 430, 430 / 3, 14 / 3)],
    )


def test_installment_distribution_includes_undelivered_orders(spark, small_dir):
    assert_rows(
        orders.installment_distribution(spark, small_dir),
        [(1, 1), (2, 1), (3, 1), (10, 1)],
    )


def test_bad_review_denominator_includes_unreviewed_orders(spark, small_dir):
    assert_rows(
        orders.review_by_lateness(spark, small_dir),
        [(False, 3, 2, 4.5, 0), (True, 1, 1, 1, 100)],
    )


def test_orders_over_time_supports_quarters_and_rejects_unknown_grain(spark, small_dir):
    quarterly_df = orders.orders_over_time(spark, small_dir, grain="quarter")
    assert_rows(quarterly_df, [(date(2018, 1, 1), 4), (date(2018, 4, 1), 1)])
    with pytest.raises(ValueError, match="fortnight"):
        orders.orders_over_time(spark, small_dir, grain="fortnight")


def test_seller_metrics_are_weighted_by_item_rows(spark, small_dir):
    assert_rows(
        sellers.seller_metrics(spark, small_dir),
        [
            ("s1", 2, 600, 240, 1 / 3, 11 / 3, -17 / 6),
            ("s2", 3, 380, 140, 1 / 3, 3, -2),
        ],
    )


def test_category_metrics_exclude_uncategorized_items(spark, small_dir):
    assert_rows(
        segments.category_metrics(spark, small_dir),
        [("audio", 350, 2, 0.5, 3, 0.5), ("toys", 500, 1, 0, 5, 0)],
    )


def test_item_revenue_basis_counts_each_price_once(spark, small_dir):
    metrics_df = segments.category_metrics(spark, small_dir, revenue_basis="item")
    assert_rows(
        metrics_df.select("category", "revenue"), [("audio", 110), ("toys", 200)]
    )


def test_focus_states_rank_poor_performance_above_high_revenue(spark, small_dir):
    ranked_df = segments.focus_states(spark, small_dir).select(
        "rank", "customer_state", "focus_score"
    )
    assert_rows(
        ranked_df, [(1, "RJ", 0.4 * 100 / 280 + 0.3 * 0.8 + 0.3), (2, "SP", 0.4)]
    )


def test_order_features(spark, small_dir):
    seller_history = (41 / 6, 1 / 3)
    assert_rows(
        features.order_features(spark, small_dir),
        [
            (
                "o1",
                9.5,
                2,
                0,
                10,
                1,
                250,
                25,
                3,
                2,
                1,
                400,
                *seller_history,
                1,
                "toys",
                "SP",
                "s1",
                "SP",
                5,
                0,
            ),
            (
                "o2",
                10,
                1,
                6,
                23,
                1,
                100,
                20,
                2,
                2,
                2,
                0,
                *seller_history,
                0,
                "audio",
                "RJ",
                "s1",
                "SP",
                10.5,
                1,
            ),
        ],
    )


def test_as_of_features_use_only_deliveries_before_approval(spark, small_dir):
    features_df = features.order_features(spark, small_dir, history="as_of")
    assert_rows(
        features_df.select("order_id", "seller_mean_delivery_days", "seller_late_rate"),
        [("o1", None, None), ("o2", 5, 0)],
    )


def test_multi_seller_order_counts_for_each_seller(spark, small_dir):
    assert_rows(sellers.seller_concentration(spark, small_dir, k=1), [(2, 5, 3, 60)])


def test_seller_describe_uses_sample_stddev_and_interpolated_quartiles(
    spark, small_dir
):
    assert_rows(
        sellers.seller_describe(spark, small_dir),
        [
            ("late_rate", 2, 1 / 3, 0, *[1 / 3] * 5),
            ("mean_review", 2, 10 / 3, 2**0.5 / 3, 3, 19 / 6, 10 / 3, 3.5, 11 / 3),
            ("n_orders", 2, 2.5, 0.5**0.5, 2, 2.25, 2.5, 2.75, 3),
        ],
    )


def test_review_distribution_denominator_includes_null_scores(spark, tmp_path):
    reviews = [{"order_id": "o1", "review_score": score} for score in (5, 5, 1, None)]
    distribution_df = orders.review_distribution(
        spark, write_tables(tmp_path, order_reviews=reviews)
    )
    assert_rows(distribution_df, [(1, 1, 25), (5, 2, 50)])


def test_zero_delay_falls_in_early_bucket(spark, small_dir):
    buckets_df = orders.review_by_delay_bucket(spark, small_dir)
    assert_rows(buckets_df.select("n_orders", "mean_review"), [(1, 1), (2, 4.5)])


def test_revenue_shares_exclude_null_segments(spark, small_dir):
    assert_rows(
        segments.revenue_by_state(spark, small_dir),
        [("RJ", 100, 1000 / 38), ("SP", 280, 2800 / 38)],
    )
    assert_rows(
        segments.revenue_by_category(spark, small_dir),
        [("audio", 110, 2), ("toys", 200, 2)],
    )


def test_worst_categories_require_100_orders_and_break_ties_by_name(spark):
    rates = [("tiny", 99, 0.9), ("b", 100, 0.2), ("a", 500, 0.2), ("c", 100, 0.3)]
    metrics_df = create_df(
        spark,
        [(name, 1, n_orders, 0, 4, rate) for name, n_orders, rate in rates],
        METRICS_SCHEMA,
    )
    assert_rows(
        segment_ops.worst_categories(metrics_df).select("rank", "category"),
        [(1, "c"), (2, "a"), (3, "b")],
    )


def test_late_attribution_uses_earliest_deadline_per_seller(spark, tmp_path):
    def make_delivered_order(order_id, handover, delivery):
        return (
            order_id,
            "c",
            "delivered",
            None,
            at("01-01"),
            handover and at(handover),
            at(delivery),
            at("01-10"),
        )

    order_rows = [
        make_delivered_order("late", "01-04", "01-12"),
        make_delivered_order("lost", None, "01-12"),
    ]
    order_rows += [make_delivered_order("fine", "01-06", "01-10")]
    deadlines = [
        ("late", "slow", "01-03"),
        ("late", "slow", "01-09"),
        ("late", "just", "01-04"),
    ]
    deadlines += [("lost", "just", "01-04"), ("fine", "slow", "01-02")]
    items = [
        (order_id, 1, "p", seller, at(deadline), 1, 1)
        for order_id, seller, deadline in deadlines
    ]
    result_df = sellers.seller_late_blame(
        spark, write_tables(tmp_path, market_orders=order_rows, order_items=items)
    )
    assert_rows(
        result_df, [("just", 2, 2, 0, 1, 1, 3, 8), ("slow", 2, 1, 1, 0, 0, 4, 6)]
    )


def test_installments_start_in_approval_month(spark, small_dir):
    first_quarter = [
        (395, 87 + 200 / 3, 108 + 400 / 3),
        (0, 12 + 200 / 3, 96 + 200 / 3),
        (0, 12 + 200 / 3, 84),
    ]
    monthly_amounts = first_quarter + [
        (0, 12, balance) for balance in range(72, -1, -12)
    ]
    expected = [
        (date(2018, month, 1), *amounts)
        for month, amounts in enumerate(monthly_amounts, 1)
    ]
    assert_rows(orders.installment_cash_flow(spark, small_dir), expected)


def test_order_counts_once_per_lane_with_lane_level_freight(spark, small_dir):
    assert_rows(
        segments.lane_delivery_times(spark, small_dir).drop("mean_transit_days"),
        [
            ("MG", "RJ", 1, 1, 0.5, 12),
            ("MG", "SP", 1, 0, -4.5, 5),
            ("SP", "RJ", 1, 1, 0.5, 8),
            ("SP", "SP", 1, 0, -4.5, 20),
        ],
    )


def test_repeat_purchases_count_only_within_window_after_first_delivery(
    spark, tmp_path
):
    first_deliveries = [
        ("loyal", "01-05"),
        ("eager", "01-05"),
        ("slow", "01-20"),
        ("recent", "03-01"),
    ]
    rows = [
        order(name, name, "delivered", "01-01", "01-01", delivery, "01-10")
        for name, delivery in first_deliveries
    ]
    second_purchases = [
        ("loyal", "02-04"),
        ("eager", "01-03"),
        ("slow", "02-20"),
        ("recent", "03-02"),
    ]
    rows += [
        order(f"{name}2", name, "created", purchase, None, None, None)
        for name, purchase in second_purchases
    ]
    repeat_df = orders.repeat_purchase_by_lateness(
        spark, write_tables(tmp_path, market_orders=rows), within_days=30
    )
    assert_rows(repeat_df, [(False, 2, 1, 0.5), (True, 1, 0, 0)])


def test_focus_score_is_normalized_over_all_categories_and_nulls_rank_last(spark):
    metrics_df = create_df(
        spark,
        [
            ("niche", 1000, 199, 1, 1, 1),
            ("unreviewed", 900, 500, 1, None, 0),
            ("b", 500, 200, 0, 5, 0),
            ("B", 500, 200, 0, 5, 0),
        ],
        METRICS_SCHEMA,
    )
    ranked_df = segment_ops.focus_categories(metrics_df).select(
        "rank", "category", "focus_score"
    )
    assert_rows(ranked_df, [(1, "B", 0.2), (2, "b", 0.2), (3, "unreviewed", None)])


@pytest.mark.parametrize("largest", [0.0, float("inf")])
def test_focus_score_is_null_when_max_revenue_is_zero_or_infinite(spark, largest):
    metrics_df = create_df(
        spark, [("a", largest, 300, 0, 4, 0), ("b", 0, 300, 0, 4, 0)], METRICS_SCHEMA
    )
    ranked_df = segment_ops.focus_categories(metrics_df).select(
        "category", "focus_score"
    )
    assert_rows(ranked_df, [("a", None), ("b", None)])


def test_seller_risk_thresholds_are_exclusive(spark):
    metrics_df = create_df(
        spark,
        [
            ("edge", 20, 3 / 20, 4),
            ("late", 20, 4 / 20, None),
            ("poor", 1, 0, 3.99),
            ("new", 1, 0, None),
        ],
        "seller_id string, n_orders bigint, late_rate double, mean_review double",
    )
    flagged_df = seller_ops.at_risk(seller_ops.risk_flags(metrics_df))
    assert_rows(
        flagged_df.select("seller_id", "often_late", "low_review"),
        [("late", True, False), ("poor", False, True)],
    )
