"""Tests against hand-computed results for a toy network that predicts half the estimate, clipped to 3-8 days."""

from __future__ import annotations

import json
from datetime import date

import pytest

from parcelwise.feature_spec import FEATURES
from parcelwise.models.delivery_model import select_model
from parcelwise.operators import evaluation
from parcelwise.operators.model_runs import split_errors
from parcelwise.plans import scoring
from tests import small_market
from tests.small_market import at, order
from tests.support import assert_rows, create_df, write_tables

# The estimate is standardized as (days - 10) / 2, then the single hidden unit adds a bias of 5.
HALF_SCALE_RUN = {
    "run_name": "4layer",
    "feature_cols": FEATURES,
    "scaler_mean": [10] + [0] * 16,
    "scaler_scale": [2] + [1] * 16,
    "layers": [
        {"weight": [[1] + [0] * 16], "bias": [5]},
        {"weight": [[1]], "bias": [0]},
    ],
    "clip_low": 3,
    "clip_high": 8,
}


@pytest.fixture(scope="module")
def runs(spark):
    return create_df(spark, [HALF_SCALE_RUN], "model_runs")


@pytest.fixture(scope="module")
def prepared(spark):
    orders = [
        ("t1", "test", 10, 5, "SP"),
        ("t2", "test", 20, 12, "SP"),
        ("t3", "test", 4, 5, "RJ"),
        ("v1", "val", 10, 4, "SP"),
        ("v2", "val", 10, 8, "SP"),
    ]
    schema = "order_id string, split string, estimated_days double, delivery_days double, customer_state string"
    return create_df(spark, orders, schema).selectExpr(
        "order_id",
        "split",
        "(estimated_days - 10) / 2 AS estimated_days",
        *(f"0D AS {name}" for name in FEATURES[1:]),
        "least(delivery_days, 8) AS target",
        "struct(estimated_days, delivery_days, customer_state, 'toys' AS category_mode) AS raw",
    )


@pytest.fixture(scope="module")
def predictions(prepared, runs):
    return evaluation.predict_prepared(prepared, select_model(runs))


def test_comparison_clips_predictions_but_not_actuals(predictions):
    test_df = predictions.filter("split = 'test'").drop("split", "raw")
    assert_rows(test_df, [("t1", 5, 5, 10), ("t2", 12, 8, 20), ("t3", 5, 3, 4)])
    assert_rows(evaluation.compare_mae_to_estimate(test_df), [(3, 2, 14 / 3)])


def test_training_errors_clip_actuals_but_not_predictions(prepared, runs):
    expected = [
        ("4layer", "test", 3, 13 / 3, 5 / 3),
        ("4layer", "train", 0, 0, 0),
        ("4layer", "val", 2, 5, 2),
    ]
    assert_rows(split_errors(runs, prepared), expected)


def test_bias_is_negative_when_model_underpredicts(predictions):
    assert_rows(
        evaluation.errors_by_segment(predictions.filter("split = 'test'")),
        [
            ("category", "toys", 3, 2, 14 / 3, -2),
            ("state", "RJ", 1, 2, 1, -2),
            ("state", "SP", 2, 2, 6.5, -2),
        ],
    )


def test_backtest_treats_delivery_exactly_at_estimate_as_on_time(predictions):
    assert_rows(
        evaluation.backtest_delivery_estimates(predictions.filter("split = 'test'")),
        [
            ("model", 3, 2, 2 / 3, 16 / 3, 3, 0),
            ("platform", 3, 1, 1 / 3, 34 / 3, 1, 6.5),
        ],
    )


def test_margins_are_fit_on_validation_residuals_and_evaluated_on_test_split(
    predictions,
):
    expected = [(0.5, 1, 3, 1 / 3, 19 / 3, 5), (0.75, 2, 3, 2 / 3, 22 / 3, 4)]
    assert_rows(evaluation.promise_margins(predictions, [0.5, 0.75]), expected)


def test_open_order_is_at_risk_when_lower_clip_bound_exceeds_estimate(spark, tmp_path):
    tables = {**small_market.BASE_TABLES, "model_runs": [HALF_SCALE_RUN]}
    tables["market_orders"] = [
        *tables["market_orders"],
        order("o6", "c2", "invoiced", None, "04-01", None, "04-03"),
    ]
    tables["order_items"] = [*tables["order_items"], ("o6", 1, "p1", "s2", None, 1, 1)]
    assert_rows(
        scoring.at_risk_order_segments(spark, write_tables(tmp_path, **tables)),
        [
            ("category", "toys", 2, 1, 5),
            ("seller", "s1", 1, 0, 11),
            ("seller", "s2", 1, 1, -1),
            ("state", "RJ", 1, 1, -1),
            ("state", "SP", 1, 0, 11),
        ],
    )


@pytest.fixture(scope="module")
def requests_dir(spark, tmp_path_factory):
    def make_body(estimated_days: int) -> str:
        return json.dumps(
            {**dict.fromkeys(FEATURES, 1), "estimated_days": estimated_days}
        )

    requests = [
        (1, at("01-05"), make_body(10)),
        *[(2, at("01-20"), make_body(18))] * 2,
        (3, at("02-01"), make_body(16)),
    ]
    reloads = [
        (1, at("01-20"), None),
        (2, at("01-20"), "4layer"),
        (3, at("01-25"), "gone"),
        (4, at("02-02"), None),
    ]
    tables = {
        "scoring_requests": [*requests, (4, at("02-02"), "{}")],
        "model_reloads": reloads,
    }
    return write_tables(
        tmp_path_factory.mktemp("requests"), model_runs=[HALF_SCALE_RUN], **tables
    )


def test_drift_excludes_duplicate_and_invalid_requests(spark, requests_dir):
    drift_df = (
        scoring.request_drift(spark, requests_dir)
        .filter("feature = 'estimated_days'")
        .drop("feature")
    )
    assert_rows(
        drift_df, [(date(2018, 1, 1), 2, 2, 2, 1), (date(2018, 2, 1), 1, 3, 0, 0)]
    )


def test_failed_or_superseded_reload_serves_no_requests(spark, requests_dir):
    audit_df = scoring.reload_audit(spark, requests_dir).select(
        "reload_id", "succeeded", "n_requests"
    )
    assert_rows(audit_df, [(1, True, 0), (2, True, 2), (3, False, 0), (4, True, 1)])
