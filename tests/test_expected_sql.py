"""Compare each job with its reference SQL query, if it has one, on generated, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from itertools import product

import pytest

from parcelwise.cli import available_jobs
from tests.support import assert_same_rows, run_reference_query

JOBS = available_jobs()
JOBS_WITH_SQL = [
    name
    for name in JOBS
    if files("parcelwise.plans.sql").joinpath(f"{name}.sql").is_file()
]

# Together, these jobs cover every rule for missing, duplicate and out-of-order values.
EDGE_CASE_JOBS = [
    "at_risk_order_segments",
    "category_metrics",
    "cohort_summary",
    "delay_histogram",
    "delivery_timing",
    "feature_matrix",
    "focus_states",
    "impute_medians",
    "installment_cash_flow",
    "installment_distribution",
    "item_outcomes",
    "lane_delivery_times",
    "order_facts",
    "order_features",
    "orders_over_time",
    "prepare_delivery_dataset",
    "repeat_purchase_by_lateness",
    "revenue_by_category",
    "review_by_delay_bucket",
    "review_distribution",
    "score_open_orders",
    "seller_describe",
    "seller_history_as_of",
    "seller_late_blame",
    "seller_metrics",
]

# On empty input, these jobs must return either well-defined values or no rows.
EMPTY_INPUT_JOBS = [
    "attribution_summary",
    "cohort_summary",
    "delay_histogram",
    "evaluate_saved_model",
    "model_swap_impact",
    "ops_report",
    "promise_date_backtest",
    "promise_margins",
    "regression_metrics",
    "reload_audit",
    "score_open_orders",
    "score_request_stream",
    "score_requests",
    "score_stream_reload",
    "seller_describe",
    "seller_history_as_of",
    "stream_state_reviews",
    "target_clip_bounds",
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently and yield their futures.

    On small tables, the queries spend most of their time waiting for job scheduling.
    """

    def run_job(name: str, data_dir: str):
        return JOBS[name](spark, data_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["tables"], params["name"]) for params in selected_params]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (tables, name): pool.submit(run_job, name, request.getfixturevalue(tables))
            for tables, name in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("tables", "name"),
    [
        *product(["sample_dir"], JOBS_WITH_SQL),
        *product(["odd_dir"], EDGE_CASE_JOBS),
        *product(["empty_dir"], EMPTY_INPUT_JOBS),
    ],
)
def test_job_matches_reference_sql(request, results, tables, name):
    expected = run_reference_query(name, request.getfixturevalue(tables))
    assert len(expected) > 0 or tables == "empty_dir"
    assert_same_rows(results[tables, name].result(), expected)
