"""Tests for retrained model promotion and rolling backtests."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from parcelwise.model_store import ModelStore
from parcelwise.operators import splitting
from parcelwise.operators.order_upsert import ORDER_COLUMNS
from parcelwise.plans import retraining, scoring
from parcelwise.sources.published import OutputFolder
from parcelwise.sources.schemas import MARKETPLACE_SCHEMAS
from parcelwise.sources.scratch import materialize
from tests.support import (
    assert_rows,
    assert_same_rows,
    run_reference_query,
    read_input_rows,
    write_tables,
)

SHORT_CONFIG = replace(retraining.CANDIDATE, epochs=3)
UNTRAINED_CONFIG = replace(SHORT_CONFIG, epochs=1, learning_rate=1e-9)


def read_marketplace_tables(data_dir: str) -> dict[str, list[dict]]:
    return {name: read_input_rows(data_dir, name) for name in MARKETPLACE_SCHEMAS}


def test_incumbent_keeps_serving_when_candidate_is_worse(spark, tiny_dir, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        model_runs=read_input_rows(tiny_dir, "model_runs"),
        **read_marketplace_tables(tiny_dir),
    )
    result_df = retraining.retrain_and_promote(
        spark,
        data_dir,
        str(tmp_path / "out"),
        str(tmp_path / "models"),
        UNTRAINED_CONFIG,
    )
    assert_rows(result_df.select("serving_run").distinct(), [("4layer",)])
    assert ModelStore(spark, str(tmp_path / "models")).load().run_name == "4layer"
    forecast_df = result_df.where("split = 'open'").selectExpr(
        "order_id", "incumbent_days AS predicted_days", "expected_by"
    )
    assert_same_rows(
        forecast_df,
        run_reference_query("score_open_orders", tiny_dir).select(forecast_df.columns),
    )
    holdout_df = spark.createDataFrame(
        run_reference_query("split_dataset", tiny_dir)
    ).where("split != 'train'")
    assert_same_rows(
        result_df.where("expected_by IS NULL").select("order_id", "split"), holdout_df
    )


def test_promoted_model_keeps_serving_after_rerun_and_worse_candidate(
    spark, tiny_dir, tmp_path
):
    weak_incumbent = {
        **read_input_rows(tiny_dir, "model_runs")[0],
        "run_name": "2layer",
        "clip_low": 90,
        "clip_high": 99,
    }
    canceled_order_id = run_reference_query("score_open_orders", tiny_dir)["order_id"][
        0
    ].as_py()
    exports = [
        (
            1,
            "orders",
            datetime(2024, 1, 2),
            f"{','.join(ORDER_COLUMNS)}\n{canceled_order_id},,canceled,,,,,",
        )
    ]
    data_dir = write_tables(
        tmp_path / "in",
        model_runs=[weak_incumbent],
        csv_exports=exports,
        **read_marketplace_tables(tiny_dir),
    )
    output_dir = str(tmp_path / "out")
    model_dir = str(tmp_path / "models")

    def run_retraining(config):
        result = retraining.retrain_and_promote(
            spark, data_dir, output_dir, model_dir, config
        ).toArrow()
        return (
            result,
            OutputFolder(spark, f"{output_dir}/forecast").read("decision").first(),
        )

    first_result, promotion = run_retraining(SHORT_CONFIG)
    assert (
        promotion.promoted
        and promotion.incumbent_run == "2layer"
        and set(first_result["serving_run"].to_pylist()) == {"candidate"}
    )
    assert canceled_order_id not in first_result["order_id"].to_pylist()
    scores_df = scoring.score_requests(spark, tiny_dir, model_dir=model_dir)
    assert_same_rows(run_retraining(SHORT_CONFIG)[0], first_result)

    rejection = run_retraining(UNTRAINED_CONFIG)[1]
    assert not rejection.promoted and rejection.incumbent_val_mae == pytest.approx(
        promotion.candidate_val_mae
    )
    assert_same_rows(
        scoring.score_requests(spark, tiny_dir, model_dir=model_dir), scores_df
    )


def test_backtest_does_not_leak_post_cutoff_data(spark, tiny_dir, tmp_path):
    cutoff = datetime(2023, 7, 1)
    tables = read_marketplace_tables(tiny_dir)
    kwargs = {
        "cutoffs": [cutoff.date(), date(2020, 1, 1)],
        "config": replace(retraining.BACKTEST, epochs=2),
    }
    result = retraining.rolling_backtest(
        spark, tiny_dir, str(tmp_path / "out"), str(tmp_path / "a"), **kwargs
    )
    result = result.toPandas()
    first_fold = result[result.cutoff < cutoff.date()]
    second_fold = result[result.cutoff == cutoff.date()]
    assert len(result) == len(run_reference_query("order_features", tiny_dir))
    assert (
        (first_fold.n_known == 0).all()
        and first_fold.predicted_days.isna().all()
        and second_fold.predicted_days.notna().all()
    )

    delivery_dates = {
        order["order_id"]: order["order_delivered_customer_date"]
        for order in tables["market_orders"]
    }
    known_orders = first_fold[first_fold.order_id.map(delivery_dates) < cutoff]
    errors_df = (
        OutputFolder(spark, str(tmp_path / "out")).read("errors").where("n_known > 0")
    )
    baseline_mae = (
        (second_fold.actual_days - known_orders.actual_days.median()).abs().mean()
    )
    assert_rows(
        errors_df.select("n_known", "n_orders", "mae_baseline"),
        [(len(known_orders), len(second_fold), baseline_mae)],
    )

    for order in tables["market_orders"]:
        if (order["order_delivered_customer_date"] or cutoff) > cutoff:
            order["order_delivered_customer_date"] += timedelta(days=90)
    retraining.rolling_backtest(
        spark,
        write_tables(tmp_path / "in", **tables),
        None,
        str(tmp_path / "b"),
        **kwargs,
    )
    original_run, shifted_run = (
        ModelStore(spark, str(tmp_path / name)).load("backtest-2023-07-01")
        for name in "ab"
    )
    assert original_run.val_losses == pytest.approx(shifted_run.val_losses, rel=1e-9)


def test_backtest_trains_on_five_orders_without_seller_history(spark, odd_dir):
    config = replace(retraining.BACKTEST, epochs=1)
    result_df = retraining.rolling_backtest(
        spark, odd_dir, cutoffs=[date(2018, 5, 20)], config=config
    )
    assert_rows(
        result_df.selectExpr("min(n_known)", "count(*)", "count(predicted_days)"),
        [(5, 2, 2)],
    )


def test_backtest_materializes_features_once_for_all_cutoffs(
    spark, odd_dir, monkeypatch
):
    materialized_columns = []

    def materialize_spy(df, label):
        materialized_columns.append(df.columns)
        return materialize(df, label)

    for module in (retraining, splitting):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    config = replace(retraining.BACKTEST, epochs=1)
    result_df = retraining.rolling_backtest(
        spark, odd_dir, cutoffs=[date(2018, 5, 20), date(2018, 5, 21)], config=config
    )
    assert_rows(result_df.selectExpr("count(*)", "count(predicted_days)"), [(2, 2)])
    assert sum("total_price" in columns for columns in materialized_columns) == 1
