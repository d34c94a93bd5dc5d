"""Retrain the delivery model on new orders and backtest retraining on historical data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.sql import double, aliased_columns, timestamp_literal
from parcelwise.functions.temporal import date_after
from parcelwise.model_store import ModelStore, load_model, resolve_model_store
from parcelwise.models.delivery_model import DeliveryModel
from parcelwise.operators import features
from parcelwise.operators.open_orders import with_prediction
from parcelwise.operators.order_upsert import ORDER_COLUMNS
from parcelwise.operators.orders import APPROVED, DELIVERED
from parcelwise.operators.preparation import prepare_variants
from parcelwise.operators.quantiles import WHOLE_TABLE, exact_quantiles
from parcelwise.operators.splitting import (
    IS_TRAIN,
    IS_VAL,
    assign_split,
    split_materialized,
    materialize_for_split,
)
from parcelwise.plans.features import read_feature_tables
from parcelwise.plans.ingestion import order_export_upsert
from parcelwise.session import concurrently
from parcelwise.sources.published import publish
from parcelwise.sources.scratch import materialize, create_scratch_folder
from parcelwise.sources.tables import build_arrow_table
from parcelwise.training.report import train_and_report
from parcelwise.training.runs import TrainingConfig

CANDIDATE = TrainingConfig("candidate")
BACKTEST = TrainingConfig("backtest", history="as_of", epochs=20, patience=None)
QUARTERS = tuple(date(2023, month, 1) for month in (1, 4, 7, 10))
# Minimum number of orders needed for every split to be non-empty.
MIN_TRAINING_ORDERS = 5

_DECISION_SCHEMA = """incumbent_run string, candidate_run string, incumbent_val_mae double,
    candidate_val_mae double, promoted boolean"""


def _same_weights(model: DeliveryModel, other: DeliveryModel) -> bool:
    weights, other_weights = (
        np.concatenate([np.append(*layer) for layer in m.layers])
        for m in (model, other)
    )
    return weights.shape == other_weights.shape and np.allclose(weights, other_weights)


def _load_incumbent(
    store: ModelStore, serving: DeliveryModel, candidate: DeliveryModel
) -> DeliveryModel:
    """Return the serving model, or its predecessor if the candidate is already serving, so reruns are idempotent."""
    promotion = store.last_promotion()
    return promotion[1] if promotion and _same_weights(serving, candidate) else serving


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    config: TrainingConfig = CANDIDATE,
) -> DataFrame:
    """Upsert the order exports, retrain, promote the candidate only if it is better, and forecast open orders.

    Promotion requires a strictly lower mean absolute error on the validation split. The incumbent is the
    store's serving model, falling back to the one in ``model_runs``. Under ``output_dir``, writes the order
    table to ``orders``, and ``decision`` and ``expected_by`` to ``forecast``. Returns both models' predictions
    for the validation, test and open orders.
    """
    store = resolve_model_store(spark, model_dir)
    output_dir = output_dir or create_scratch_folder(spark, "retraining")
    serving = load_model(spark, data_dir, store.root if store.default_name() else None)
    if (config.target, config.history) != (
        serving.recipe.target,
        serving.recipe.history,
    ):
        raise ValueError(
            f"A candidate must have the target and history of the serving model: {serving.recipe}"
        )
    if store.last_promotion() is None:
        # Pin the serving model so that runs saved during training cannot replace it.
        store.promote(serving, replaced=serving)

    orders = order_export_upsert(spark, data_dir, f"{output_dir}/orders").select(
        *ORDER_COLUMNS
    )
    tables = read_feature_tables(spark, data_dir)._replace(market_orders=orders)
    features_df = features.cohort_and_open_features(tables, config.history)
    split_df = assign_split(features_df, seed=config.seed, among="NOT is_open")
    (prepared,) = prepare_variants(
        split_df.filter("NOT is_open"), config.recipe, [config.feature_cols]
    )
    train_and_report(prepared, store, config)

    candidate = store.load(config.run_name)
    incumbent = _load_incumbent(store, serving, candidate)
    encoder = store.load_encoder(candidate)
    scored_df = with_prediction(
        split_df.filter(f"is_open OR NOT {IS_TRAIN}"),
        encoder,
        candidate,
        "candidate_days",
    )
    scored_df = with_prediction(
        scored_df, store.load_encoder(incumbent) or encoder, incumbent, "incumbent_days"
    )
    eval_cols = aliased_columns(
        split="coalesce(split, 'open')", actual_days="delivery_days"
    )
    columns = ("order_id", *eval_cols, "incumbent_days", "candidate_days", APPROVED)
    scored_df = materialize(scored_df.select(*columns), "contest")

    mae_exprs = {
        f"{role}_val_mae": f"avg(abs({role}_days - actual_days))"
        for role in ("incumbent", "candidate")
    }
    metrics = scored_df.filter(IS_VAL).agg(*aliased_columns(**mae_exprs)).first()
    promoted = (
        metrics.candidate_val_mae is not None
        and metrics.candidate_val_mae < metrics.incumbent_val_mae
    )
    best_model, pred_col = (
        (candidate, "candidate_days") if promoted else (incumbent, "incumbent_days")
    )
    forecast_df = scored_df.select(
        "*",
        F.lit(best_model.run_name).alias("serving_run"),
        *aliased_columns(
            expected_by=f"if(split = 'open', {date_after(APPROVED, pred_col)}, NULL)"
        ),
    )
    if promoted:
        store.promote(candidate, replaced=incumbent)
    run_names = {
        "incumbent_run": incumbent.run_name,
        "candidate_run": candidate.run_name,
    }
    open_orders = forecast_df.filter("split = 'open'")
    forecast_tables = {
        "decision": build_arrow_table(
            [{**run_names, **metrics.asDict(), "promoted": promoted}], _DECISION_SCHEMA
        ),
        "expected_by": open_orders.selectExpr(
            "order_id", "serving_run", f"{pred_col} AS predicted_days", "expected_by"
        ),
    }
    publish(spark, f"{output_dir}/forecast", forecast_tables)
    return forecast_df.drop(APPROVED)


def _backtest_period(
    orders: DataFrame,
    store: ModelStore,
    config: TrainingConfig,
    cutoff: date,
    end: date | None,
) -> DataFrame:
    """Train on orders delivered before ``cutoff`` and score those approved in ``[cutoff, end)``."""
    history_df = orders.filter(
        f"greatest({APPROVED}, {DELIVERED}) < {timestamp_literal(cutoff)}"
    )
    medians = exact_quantiles(history_df, ["delivery_days"], [0.5])
    n_known, (median,) = medians.get((WHOLE_TABLE, "delivery_days"), (0, [None]))
    holdout_df = orders.filter(f"{APPROVED} >= {timestamp_literal(cutoff)}").drop(
        "shuffle_key"
    )
    if end:
        holdout_df = holdout_df.filter(f"{APPROVED} < {timestamp_literal(end)}")

    if n_known < MIN_TRAINING_ORDERS:
        scored_df = holdout_df.select(
            "*", *aliased_columns(predicted_days=double(None))
        )
    else:
        run_config = replace(config, run_name=f"{config.run_name}-{cutoff}")
        (prepared,) = prepare_variants(
            split_materialized(history_df),
            run_config.recipe,
            [run_config.feature_cols],
            fill_from="train_or_zero",
        )
        train_and_report(prepared, store, run_config)
        model = store.load(run_config.run_name)
        scored_df = with_prediction(
            holdout_df, store.load_encoder(model), model, "predicted_days"
        )
    period_cols = aliased_columns(
        cutoff=f"DATE '{cutoff}'", n_known=f"{n_known}L", baseline_days=double(median)
    )
    label_cols = aliased_columns(actual_days="delivery_days")
    return scored_df.select(
        "order_id", *period_cols, *label_cols, "estimated_days", "predicted_days"
    )


def rolling_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    cutoffs: Sequence[date] = QUARTERS,
    config: TrainingConfig = BACKTEST,
) -> DataFrame:
    """Run a walk-forward backtest: at each cutoff, train on prior deliveries and score the next period's orders.

    Unlike a random split, this measures the error the model would have had in production. Returns every order
    from the first cutoff on with its prediction (null with fewer than five prior deliveries) and the median prior
    delivery time as a baseline. Publishes the MAE of the model, baseline and estimate per cutoff as ``errors``.
    """
    if not cutoffs:
        raise ValueError("There must be at least one cut-off")
    features_df = features.order_features(
        read_feature_tables(spark, data_dir), config.history, (APPROVED, DELIVERED)
    )
    orders = materialize_for_split(features_df, seed=config.seed)
    run_period = partial(
        _backtest_period, orders, resolve_model_store(spark, model_dir), config
    )
    period_dfs = concurrently(
        spark,
        *(
            partial(run_period, *period)
            for period in pairwise([*sorted(set(cutoffs)), None])
        ),
    )
    predictions = materialize(reduce(DataFrame.union, period_dfs), "backtest")
    pred_cols = {
        "mae_model": "predicted_days",
        "mae_baseline": "baseline_days",
        "mae_estimate": "estimated_days",
    }
    mae_exprs = {
        metric: f"avg(abs({pred_col} - actual_days))"
        for metric, pred_col in pred_cols.items()
    }
    errors_by_cutoff = predictions.groupBy("cutoff", "n_known").agg(
        *aliased_columns(n_orders="count(*)", **mae_exprs)
    )
    publish(spark, output_dir, {"errors": errors_by_cutoff})
    return predictions
