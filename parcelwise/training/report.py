"""Training reports stored alongside a completed run's model: loss history and test metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa

from parcelwise.model_store import ModelStore
from parcelwise.models.inference import predict_from_scaled
from parcelwise.models.stopping import EPOCH_FIELDS, EpochLoss, best_epoch
from parcelwise.operators.evaluation import regression_errors
from parcelwise.operators.preparation import PreparedDataset
from parcelwise.operators.splitting import IS_TEST
from parcelwise.session import concurrently
from parcelwise.sources.published import Version
from parcelwise.sources.tables import build_arrow_table
from parcelwise.training.runs import (
    TrainingConfig,
    train,
    train_variants,
    training_data,
)
from parcelwise.training.shards import all_finite

log = logging.getLogger(__name__)

_HISTORY_SCHEMA = f"run_name string, {EPOCH_FIELDS}, is_best boolean"
_SUMMARY_SCHEMA = """run_name string, n_parameters bigint, n_train bigint, n_test bigint,
    epochs_run int, best_epoch int, val_mse double, test_mse double, test_mae double"""


def history_table(run_name: str, history: Sequence[EpochLoss]) -> pa.Table:
    """Return a run's loss history as an Arrow table, with ``is_best`` marking the best epoch."""
    selected_epoch = best_epoch(history)
    rows = (
        {
            "run_name": run_name,
            **loss._asdict(),
            "is_best": loss.epoch == selected_epoch,
        }
        for loss in history
    )
    return build_arrow_table(rows, _HISTORY_SCHEMA)


def publish_report(
    store: ModelStore,
    run_name: str,
    history: Sequence[EpochLoss],
    prepared: PreparedDataset,
) -> Version:
    """Publish ``loss_history`` and a one-row ``summary`` under the run's name.

    Test metrics are computed with the model reloaded from the store, not the in-memory one.
    """
    model = store.load(run_name)
    test_predictions = prepared.examples.filter(IS_TEST).withColumn(
        "output", predict_from_scaled([model])[0]
    )
    metrics = test_predictions.agg(*regression_errors()).first()
    selected_epoch = best_epoch(history)
    summary = {
        "run_name": run_name,
        "n_parameters": model.n_parameters,
        "n_train": prepared.scaler.n_rows,
        "n_test": metrics.n_rows,
        "epochs_run": len(history),
        "best_epoch": selected_epoch,
        "val_mse": history[selected_epoch - 1].val_loss,
        "test_mse": metrics.mse,
        "test_mae": metrics.mae,
    }
    log.info("Finished: %s", summary)
    tables = {
        "loss_history": history_table(run_name, history),
        "summary": build_arrow_table([summary], _SUMMARY_SCHEMA),
    }
    return store.folder(run_name, "report").publish(tables)


def train_and_report(
    prepared: PreparedDataset,
    store: ModelStore,
    config: TrainingConfig,
    resume: bool = False,
) -> Version:
    """Train a model, save it to ``store`` and publish its report."""
    with training_data(prepared, config) as data:
        history = train(data, store, config, resume)
    return publish_report(store, config.run_name, history, prepared)


def train_and_report_variants(
    variants: Mapping[str, PreparedDataset], store: ModelStore, config: TrainingConfig
) -> None:
    """Like :func:`train_and_report`, for variants that share a split but have their own run name and features.

    A variant that is a subset of another reuses the superset's packed data and trains in the same passes.
    """
    widest_first = sorted(variants, key=lambda name: -len(variants[name].feature_cols))
    groups: dict[str, dict[str, PreparedDataset]] = {}
    for name in widest_first:
        superset_name = next(
            (other for other in groups if variants[other].includes(variants[name])),
            name,
        )
        groups.setdefault(superset_name, {})[name] = variants[name]

    def train_group(superset_name: str, group: Mapping[str, PreparedDataset]) -> None:
        with training_data(group[superset_name], config) as data:
            if len(group) == 1 or all_finite(data.shards):
                histories = train_variants(data, store, group, config)
                pending_tasks = [
                    partial(publish_report, store, name, histories[name], group[name])
                    for name in group
                ]
            else:
                # Train separately: a zero weight cannot mask an infinite value for runs that exclude its feature.
                pending_tasks = [
                    partial(train_group, name, {name: group[name]}) for name in group
                ]
        concurrently(store.spark, *pending_tasks)

    concurrently(
        store.spark, *(partial(train_group, *group) for group in groups.items())
    )
