"""Tests for model training: held-out accuracy, early stopping, reproducibility and failure recovery."""

from __future__ import annotations

from dataclasses import replace
from math import inf, nan

import numpy as np
import pytest

from parcelwise.feature_spec import FEATURES
from parcelwise.model_store import ModelStore
from parcelwise.models.network import adam_pass, outputs
from parcelwise.models.stopping import EpochLoss, best_epoch, is_overfitting
from parcelwise.operators.model_runs import select_epochs
from parcelwise.operators.preparation import prepare_dataset
from parcelwise.plans import evaluation, scoring
from parcelwise.plans import training as jobs
from parcelwise.training import shards
from parcelwise.training.runs import (
    FOUR_LAYERS,
    TWO_LAYERS,
    initial_state,
    train,
    training_data,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    run_reference_query,
    create_df,
    to_sorted_tuples,
    write_tables,
)

SHORT_CONFIG = replace(FOUR_LAYERS, epochs=5, patience=None)


@pytest.fixture(scope="module")
def feature_table(spark, tiny_dir):
    return spark.createDataFrame(run_reference_query("order_features", tiny_dir))


@pytest.fixture(scope="module")
def data(feature_table):
    with training_data(prepare_dataset(feature_table)) as dataset:
        yield dataset


@pytest.fixture(scope="module")
def unbroken(spark, data, tmp_path_factory):
    return train(
        data, ModelStore(spark, str(tmp_path_factory.mktemp("unbroken"))), SHORT_CONFIG
    )


def extract_losses(history) -> np.ndarray:
    return np.array([(entry.train_loss, entry.val_loss) for entry in history])


def assert_beats_both_baselines(predictions_pdf) -> None:
    test_pdf = predictions_pdf.query("split == 'test'")
    train_median = predictions_pdf.query("split == 'train'").actual_days.median()
    model_mae, estimate_mae, median_mae = (
        (days - test_pdf.actual_days).abs().mean()
        for days in (test_pdf.predicted_days, test_pdf.estimated_days, train_median)
    )
    assert predictions_pdf.predicted_days.notna().all()
    assert model_mae < 0.9 * min(estimate_mae, median_mae)


def test_default_run_beats_baselines_and_saves_complete_model(
    spark, sample_dir, tmp_path
):
    predictions_pdf = jobs.train_delivery_model(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert_beats_both_baselines(predictions_pdf)
    expected_splits = to_sorted_tuples(run_reference_query("split_dataset", sample_dir))
    assert (
        sorted(zip(predictions_pdf.order_id, predictions_pdf.split)) == expected_splits
    )

    store = ModelStore(spark, str(tmp_path))
    model = store.load()
    report = store.folder("4layer", "report")
    summary = report.read("summary").first()
    history_pdf = report.read("loss_history").toPandas()
    prepared_pdf = run_reference_query(
        "prepare_delivery_dataset", sample_dir
    ).to_pandas()
    errors = (
        outputs(model.layers, prepared_pdf[list(FEATURES)].to_numpy())
        - prepared_pdf.target
    )
    assert (errors[prepared_pdf.split == "val"] ** 2).mean() == pytest.approx(
        history_pdf.val_loss.min()
    )
    assert errors[prepared_pdf.split == "test"].abs().mean() == pytest.approx(
        summary.test_mae
    )
    assert model.clip == pytest.approx(
        (prepared_pdf.target.min(), prepared_pdf.target.max())
    )

    should_stop = (history_pdf.val_loss > history_pdf.train_loss).rolling(3).sum() == 3
    assert not should_stop[:-1].any()
    assert should_stop.iloc[-1] or len(history_pdf) == FOUR_LAYERS.epochs
    assert list(history_pdf.epoch[history_pdf.is_best]) == [
        history_pdf.val_loss.idxmin() + 1
    ]


def test_leak_free_run_beats_baselines_with_history_as_of_approval(spark, sample_dir):
    # Early stopping can end a run after as few as three epochs, so the model must beat the baselines by then.
    config = replace(SHORT_CONFIG, epochs=3, history="as_of")
    predictions = jobs.train_leak_free_model(spark, sample_dir, config=config).toArrow()
    assert_beats_both_baselines(predictions.to_pandas())
    cols = ["order_id", "seller_mean_delivery_days"]
    assert_same_rows(
        predictions.select(cols),
        run_reference_query("seller_history_as_of", sample_dir).select(cols),
    )


def test_runs_are_compared_on_same_data(spark, tiny_dir, tmp_path):
    configs = (SHORT_CONFIG, replace(TWO_LAYERS, epochs=4, patience=None))
    runs_pdf = jobs.compare_training_runs(
        spark, tiny_dir, str(tmp_path), configs
    ).toPandas()
    runs_pdf = runs_pdf.set_index("run_name")
    assert runs_pdf.n_parameters.to_dict() == {"4layer": 521, "2layer": 1665}
    assert runs_pdf.epochs_run.to_dict() == {"4layer": 5, "2layer": 4}
    assert list(runs_pdf.index[runs_pdf.is_best]) == [runs_pdf.val_mse.idxmin()]
    assert (runs_pdf.test_mae**2 <= runs_pdf.test_mse).all()

    target = (
        run_reference_query("prepare_delivery_dataset", tiny_dir)
        .to_pandas()
        .set_index("split")
        .target
    )
    baseline_mae = (target["test"] - target["train"].median()).abs().mean()
    assert list(runs_pdf.baseline_mae) == pytest.approx([baseline_mae, baseline_mae])
    assert ModelStore(spark, str(tmp_path)).run_names() == ["2layer", "4layer"]


def test_training_loss_decreases(spark, tiny_dir):
    history = to_sorted_tuples(
        jobs.training_loss_history(
            spark, tiny_dir, config=replace(TWO_LAYERS, epochs=3)
        )
    )
    assert [row[:2] for row in history] == [("2layer", 1), ("2layer", 2), ("2layer", 3)]
    assert history[-1][2] < history[0][2]


def test_resumed_run_matches_uninterrupted_run(spark, tiny_dir):
    epochs_pdf = (
        jobs.train_resume_after_stop(spark, tiny_dir, config=SHORT_CONFIG)
        .toPandas()
        .sort_values("epoch")
    )
    assert list(epochs_pdf.attempt) == [1, 1, 2, 2, 2]
    assert list(epochs_pdf.val_loss) == pytest.approx(
        list(epochs_pdf.unbroken_val_loss), rel=1e-10
    )


def test_crash_preserves_model_and_resume_skips_completed_epochs(
    spark, data, unbroken, tmp_path, monkeypatch
):
    trained_epochs = []

    def crash_once(*args):
        epoch_config = args[-1]
        trained_epochs.append(epoch_config and epoch_config.epoch)
        if trained_epochs == [1, 2, 3, 4]:
            raise ConnectionError("the cluster went away")
        return shards.sweep(*args)

    monkeypatch.setattr("parcelwise.training.runs.sweep", crash_once)
    with pytest.raises(ConnectionError):
        train(data, ModelStore(spark, str(tmp_path)), SHORT_CONFIG)
    store = ModelStore(spark, str(tmp_path))
    assert len(store.load("4layer").val_losses) == best_epoch(unbroken[:2])

    with pytest.raises(ValueError, match="other settings or data"):
        train(data, store, replace(SHORT_CONFIG, learning_rate=0.5), resume=True)
    assert (
        extract_losses(train(data, store, SHORT_CONFIG, resume=True))
        == extract_losses(unbroken)
    ).all()
    assert trained_epochs[4:] == [3, 4, 5, None]


def test_resume_rejects_changed_features(spark, data, feature_table, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    train(data, store, SHORT_CONFIG, stop_after=1)
    changed_df = feature_table.withColumn(
        "seller_late_rate", feature_table.seller_late_rate / 2
    )
    with training_data(prepare_dataset(changed_df)) as dataset, pytest.raises(
        ValueError, match="other settings or data"
    ):
        train(dataset, store, SHORT_CONFIG, resume=True)
    with pytest.raises(ValueError, match="not prepared"):
        train(data, store, replace(SHORT_CONFIG, history="as_of"), resume=True)


def test_batch_size_determines_step_count_on_large_dataset(spark, data, tmp_path):
    # All rows are identical, so one epoch on a shard is equivalent to n_steps optimizer steps on a single row.
    n_rows = 20_000
    example = np.append(np.ones(len(FEATURES)), 9)
    feature_exprs = (f"1D AS {name}" for name in FEATURES)
    df = spark.range(n_rows).selectExpr(
        "string(id) AS order_id", "'train' AS split", *feature_exprs, "9D AS target"
    )
    prepared = replace(
        data.prepared, rows=df, scaler=data.prepared.scaler._replace(n_rows=n_rows)
    )
    config = replace(SHORT_CONFIG, epochs=1, learning_rate=1e-7, min_shards=1)
    assert replace(config, shard_rows=3_000).shard_count(n_rows) == 7
    with training_data(prepared, config) as dataset:
        for batch_size, n_steps in [(16, 1_250), (64, 313)]:
            store, state = ModelStore(
                spark, str(tmp_path / str(batch_size))
            ), initial_state(config, 9)
            train(dataset, store, replace(config, batch_size=batch_size))
            adam_pass(
                state,
                config.sizes,
                [example[None]] * n_steps,
                0,
                config.learning_rate,
                0,
                None,
            )
            bias_delta = store.load("4layer").layers[-1].bias[0] - 9
            assert (
                bias_delta == pytest.approx(state[0, -1] - 9)
                and abs(bias_delta) > 0.9 * n_steps * config.learning_rate
            )


def test_evaluation_reuses_split_history_and_features_from_training(
    spark, tiny_dir, tmp_path
):
    feature_cols = ("seller_mean_delivery_days", "estimated_days")
    config = replace(
        SHORT_CONFIG,
        run_name="own",
        epochs=2,
        seed=7,
        history="as_of",
        feature_cols=feature_cols,
    )
    predictions_df = jobs.train_delivery_model(
        spark, tiny_dir, str(tmp_path), config
    ).where("split = 'test'")
    comparison_df = evaluation.prediction_comparison(
        spark, tiny_dir, str(tmp_path), "own"
    )
    assert_same_rows(comparison_df, predictions_df.select(*comparison_df.columns))

    summary_df = (
        ModelStore(spark, str(tmp_path)).folder("own", "report").read("summary")
    )
    metrics_df = evaluation.regression_metrics(spark, tiny_dir, str(tmp_path)).where(
        "split = 'test'"
    )
    assert_rows(
        metrics_df.select("mse", "mae"),
        to_sorted_tuples(summary_df.select("test_mse", "test_mae")),
    )
    responses = scoring.score_requests(
        spark, tiny_dir, model_dir=str(tmp_path), run_name="own"
    ).collect()
    assert {row.top_features.split(",")[0] for row in responses} == set(feature_cols)


def test_delay_model_is_unclipped_and_rejected_for_delivery_scoring(
    spark, sample_dir, tmp_path
):
    delays_pdf = jobs.train_delay_model(
        spark, sample_dir, str(tmp_path), replace(jobs.DELAY, epochs=5)
    ).toPandas()
    test_pdf = delays_pdf.query("split == 'test'")
    train_mean = delays_pdf.query("split == 'train'").delay_days.mean()
    model_mse, *baseline_mses = (
        ((test_pdf.delay_days - pred) ** 2).mean()
        for pred in (test_pdf.predicted_delay_days, train_mean, 0)
    )
    assert (
        model_mse < 0.9 * min(baseline_mses) and test_pdf.predicted_delay_days.min() < 0
    )
    with pytest.raises(ValueError, match="predicts delay_days"):
        scoring.score_requests(
            spark, sample_dir, model_dir=str(tmp_path), run_name="delay"
        )


def test_ablation_with_all_features_outperforms_estimate_only(
    spark, sample_dir, tmp_path
):
    pdf = jobs.feature_ablation(
        spark, sample_dir, str(tmp_path), replace(SHORT_CONFIG, epochs=3)
    ).toPandas()
    mae_by_run = (
        (pdf.predicted_days - pdf.actual_days).abs().groupby(pdf.run_name).mean()
    )
    assert dict(zip(pdf.run_name, pdf.n_features)) == {
        name: len(cols) for name, cols in jobs.ABLATIONS.items()
    }
    baseline_mae = (pdf.actual_days - pdf.actual_days.median()).abs().mean()
    assert mae_by_run.all_features < mae_by_run.estimate_only < 0.95 * baseline_mae
    assert ModelStore(spark, str(tmp_path)).load("estimate_only").feature_cols == (
        "estimated_days",
    )


def test_losses_are_independent_of_partitioning_and_merge_fan_in(
    spark, feature_table, unbroken, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "MERGE_FAN_IN", 3)
    with training_data(
        prepare_dataset(feature_table.repartition(7, "total_price"))
    ) as dataset:
        history = train(dataset, ModelStore(spark, str(tmp_path)), SHORT_CONFIG)
    np.testing.assert_allclose(
        extract_losses(history), extract_losses(unbroken), rtol=1e-10
    )


def test_only_train_split_updates_weights(spark, data, unbroken, tmp_path):
    df = data.prepared.rows
    corrupted_df = df.selectExpr(
        *(
            "if(split = 'train', target, 99D) AS target" if c == "target" else c
            for c in df.columns
        )
    )
    with training_data(replace(data.prepared, rows=corrupted_df)) as dataset:
        history = train(
            dataset, ModelStore(spark, str(tmp_path)), replace(SHORT_CONFIG, patience=3)
        )
    np.testing.assert_allclose(
        extract_losses(history)[:, 0], extract_losses(unbroken)[:3, 0], rtol=1e-10
    )


def test_trained_model_scores_open_orders_with_saved_encoder(
    spark, data, tiny_dir, small_dir, tmp_path
):
    store = ModelStore(spark, str(tmp_path))
    train(data, store, replace(SHORT_CONFIG, epochs=1))
    encoder = store.load_encoder(store.load("4layer"))
    assert encoder.medians == data.prepared.encoder.medians
    assert_same_rows(encoder.vocabulary.table, data.prepared.encoder.vocabulary.table)
    ((order_id, days, *_),) = to_sorted_tuples(
        scoring.score_open_orders(spark, small_dir, model_dir=str(tmp_path))
    )
    assert order_id == "o5"
    assert data.prepared.clip.low <= days <= data.prepared.clip.high


def test_predicts_all_edge_case_orders_with_underfilled_shards(spark, odd_dir):
    predictions_pdf = jobs.train_delivery_model(
        spark, odd_dir, config=SHORT_CONFIG
    ).toPandas()
    prepared_pdf = run_reference_query("prepare_delivery_dataset", odd_dir).to_pandas()
    assert sorted(predictions_pdf.order_id) == sorted(prepared_pdf.order_id)
    assert predictions_pdf.predicted_days.between(
        prepared_pdf.target.min(), prepared_pdf.target.max()
    ).all()


def test_training_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(ValueError, match="no train rows"):
        jobs.train_delivery_model(spark, write_tables(tmp_path))


def test_early_stopping_matches_between_training_and_log_replay(spark):
    runs = {
        "a_streak_after_a_break": (
            [9, 5, 4, 3, 2, 1, 1],
            [8, 6, 3, 4, 3, 5, 0],
            (6, True, 3, 3),
        ),
        "b_fires_on_the_last_epoch": ([1, 1, 1], [4, 3, 2], (3, True, 3, 2)),
        "c_equal_is_not_above": ([2, 2, 2, 2], [2, 2, 2, 2], (4, False, 1, 2)),
        "d_nan_breaks_a_streak": (
            [1, 1, 1, 1, nan, 1],
            [5, 4, nan, 3, 2, 6],
            (6, False, 5, 2),
        ),
        "e_nothing_to_keep": ([1, 1], [inf, nan], (2, False, None, None)),
    }
    runs_df = create_df(
        spark,
        [
            (name, train_losses, val_losses)
            for name, (train_losses, val_losses, _) in runs.items()
        ],
        "run_name string, train_losses array<double>, val_losses array<double>",
    )
    assert_rows(
        select_epochs(runs_df),
        [(name, len(run[0]), *run[2]) for name, run in runs.items()],
    )

    for (
        train_losses,
        val_losses,
        (stop_epoch, stopped_early, expected_best_epoch, _),
    ) in runs.values():
        history = [
            EpochLoss(epoch, 1, *losses)
            for epoch, losses in enumerate(zip(train_losses, val_losses), 1)
        ]
        assert [is_overfitting(history[:n], 3) for n in range(stop_epoch + 1)] == [
            False
        ] * stop_epoch + [stopped_early]
        assert best_epoch(history[:stop_epoch]) == expected_best_epoch
