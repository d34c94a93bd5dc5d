"""Tests that lockstep training matches training each shard independently while using far fewer tasks."""

from __future__ import annotations

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from parcelwise.feature_spec import FEATURES, DatasetConfig
from parcelwise.model_store import ModelStore
from parcelwise.models.network import adam_pass
from parcelwise.operators.encoding import Vocabulary
from parcelwise.operators.preparation import FeatureEncoder, PreparedDataset
from parcelwise.operators.scaling import Scaler
from parcelwise.training import shards
from parcelwise.training.lockstep import _NetworkStack, run_adam_passes
from parcelwise.training.runs import (
    FOUR_LAYERS,
    TWO_LAYERS,
    initial_state,
    train,
    training_data,
)

N_TRAIN = 3_000
SIXTY_SHARDS = replace(TWO_LAYERS, shard_rows=50)
EPOCH_CONFIG = shards.EpochConfig(
    epoch=2, batch_size=16, learning_rate=1e-3, dropout=0.0, seed=1
)


@pytest.fixture(scope="module")
def data(spark):
    feature_exprs = (
        f"sin(id * {index}) AS {name}" for index, name in enumerate(FEATURES, 1)
    )
    df = spark.range(N_TRAIN + 500).selectExpr(
        "string(id) AS order_id",
        f"if(id < {N_TRAIN}, 'train', 'val') AS split",
        *feature_exprs,
        "9 + sin(id) AS target",
    )
    scaler = Scaler(FEATURES, (0.0,) * len(FEATURES), (1.0,) * len(FEATURES), N_TRAIN)
    encoder = FeatureEncoder(
        Vocabulary(
            spark.createDataFrame([], "feature string, value string, code int"), {}
        ),
        {},
    )
    with training_data(
        PreparedDataset(df, encoder, scaler, None, DatasetConfig()), SIXTY_SHARDS
    ) as sharded_data:
        yield sharded_data


def run_one_epoch(blocks_df, n_shards: int) -> tuple:
    result = shards.sweep(
        blocks_df,
        n_shards,
        SIXTY_SHARDS.sizes,
        initial_state(SIXTY_SHARDS, 9),
        EPOCH_CONFIG,
    )
    return result.val_loss, result.train_loss, result.state.tobytes()


def assert_stacked_matches_independent_training(config) -> None:
    rng = np.random.default_rng(0)
    start_state = initial_state(config, 0)
    shard_arrays = [
        rng.normal(size=(n, config.sizes[0] + 1)).astype(np.float32)
        for n in (1_100, 0, 1, 512, 37)
    ]
    batch_size = config.batch_size
    lr = config.learning_rate
    dropout = config.dropout
    shard_rngs = [np.random.default_rng(seed) for seed in range(len(shard_arrays))]
    states, errors = run_adam_passes(
        start_state, config.sizes, shard_arrays, batch_size, 2, lr, dropout, shard_rngs
    )
    for seed, shard in enumerate(shard_arrays):
        expected_state = start_state.copy()
        batches = [
            shard[i : i + batch_size].astype(float)
            for i in range(0, len(shard), batch_size)
        ]
        expected_error = adam_pass(
            expected_state,
            config.sizes,
            batches,
            2 * len(batches),
            lr,
            dropout,
            np.random.default_rng(seed),
        )
        np.testing.assert_allclose(states[seed], expected_state, rtol=1e-9, atol=1e-12)
        assert errors[seed] == pytest.approx(expected_error, rel=1e-12)


@pytest.mark.parametrize("dropout", [0.0, 0.3])
@pytest.mark.parametrize(
    "config", [FOUR_LAYERS, TWO_LAYERS, replace(FOUR_LAYERS, batch_size=700)]
)
def test_lockstep_training_matches_independent_adam(config, dropout):
    assert_stacked_matches_independent_training(replace(config, dropout=dropout))


def test_shards_share_tasks_without_changing_result(spark, data):
    n_cores = spark.sparkContext.defaultParallelism
    assert data.n_shards == 60 and data.shards.rdd.getNumPartitions() <= max(n_cores, 4)
    repartitioned_df = data.shards.repartitionById(data.n_shards, "shard")
    coalesced_df = data.shards.coalesce(1)
    assert (
        len(
            {
                run_one_epoch(df, data.n_shards)
                for df in (repartitioned_df, data.shards, coalesced_df)
            }
        )
        == 1
    )


def test_epoch_collects_one_aggregate_instead_of_one_model_per_shard(data, monkeypatch):
    original_collect = type(data.shards).collect
    row_counts = []

    def collect_spy(df):
        rows = original_collect(df)
        row_counts.append(len(rows))
        return rows

    monkeypatch.setattr(type(data.shards), "collect", collect_spy)
    aggregated_result = run_one_epoch(data.shards, data.n_shards)
    assert row_counts == [1]
    monkeypatch.setattr(shards, "MAX_COLLECTED", data.n_shards)
    assert run_one_epoch(
        data.shards, data.n_shards
    ) == aggregated_result and row_counts == [1, data.n_shards]


def test_training_run_collects_one_model_per_pass(spark, data, tmp_path, monkeypatch):
    original_add_in_order = shards._add_in_order
    result_counts = []

    def add_in_order_spy(results):
        results = list(results)
        result_counts.append(len(results))
        return original_add_in_order(results)

    monkeypatch.setattr(shards, "_add_in_order", add_in_order_spy)
    history = train(
        data, ModelStore(spark, str(tmp_path)), replace(SIXTY_SHARDS, epochs=2)
    )
    assert len(history) == 2 and result_counts == [1, 1, 1]


@pytest.mark.parametrize("n_features", [1, 15, 16])
def test_lockstep_training_supports_feature_subsets(n_features):
    assert_stacked_matches_independent_training(
        replace(FOUR_LAYERS, feature_cols=FEATURES[:n_features])
    )


def test_training_step_reuses_preallocated_buffers():
    stack = _NetworkStack(
        initial_state(FOUR_LAYERS, 0)[None],
        FOUR_LAYERS.sizes,
        n_copies=24,
        batch_size=16,
    )
    inputs = np.ones((24, 16, len(FEATURES) + 1))
    error = np.empty((1, 24, 16, 1))
    one_layer_bytes = error.nbytes * FOUR_LAYERS.hidden_dim
    tracemalloc.start()
    try:
        stack.forward(inputs, (), error)
        stack.backward(inputs, error, keep=1)
        stack.descend(1e-3, 1e-8)
        assert tracemalloc.get_traced_memory()[1] < one_layer_bytes / 2
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("passes_done", [0, 2, 5_000])
def test_model_replica_is_bitwise_identical_across_stack_sizes(passes_done):
    rng = np.random.default_rng(0)
    start_state = initial_state(FOUR_LAYERS, 0)
    shard_arrays = [
        rng.normal(size=(n, len(FEATURES) + 1)).astype(np.float32)
        for n in (700, 1_300, 650)
    ]
    single, stacked = (
        run_adam_passes(
            start_state,
            FOUR_LAYERS.sizes,
            shard_arrays[:n],
            16,
            passes_done,
            1e-3,
            0,
            (),
        )
        for n in (1, 3)
    )
    assert (single[0][0] == stacked[0][0]).all() and single[1][0] == stacked[1][0]
