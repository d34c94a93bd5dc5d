"""Tests for saving, loading and selecting models."""

from __future__ import annotations

import numpy as np
import pytest

from parcelwise.model_store import ModelStore
from parcelwise.models import delivery_model
from parcelwise.models.delivery_model import ModelNotFoundError, select_model
from parcelwise.plans import evaluation, scoring, streams
from tests.support import (
    assert_rows,
    assert_same_rows,
    run_reference_query,
    create_df,
    read_input_rows,
)


@pytest.fixture(scope="module")
def runs(tiny_dir):
    return {row["run_name"]: row for row in read_input_rows(tiny_dir, "model_runs")}


def summarise_run(run: dict) -> tuple:
    activations = (1 - np.array(run["scaler_mean"])) / run["scaler_scale"]
    parameters = []
    for layer_index, layer in enumerate(run["layers"]):
        activations = (
            np.array(layer["weight"])
            @ (activations.clip(min=0) if layer_index else activations)
            + layer["bias"]
        )
        parameters += [*np.ravel(layer["weight"]), *layer["bias"]]
    metadata = (
        run["run_name"],
        run["hidden_dim"],
        run["num_hidden"],
        17,
        len(parameters),
    )
    return (
        *metadata,
        np.abs(parameters).sum(),
        run["clip_low"],
        run["clip_high"],
        activations[0],
    )


def test_round_trip_preserves_model_values(spark, tiny_dir, runs, tmp_path):
    summary_df = evaluation.import_models(spark, tiny_dir, str(tmp_path))
    assert_rows(
        summary_df,
        [(*summarise_run(runs[name]), name == "4layer") for name in sorted(runs)],
    )
    loaded_runs = (
        ModelStore(spark, str(tmp_path))
        .runs()
        .drop("recipe", "encoder_version")
        .toArrow()
        .to_pylist()
    )
    np.testing.assert_equal({row["run_name"]: row for row in loaded_runs}, runs)


def test_saving_existing_name_overwrites_only_that_model(spark, runs, tmp_path):
    names = ["", "..", "2layer", "2layer ", "a/b*[é]%20", "unnamed"]
    for name in names:
        ModelStore(spark, str(tmp_path)).save({**runs["trial"], "run_name": name})
    ModelStore(spark, str(tmp_path)).save(runs["2layer"])

    store = ModelStore(spark, str(tmp_path))
    hidden_dims_df = store.runs().select("run_name", "hidden_dim")
    assert_rows(
        hidden_dims_df, [(name, 32 if name == "2layer" else 4) for name in names]
    )
    assert store.default_name() == store.load().run_name == "unnamed"
    with pytest.raises(ModelNotFoundError, match="2Layer"):
        store.load("2Layer")


def test_clipping_is_disabled_when_one_bound_is_missing(spark, runs):
    assert (
        select_model(
            create_df(spark, [{**runs["2layer"], "clip_high": None}], "model_runs")
        ).clip
        is None
    )


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_requests,
        scoring.score_open_orders,
        evaluation.evaluate_saved_model,
        streams.score_request_stream,
        streams.score_stream_reload,
    ],
)
def test_scoring_without_model_raises(spark, small_dir, job):
    with pytest.raises(ModelNotFoundError):
        job(spark, small_dir)


def test_models_exceeding_job_parameter_limit_are_scored_in_batches(
    spark, tiny_dir, monkeypatch
):
    monkeypatch.setattr(delivery_model, "MAX_SHIPPED_PARAMETERS", 4_000)
    assert_same_rows(
        scoring.model_swap_impact(spark, tiny_dir),
        run_reference_query("model_swap_impact", tiny_dir),
    )
    assert_same_rows(
        streams.score_stream_reload(spark, tiny_dir),
        run_reference_query("score_stream_reload", tiny_dir),
    )
