"""Tests that training runs on different feature sets share data passes but are otherwise independent."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from parcelwise.feature_spec import CATEGORICAL_SOURCE_COLUMNS, NUMERIC_FEATURES
from parcelwise.model_store import ModelStore
from parcelwise.operators.preparation import prepare_variants
from parcelwise.plans.training import feature_ablation
from parcelwise.training import runs, shards
from parcelwise.training.report import train_and_report_variants
from tests.support import write_tables

SHORT_CONFIG = replace(runs.FOUR_LAYERS, epochs=3, patience=None)
FEATURE_SETS = {
    "narrow": ("total_freight", "estimated_days"),
    "wide": ("estimated_days", "total_price", "total_freight"),
}


def prepare_test_variants(spark, total_price_expr: str) -> dict:
    df = spark.range(300).selectExpr(
        "id",
        "string(id) AS order_id",
        "CASE WHEN id < 200 THEN 'train' WHEN id < 250 THEN 'val' ELSE 'test' END AS split",
        *(
            f"sin(id * {index}) AS {name}"
            for index, name in enumerate(NUMERIC_FEATURES, 1)
        ),
        *(f"'a' AS {name}" for name in CATEGORICAL_SOURCE_COLUMNS.values()),
        "9 + sin(id) AS delivery_days",
    )
    df = df.withColumn("total_price", F.expr(total_price_expr)).coalesce(1)
    return dict(
        zip(
            FEATURE_SETS,
            prepare_variants(df, SHORT_CONFIG.recipe, list(FEATURE_SETS.values())),
        )
    )


def compute_independent_losses(spark, prepared, model_dir) -> list[float]:
    with runs.training_data(prepared) as data:
        history = runs.train(
            data,
            ModelStore(spark, str(model_dir)),
            replace(SHORT_CONFIG, feature_cols=prepared.feature_cols),
        )
    return [entry.val_loss for entry in history]


@pytest.fixture
def networks_per_pass(monkeypatch):
    counts = []

    def sweep_spy(blocks_df, n_shards, sizes, state, epoch_config):
        counts.append(state.size // (3 * state.shape[-1]))
        return shards.sweep(blocks_df, n_shards, sizes, state, epoch_config)

    monkeypatch.setattr(runs, "sweep", sweep_spy)
    return counts


def test_feature_ablation_scans_data_once_per_epoch(spark, tmp_path, networks_per_pass):
    days = [datetime(2023, 1, 1) + timedelta(days=n) for n in range(60)]
    orders = [
        (f"o{n}", "c", "delivered", *days[n : n + 3], days[n + 3 + n % 7], days[n + 8])
        for n in range(40)
    ]
    items = [
        (f"o{n}", 1, "p", f"s{n % 3}", days[n + 2], 10.0 + n, 2.0) for n in range(40)
    ]
    data_dir = write_tables(tmp_path, market_orders=orders, order_items=items)
    result = feature_ablation(
        spark, data_dir, config=replace(SHORT_CONFIG, epochs=1)
    ).toPandas()
    assert networks_per_pass == [4, 4]
    assert (
        set(result.n_features) == {17, 15, 16, 1}
        and result.predicted_days.notna().all()
    )


def test_variants_train_and_stop_early_independently(
    spark, tmp_path, monkeypatch, networks_per_pass
):
    variants = prepare_test_variants(spark, "cos(id)")
    store = ModelStore(spark, str(tmp_path / "shared"))
    expected_losses = {
        name: compute_independent_losses(spark, prepared, tmp_path / name)
        for name, prepared in variants.items()
    }
    networks_per_pass.clear()
    early_stop_losses = pytest.approx(expected_losses["wide"][:1], rel=1e-10)
    monkeypatch.setattr(
        runs,
        "is_overfitting",
        lambda history, _: [entry.val_loss for entry in history] == early_stop_losses,
    )
    train_and_report_variants(variants, store, SHORT_CONFIG)
    assert networks_per_pass == [2, 2, 1, 1]
    assert store.load("wide").val_losses == early_stop_losses
    assert store.load("narrow").val_losses == pytest.approx(
        expected_losses["narrow"], rel=1e-10
    )
    assert store.load("narrow").layers[0].weight.shape == (SHORT_CONFIG.hidden_dim, 2)


@pytest.mark.parametrize(
    "total_price",
    ["if(split = 'val', NULL, cos(id))", "if(id = 210, 1.7e308D, cos(id))"],
)
def test_nulls_and_overflow_in_excluded_feature_do_not_affect_variant(
    spark, tmp_path, total_price
):
    variants = prepare_test_variants(spark, total_price)
    store = ModelStore(spark, str(tmp_path / "shared"))
    if variants["wide"].unfillable:
        train_and_report_variants(variants, store, SHORT_CONFIG)
    else:
        with pytest.raises(ArithmeticError, match="'wide'"):
            train_and_report_variants(variants, store, SHORT_CONFIG)
    expected_losses = compute_independent_losses(
        spark, variants["narrow"], tmp_path / "alone"
    )
    assert store.load("narrow").val_losses == pytest.approx(expected_losses, rel=1e-10)
