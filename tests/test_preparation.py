"""Tests for dataset splitting, encoding, imputation, clamping and scaling."""

from __future__ import annotations

import hashlib
from collections import Counter
from math import inf, nan
from pathlib import Path

import pytest

from parcelwise.feature_spec import CATEGORICAL_SOURCE_COLUMNS, FEATURES, DatasetConfig
from parcelwise.functions.numeric import Bounds, clamp
from parcelwise.operators import encoding, preparation, splitting
from parcelwise.operators.encoding import Vocabulary
from parcelwise.operators.imputation import fit_medians, impute_by_split
from parcelwise.operators.outliers import CentralRange, QuartileFences, fit_bounds
from parcelwise.operators.preparation import prepare_dataset
from parcelwise.operators.scaling import fit_scaler, standardize
from parcelwise.operators.splitting import IS_TRAIN, SPLITS, assign_split
from parcelwise.plans.datasets import prepare_late_dataset, publish_dataset
from parcelwise.sources.published import OutputFolder
from tests import small_market
from tests.support import (
    assert_rows,
    assert_same_rows,
    run_reference_query,
    create_df,
    count_rows_read,
    collect_stage_metrics,
    to_sorted_tuples,
    write_tables,
)


def compute_reference_split(keys: list[str], seed: int) -> list[tuple]:
    shuffled = sorted(
        keys, key=lambda key: (hashlib.md5(f"{seed}:{key}".encode()).hexdigest(), key)
    )
    labels = (
        ["train"] * (len(keys) * 6 // 10)
        + ["val"] * (len(keys) * 2 // 10)
        + ["test"] * len(keys)
    )
    return sorted(zip(shuffled, labels))


@pytest.mark.parametrize(
    ("n", "seed", "digits"), [(0, 42, 3), (1, 42, 3), (11, 42, 3), (5_003, 7, 1)]
)
def test_split_matches_full_sort_reference(spark, monkeypatch, n, seed, digits):
    # One digit per scan forces the multi-pass search that normally runs only on very large tables.
    monkeypatch.setattr(splitting, "DIGITS_PER_SCAN", digits)
    keys = ["", "é📦", "a'b\\", *map(str, range(n))][:n]
    df = create_df(spark, [(key,) for key in keys], "order_id string").repartition(5)
    assert_rows(assign_split(df, seed=seed), compute_reference_split(keys, seed))


def test_split_rejects_duplicate_keys_at_boundary(spark, monkeypatch):
    monkeypatch.setattr(splitting, "DIGITS_PER_SCAN", 20)
    with pytest.raises(ValueError, match="distinct keys"):
        assign_split(create_df(spark, [("same",)] * 10, "order_id string"))


@pytest.mark.parametrize("small_vocabulary", [10_000, 2])
def test_codes_follow_code_point_order_at_any_vocabulary_size(
    spark, monkeypatch, small_vocabulary
):
    monkeypatch.setattr(encoding, "SMALL_VOCABULARY", small_vocabulary)
    sorted_values = ["", "Z", "a", "a ", "é", "\uff21", "📦"]
    train_df = create_df(
        spark,
        [(text, "x") for text in (*reversed(sorted_values), "a", None)],
        "a string, b string",
    )
    source_columns = {"a_code": "a", "b_code": "b"}
    df = create_df(
        spark,
        [(text, "x") for text in (*sorted_values, "😀 unseen", None)],
        "a string, b string",
    )
    assert_rows(
        Vocabulary.from_table(Vocabulary.fit(train_df, source_columns).table)
        .encode(df, source_columns)
        .drop("b"),
        [
            *((text, code, 0) for code, text in enumerate(sorted_values)),
            ("😀 unseen", -1, 0),
            (None, -1, 0),
        ],
    )


def test_imputation_uses_split_median_or_drops_row(spark):
    values_by_split = {
        "train": [1, 2, 3, 10, None, inf],
        "val": [8, nan],
        "test": [5, inf, inf, None],
    }
    df = create_df(
        spark,
        [(split, x) for split, xs in values_by_split.items() for x in xs],
        "split string, x double",
    )
    imputed_df = impute_by_split(df, fit_medians(df, ["x"], by="split"), ["x"])
    assert_rows(
        imputed_df,
        [
            ("test", 5),
            *(("train", x) for x in (1, 2, 3, 3, 3, 10)),
            ("val", 8),
            ("val", 8),
        ],
    )


def test_scaler_uses_population_stddev_and_unit_scale_for_constants(spark):
    df = create_df(spark, [(x, 0.1) for x in (1, 2, 3, 10)], "x double, flat double")
    scaler = fit_scaler(df, ["x", "flat"])
    assert scaler.mean == (4, 0.1)
    assert scaler.scale == (pytest.approx(3.535534), 1)
    assert {value for _, value in to_sorted_tuples(standardize(df, scaler))} == {0}


def test_outlier_bounds(spark):
    df = create_df(spark, [(1,), (2,), (3,), (10,)], "x double")
    assert fit_bounds(df, "x", CentralRange(), QuartileFences()) == (
        4,
        [(1.375, 7.375), (0, 9.25)],
    )


def test_clamp_preserves_null_and_nan(spark):
    assert_rows(
        create_df(spark, [(nan,)], "x double").selectExpr(
            f"isnan({clamp('x', Bounds(1, 3))})"
        ),
        [(True,)],
    )
    df = create_df(spark, [(-inf,), (2,), (9,), (None,)], "x double")
    assert_rows(df.selectExpr(clamp("x", Bounds(1, 3))), [(1,), (2,), (3,), (None,)])


def test_prepare_dataset_applies_explicit_bounds_and_train_medians(spark, tiny_dir):
    features_df = spark.createDataFrame(run_reference_query("order_features", tiny_dir))
    with_nulls_df = features_df.selectExpr(
        *(
            f"if(n_items = 2, NULL, {c}) AS {c}" if c == "total_price" else c
            for c in features_df.columns
        )
    )
    prepared = prepare_dataset(with_nulls_df, clip=Bounds(8, 9), fill_from="train")
    assert_rows(prepared.rows.selectExpr("min(target)", "max(target)"), [(8, 9)])

    feature_index = FEATURES.index("total_price")
    median = prepared.encoder.medians["total_price"]
    scaler = prepared.scaler
    scaled_median = (median - scaler.mean[feature_index]) / scaler.scale[feature_index]
    imputed_df = (
        prepared.rows.where("raw.total_price IS NULL")
        .select("split", "total_price")
        .distinct()
    )
    assert_rows(
        imputed_df,
        [("test", scaled_median), ("train", scaled_median), ("val", scaled_median)],
    )


def test_nulls_in_excluded_feature_do_not_drop_rows(spark, tiny_dir):
    features_df = spark.createDataFrame(run_reference_query("order_features", tiny_dir))
    null_prices_df = features_df.selectExpr(
        "* EXCEPT (total_price)", "double(NULL) AS total_price"
    )
    for feature_cols in (["seller_state_code"], ["n_items", "estimated_days"]):
        prepared = prepare_dataset(
            null_prices_df, DatasetConfig(target="delay_days"), feature_cols
        )
        assert prepared.examples.columns == [
            "order_id",
            "split",
            *feature_cols,
            "target",
        ]
        assert (
            prepared.rows.where(
                "target = raw.delivery_days - raw.estimated_days"
            ).count()
            == features_df.count()
        )
    with pytest.raises(ValueError, match="distinct names"):
        prepare_dataset(features_df, feature_cols=[])


def test_clamp_bounds_and_row_counts_need_no_extra_scan(spark, tiny_dir):
    features_df = spark.createDataFrame(
        run_reference_query("order_features", tiny_dir)
    ).coalesce(1)
    baseline_rows_read = count_rows_read(
        spark, lambda: prepare_dataset(features_df, clip=None)
    )
    manifest_rows_read = count_rows_read(
        spark, lambda: preparation.manifest(prepare_dataset(features_df)).collect()
    )
    assert manifest_rows_read - baseline_rows_read <= 1


@pytest.mark.parametrize(
    ("keys", "price", "days"),
    [
        ([], "1", "1"),
        (["a"], "1", "1"),
        (
            [*"abcdefghij", None, None],
            "if(n % 3 = 0, NULL, n)",
            "if(n % 4 = 0, double('nan'), n)",
        ),
        ([*"abcde"] * 2, "n", "NULL"),
        ([*"abcdefghijklmnopqrst"], "if(n % 5 = 0, n, double('inf'))", "n - 9"),
    ],
    ids=[
        "empty",
        "no train rows",
        "null keys and gaps",
        "repeated keys",
        "dropped rows",
    ],
)
def test_combined_statistics_match_separate_fits_on_edge_cases(
    spark, keys, price, days
):
    df = create_df(spark, list(enumerate(keys)), "n int, order_id string").selectExpr(
        "order_id",
        f"double({price}) AS total_price",
        f"double({days}) AS delivery_days",
        *(
            f"string(NULL) AS {column}"
            for column in CATEGORICAL_SOURCE_COLUMNS.values()
        ),
    )
    prepared = prepare_dataset(df, feature_cols=["total_price"])
    split_df = assign_split(df)
    assert [prepared.clip] == fit_bounds(
        split_df.where(IS_TRAIN), "delivery_days", CentralRange()
    )[1]
    assert prepared.encoder.medians == fit_medians(
        split_df, ["total_price"], by="split"
    ).get("train", {})
    counts = Counter(row.split for row in prepared.examples.collect())
    assert preparation.manifest(prepared).first()[:4] == (
        counts.total(),
        *(counts[split] for split in SPLITS),
    )


def test_published_dataset_includes_fitted_parameters(spark, tiny_dir, tmp_path):
    dataset = publish_dataset(spark, tiny_dir, str(tmp_path), seed=3).toPandas()
    assert sorted(zip(dataset.order_id, dataset.split)) == compute_reference_split(
        list(dataset.order_id), seed=3
    )

    output = OutputFolder(spark, str(tmp_path))
    manifest = output.read("manifest").first()
    assert (manifest.n_total, manifest.feature_cols) == (len(dataset), list(FEATURES))
    assert (manifest.clip_low, manifest.clip_high) == (
        dataset.target.min(),
        dataset.target.max(),
    )
    for split in ("train", "val", "test"):
        assert (
            output.read(split).count()
            == manifest[f"n_{split}"]
            == (dataset.split == split).sum()
        )
    feature_index = FEATURES.index("category_encoded")
    codes = (
        dataset.category_encoded * manifest.scaler_scale[feature_index]
        + manifest.scaler_mean[feature_index]
    )
    assert (
        round(codes.max()) + 1
        == output.read("vocabulary").where("feature = 'category_encoded'").count()
    )


def test_splits_are_written_in_one_scan_without_sorting(spark, tiny_dir, tmp_path):
    n_rows = run_reference_query("split_dataset", tiny_dir).num_rows
    stages = collect_stage_metrics(
        spark, lambda: prepare_late_dataset(spark, tiny_dir, str(tmp_path))
    )
    write_stages = [
        stage
        for stage in stages
        if stage.inputRecords() == n_rows and stage.outputRecords()
    ]
    assert [
        (stage.outputRecords(), stage.peakExecutionMemory()) for stage in write_stages
    ] == [(n_rows, 0)]


@pytest.mark.parametrize(
    "n_orders", [0, 3, None], ids=["no orders", "no validation orders", "odd orders"]
)
def test_each_split_is_written_as_separate_table_even_if_empty(
    spark, tmp_path, n_orders
):
    tables = {
        **small_market.EDGE_CASE_TABLES,
        "market_orders": small_market.EDGE_CASE_TABLES["market_orders"][:n_orders],
    }
    data_dir = write_tables(tmp_path / "in", **tables)
    dataset_df = prepare_late_dataset(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(dataset_df, run_reference_query("prepare_late_dataset", data_dir))

    version = OutputFolder(spark, str(tmp_path / "out")).latest()
    for split in SPLITS:
        assert_same_rows(version.read(split), dataset_df.where(f"split = '{split}'"))
    written_names = {path.stem for path in Path(version.path).glob("[!.]*")}
    assert written_names == {*SPLITS, "manifest", "vocabulary", "_COMPLETE"}
