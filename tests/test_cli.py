"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from parcelwise.cli import available_jobs, main
from parcelwise.model_store import ModelStore
from parcelwise.sources.published import publish
from parcelwise.sources.tables import read_table


def test_every_job_has_help(capsys):
    for name in available_jobs():
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert f"parcelwise {name}" in capsys.readouterr().out


def test_prints_result(spark, small_dir, capsys):
    main(["top_sellers", small_dir, "--k", "1"])
    stdout = capsys.readouterr().out
    assert "s2" in stdout and "s1" not in stdout


def test_saves_result_as_csv(spark, small_dir, tmp_path):
    main(
        [
            "order_status_counts",
            small_dir,
            "--save",
            str(tmp_path / "out"),
            "--format",
            "csv",
        ]
    )
    lines = {
        line
        for file in (tmp_path / "out").glob("*.csv")
        for line in file.read_text().splitlines()
    }
    assert lines == {"order_status,n_orders", "delivered,4", "shipped,1"}


def test_reads_latest_published_tables_as_input(spark, small_dir, tmp_path, capsys):
    orders_df = read_table(spark, small_dir, "market_orders")
    publish(spark, str(tmp_path), {"market_orders": orders_df})
    publish(
        spark,
        str(tmp_path),
        {"market_orders": orders_df.filter("order_status = 'shipped'")},
    )
    main(["order_status_counts", str(tmp_path)])
    stdout = capsys.readouterr().out
    assert "shipped" in stdout and "delivered" not in stdout


def test_training_options_are_applied_to_model(spark, small_dir, tmp_path):
    options = [
        "--run-name",
        "slim",
        "--hidden-dim",
        "3",
        "--num-hidden",
        "1",
        "--epochs",
        "2",
    ]
    main(
        [
            "train_delivery_model",
            small_dir,
            "--model-dir",
            str(tmp_path),
            "--patience",
            "none",
            *options,
        ]
    )
    model = ModelStore(spark, str(tmp_path)).load("slim")
    assert [layer.weight.shape for layer in model.layers] == [(3, 17), (1, 3)]
