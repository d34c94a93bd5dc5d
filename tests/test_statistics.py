"""Tests for quantiles, histograms and running aggregates against brute-force reference results."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from parcelwise.feature_spec import NUMERIC_FEATURES
from parcelwise.operators import quantiles
from parcelwise.operators.histogram import equal_width_histogram
from parcelwise.operators.quantiles import WHOLE_TABLE, exact_quantiles
from parcelwise.operators.running import running_aggregate
from parcelwise.plans import datasets, features, segments
from parcelwise.sources.scratch import materialize
from tests.support import (
    assert_rows,
    assert_same_rows,
    run_reference_query,
    create_df,
    count_rows_read,
    to_sorted_tuples,
)

QUANTILES = (0, 0.125, 0.5, 0.875, 1)


def generate_edge_case_columns(n_rows: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(n_rows)
    return {
        "smooth": rng.normal(size=n_rows),
        "one_value_dominates": np.where(
            rng.random(n_rows) < 0.6, 7.0, rng.normal(7, 1, n_rows)
        ),
        "tight_cluster": 1e9 + rng.integers(0, 500, n_rows) * 2.0**-20,
        "every_magnitude": rng.choice([-1, 0, 1], n_rows)
        * 10.0 ** rng.uniform(-320, 300, n_rows),
        "constant": np.full(n_rows, -2.5),
    }


@pytest.mark.parametrize(("n", "buckets"), [(1, 65_536), (2_000, 65_536), (301, 4)])
def test_exact_quantiles_match_full_sort(spark, monkeypatch, n, buckets):
    # A low bucket count forces many refinement passes, which would otherwise require a very large table.
    monkeypatch.setattr(quantiles, "BUCKETS_PER_REFINEMENT", buckets)
    columns = generate_edge_case_columns(n)
    actual = exact_quantiles(
        spark.createDataFrame(pa.table(columns)), list(columns), QUANTILES
    )
    for name, values in columns.items():
        assert actual[WHOLE_TABLE, name].n_values == n
        np.testing.assert_allclose(
            actual[WHOLE_TABLE, name].values, np.quantile(values, QUANTILES), 5e-16
        )


def test_per_column_quantiles_are_computed_in_two_scans(spark):
    # Summed prices differ only in their least significant bits, so equal-width bucket splits cannot separate them.
    columns = {
        "price": np.array([100.1, 100.3, *(100.2 + np.arange(98) * 2.0**-46)]),
        "days": np.arange(100.0),
    }
    df = materialize(spark.createDataFrame(pa.table(columns)).coalesce(1), "values")
    probabilities = {"price": [0.5], "days": [0.125, 0.875]}
    actual = {}
    assert (
        count_rows_read(
            spark,
            lambda: actual.update(exact_quantiles(df, list(columns), probabilities)),
        )
        == 200
    )
    for name, values in columns.items():
        assert actual[WHOLE_TABLE, name] == (
            100,
            tuple(np.quantile(values, probabilities[name])),
        )


def test_quantiles_skip_missing_values_and_count_infinities(spark):
    values = {
        "a": [1, 2, 3, 10, None, math.nan, math.inf],
        "b": [-math.inf, 4, math.inf, math.inf],
        "c": [None, math.nan],
        "d": [-0.0, 0.0, 5],
    }
    df = create_df(
        spark,
        [(group, x) for group, xs in values.items() for x in xs],
        "part string, x double",
    )
    assert exact_quantiles(df, ["x"], [0.5], by="part") == {
        ("a", "x"): (5, (3,)),
        ("b", "x"): (4, (math.inf,)),
        ("d", "x"): (3, (0,)),
    }


@pytest.mark.parametrize(
    "values", [range(-49, 99), [3 * n for n in range(51)], [-(2**62), 0, 1, 2**62]]
)
def test_histogram_bin_assignment_is_exact(spark, values):
    low, high = min(values), max(values)
    expected_counts = Counter(
        min(int(Fraction(50 * (x - low), high - low)), 49) + 1 for x in values
    )
    df = create_df(spark, [(x,) for x in (*values, None)], "x bigint")
    histogram_df = equal_width_histogram(df, "x", "n", 50).select("bin", "n")
    assert_rows(
        histogram_df,
        [(bin_number, expected_counts[bin_number]) for bin_number in range(1, 51)],
    )


def test_histogram_widens_range_for_constant_values(spark):
    histogram_df = equal_width_histogram(
        create_df(spark, [(30,), (30,)], "x int"), "x", "n", bins=4, unit=10
    )
    assert_rows(
        histogram_df,
        [(1, 2.5, 2.75, 0), (2, 2.75, 3, 0), (3, 3, 3.25, 2), (4, 3.25, 3.5, 0)],
    )


@pytest.mark.parametrize(
    ("keys", "aggregate"), [(["key"], "sum"), (["key"], "max"), ([], "sum")]
)
def test_running_aggregate_matches_window_function(spark, settings, keys, aggregate):
    # Disable AQE coalescing so that the hot key and the null key each span multiple partitions.
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id % 40) END AS key",
        "pmod(hash(id), 5) AS moment",
        "id",
        "if(id % 7 < 2, NULL, bigint(hash(id, 1))) AS amount",
    )
    window = f"({'PARTITION BY key' if keys else ''} ORDER BY moment, id)"
    expected_df = df.selectExpr(
        "key", "moment", "id", f"{aggregate}(amount) OVER {window} AS amount"
    )
    assert_same_rows(
        running_aggregate(df, keys, ["moment", "id"], ["amount"], aggregate),
        expected_df,
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_error_is_small(
    estimate: float, values: np.ndarray, probability: float
) -> None:
    # The two engines sum in different orders, so the same mean can differ in its least significant bit.
    values = np.where(
        np.isclose(values, estimate, rtol=1e-14, atol=0), estimate, values
    )
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_sketch_rank_error_stays_bounded_after_compression(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "SKETCH_MERGERS", 3)
    columns = generate_edge_case_columns(300_000)
    columns["sorted"] = np.sort(columns["smooth"])
    columns["often_infinite"] = np.where(
        columns["smooth"] > 0.5, math.inf, columns["smooth"]
    )
    df = spark.createDataFrame(pa.table(columns))
    estimates = to_sorted_tuples(
        quantiles.approximate_quantiles(df, list(columns), QUANTILES)
    )
    assert [row[:2] for row in estimates] == [
        (name, 300_000) for name in sorted(columns)
    ]
    for name, _, column_estimates in estimates:
        for probability, estimate in zip(QUANTILES, column_estimates):
            assert_rank_error_is_small(estimate, columns[name], probability)


def test_approximate_medians(spark, data_dir):
    features_pdf = run_reference_query("order_features", data_dir).to_pandas()
    estimates = to_sorted_tuples(features.approx_feature_medians(spark, data_dir))
    assert [name for name, _, _ in estimates] == sorted(NUMERIC_FEATURES)
    for name, n_values, median in estimates:
        values = features_pdf[name].dropna().to_numpy()
        assert n_values == len(values)
        assert_rank_error_is_small(median, values, 0.5)


def test_approximate_clip_quantiles(spark, data_dir):
    days = (
        run_reference_query("winsorize_target", data_dir)
        .to_pandas()
        .query("split == 'train'")
        .delivery_days
    )
    estimates = to_sorted_tuples(datasets.approx_clip_bounds(spark, data_dir))
    probabilities = {
        "p12_5": 0.125,
        "p25": 0.25,
        "p50": 0.5,
        "p75": 0.75,
        "p87_5": 0.875,
    }
    assert [name for name, _, _ in estimates] == list(probabilities)
    for name, n_rows, estimate in estimates:
        assert n_rows == len(days)
        assert_rank_error_is_small(estimate, days.to_numpy(), probabilities[name])


def test_approximate_order_counts(spark, data_dir):
    exact_counts = {
        (dimension, row[column]): row["n_orders"]
        for dimension, column in (("seller", "seller_id"), ("category", "category"))
        for row in run_reference_query(f"{dimension}_metrics", data_dir).to_pylist()
    }
    estimates = {
        (d, s): n
        for d, s, n in to_sorted_tuples(segments.approx_segment_orders(spark, data_dir))
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[key] - n) <= max(0.05 * n, 3) and estimates[key]
        for key, n in exact_counts.items()
    )


def test_approximate_quantiles_handle_empty_input(spark, empty_dir):
    assert_rows(datasets.approx_clip_bounds(spark, empty_dir), [])
    null_medians = [(name, 0, None) for name in sorted(NUMERIC_FEATURES)]
    assert_rows(features.approx_feature_medians(spark, empty_dir), null_medians)


def test_running_aggregate_evaluates_input_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    df = spark.range(2_000).selectExpr("id % 2 AS key", "id", "1L AS amount")
    result_df = running_aggregate(
        df.mapInArrow(count_rows, df.schema), ["key"], ["id"], ["amount"]
    )
    assert to_sorted_tuples(result_df) == sorted(
        (n % 2, n, n // 2 + 1) for n in range(2_000)
    )
    assert row_counter.value == 2_000
