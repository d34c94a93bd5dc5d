"""Tests for the risk and review models on held-out orders."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial, reduce

import pytest
from pyspark.sql import DataFrame

from parcelwise.plans import training
from parcelwise.session import concurrently
from parcelwise.sources.schemas import MARKETPLACE_SCHEMAS
from parcelwise.training.classifiers import (
    GROUPED_COLUMNS,
    fit_target_encoding,
    late_delivery_risk,
)
from tests.support import (
    assert_rows,
    assert_same_rows,
    run_reference_query,
    create_df,
    read_input_rows,
    to_sorted_tuples,
    write_tables,
)


def compute_roc_auc(labels, probabilities) -> float:
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    rank_sum = probabilities.rank()[labels == 1].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


@pytest.mark.parametrize(
    "job", [training.late_delivery_classifier, training.bad_review_classifier]
)
def test_classifier_meets_auc_and_calibration_thresholds(spark, sample_dir, job):
    predictions = (
        job(spark, sample_dir)
        .toDF("order_id", "split", "label", "probability")
        .toPandas()
    )
    assert sorted(zip(predictions.order_id, predictions.split)) == to_sorted_tuples(
        run_reference_query("split_dataset", sample_dir)
    )
    assert predictions.probability.between(0, 1).all()
    test_set = predictions.query("split == 'test'").dropna()
    assert compute_roc_auc(test_set.label, test_set.probability) > 0.72
    assert abs(test_set.probability.mean() - test_set.label.mean()) < 0.03


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir):
    features = run_reference_query("order_features", tiny_dir).join(
        run_reference_query("split_dataset", tiny_dir), "order_id"
    )
    original_df = spark.createDataFrame(features)
    flipped_df = original_df.selectExpr(
        "* EXCEPT (is_late)", "if(split = 'train', is_late, 1 - is_late) AS is_late"
    )
    assert_same_rows(
        late_delivery_risk(flipped_df.drop("split").repartition(3)).drop("is_late"),
        late_delivery_risk(original_df.drop("split")).drop("is_late"),
    )


def test_target_encoding_encodes_each_category_separately(spark):
    labels = {"shoe_care": 1, "map_cases": 0, None: 1} | {
        f"category_{n}": n % 2 for n in range(3_001)
    }
    train_df = create_df(spark, labels.items(), "category_mode string, label int")
    train_df = train_df.selectExpr(
        "*", *(f"'same' AS {column}" for column in GROUPED_COLUMNS[1:])
    )
    encoding = fit_target_encoding(train_df, "label", rate=0.5)
    (encoded_feature,) = encoding.inputs
    assert (
        dict(
            encoding.joined(train_df)
            .selectExpr("category_mode", f"int({encoded_feature} > 0)")
            .collect()
        )
        == labels
    )


def test_open_order_risk_is_point_in_time_correct(spark, sample_dir, tmp_path):
    # Only about 200 orders are open at a time, so pool several as-of dates to measure AUC.
    as_of_dates = [datetime(2023, month, 1) for month in (3, 6, 9, 12)]
    risk_dfs = concurrently(
        spark,
        *(
            partial(training.open_order_late_risk, spark, sample_dir, date)
            for date in as_of_dates
        ),
    )
    as_of, risk_df = as_of_dates[-1], risk_dfs[-1]
    labels = (
        run_reference_query("order_features", sample_dir)
        .select(["order_id", "is_late"])
        .to_pandas()
    )
    labeled = reduce(DataFrame.union, risk_dfs).toPandas().merge(labels, on="order_id")
    overdue = labeled[labeled.overdue]
    pending = labeled[~labeled.overdue]
    assert (
        len(overdue)
        and (overdue.is_late == 1).all()
        and (overdue.late_probability == 1).all()
    )
    assert (
        compute_roc_auc(labeled.is_late, labeled.late_probability) > 0.72
        and pending.late_probability.max() < 1
    )

    tables = {name: read_input_rows(sample_dir, name) for name in MARKETPLACE_SCHEMAS}
    for order in tables["market_orders"]:
        if (order["order_delivered_customer_date"] or as_of) > as_of:
            order["order_delivered_customer_date"] += timedelta(days=90)
    assert_same_rows(
        training.open_order_late_risk(spark, write_tables(tmp_path, **tables), as_of),
        risk_df,
    )


def test_review_score_model_beats_mean_baseline(spark, sample_dir):
    predictions = training.review_score_model(spark, sample_dir).toPandas()
    assert sorted(zip(predictions.order_id, predictions.split)) == to_sorted_tuples(
        run_reference_query("split_dataset", sample_dir)
    )
    assert predictions.predicted_score.between(1, 5).all()
    test_set = predictions.query("split == 'test'").dropna()
    train_mean = predictions.query("split == 'train'").review_score.mean()
    errors = test_set.predicted_score - test_set.review_score
    assert (errors**2).mean() < 0.9 * (
        (train_mean - test_set.review_score) ** 2
    ).mean() and abs(errors.mean()) < 0.15


def test_overdue_flag_requires_estimated_delivery_date(spark, odd_dir):
    risk_df = training.open_order_late_risk(spark, odd_dir)
    flags_df = risk_df.selectExpr(
        "order_id", "overdue", "late_probability = 1 AS certain"
    ).where("late_probability > 0")
    assert_rows(
        flags_df, [("o5", True, True), ("u1", False, False), ("u2", True, True)]
    )


@pytest.mark.parametrize(
    "job", [training.late_delivery_classifier, training.bad_review_classifier]
)
def test_edge_case_orders_get_valid_probabilities(spark, odd_dir, job):
    predictions = to_sorted_tuples(job(spark, odd_dir))
    assert predictions and all(0 < probability < 1 for *_, probability in predictions)


def test_single_class_input_gives_constant_probability(spark, small_dir):
    risk_df = training.bad_review_classifier(spark, small_dir)
    assert_rows(
        risk_df.selectExpr("count(*)", "count(DISTINCT bad_probability)"), [(2, 1)]
    )
