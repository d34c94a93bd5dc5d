"""Training jobs, from the raw tables to saved and evaluated models.

Networks are saved in the model store at ``model_dir``, or in scratch space if it is not given.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.feature_spec import FEATURES
from parcelwise.functions.sql import double, aliased_columns
from parcelwise.model_store import ModelStore, resolve_model_store
from parcelwise.operators.evaluation import predict_prepared
from parcelwise.operators.features import cohort_and_open_features
from parcelwise.operators.imputation import fit_medians
from parcelwise.operators.orders import get_latest_event_time, orders_as_of
from parcelwise.operators.preparation import (
    PreparedDataset,
    prepare_dataset,
    prepare_variants,
)
from parcelwise.operators.seller_history import SELLER_FEATURES
from parcelwise.operators.splitting import IS_TEST, IS_TRAIN, assign_split
from parcelwise.plans.features import order_features, read_feature_tables
from parcelwise.session import concurrently
from parcelwise.sources.published import Version
from parcelwise.sources.scratch import create_scratch_folder
from parcelwise.sources.tables import read_table
from parcelwise.training import classifiers
from parcelwise.training.report import (
    history_table,
    publish_report,
    train_and_report,
    train_and_report_variants,
)
from parcelwise.training.runs import (
    FOUR_LAYERS,
    TWO_LAYERS,
    TrainingConfig,
    TrainingData,
    train,
    training_data,
)

# Feature columns for each ablation run, keyed by run name.
ABLATIONS = {
    "all_features": FEATURES,
    "no_seller_history": tuple(
        name for name in FEATURES if name not in SELLER_FEATURES
    ),
    "no_estimate": tuple(name for name in FEATURES if name != "estimated_days"),
    "estimate_only": ("estimated_days",),
}
# Early stopping is disabled: unclipped delays are long-tailed, so which split has the higher loss is noise.
DELAY = TrainingConfig(
    "delay", target="delay_days", history="as_of", epochs=30, patience=None
)


def _prepare_training_dataset(
    spark: SparkSession, data_dir: str, config: TrainingConfig
) -> PreparedDataset:
    return prepare_dataset(
        order_features(spark, data_dir, config.history),
        config.recipe,
        config.feature_cols,
    )


def _saved_model_predictions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None,
    config: TrainingConfig,
    resume: bool,
    target: str,
) -> DataFrame:
    if config.target != target:
        raise ValueError(f"This job predicts {target}, not {config.target}")
    prepared = _prepare_training_dataset(spark, data_dir, config)
    store = resolve_model_store(spark, model_dir)
    train_and_report(prepared, store, config, resume)
    return predict_prepared(prepared.rows, store.load(config.run_name))


def train_delivery_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    config: TrainingConfig = FOUR_LAYERS,
    resume: bool = False,
) -> DataFrame:
    """Train, save and evaluate a delivery-time network, and return its prediction for every order."""
    predictions = _saved_model_predictions(
        spark, data_dir, model_dir, config, resume, "delivery_days"
    )
    return predictions.select(
        "order_id", "split", "actual_days", "estimated_days", "predicted_days"
    )


def train_leak_free_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    config: TrainingConfig = replace(FOUR_LAYERS, run_name="as_of", history="as_of"),
    resume: bool = False,
) -> DataFrame:
    """Train a network on seller features as of order approval, so leakage does not bias its error estimate."""
    return _saved_model_predictions(
        spark, data_dir, model_dir, config, resume, "delivery_days"
    ).select(
        "order_id",
        "split",
        "raw.seller_mean_delivery_days",
        "actual_days",
        "estimated_days",
        "predicted_days",
    )


def train_delay_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    config: TrainingConfig = DELAY,
    resume: bool = False,
) -> DataFrame:
    """Train a network on features as of approval to predict how many days late or early each order arrives."""
    return _saved_model_predictions(
        spark, data_dir, model_dir, config, resume, "delay_days"
    ).selectExpr(
        "order_id",
        "split",
        "actual_days - estimated_days AS delay_days",
        "predicted_days AS predicted_delay_days",
    )


def feature_ablation(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    config: TrainingConfig = FOUR_LAYERS,
    runs: Mapping[str, Sequence[str]] = ABLATIONS,
) -> DataFrame:
    """Train one network per feature set on the same split, to measure what the features contribute.

    Returns each saved run's prediction for every test order.
    """
    store = resolve_model_store(spark, model_dir)
    split_df = assign_split(
        order_features(spark, data_dir, config.history), seed=config.seed
    )
    variants = dict(
        zip(runs, prepare_variants(split_df, config.recipe, list(runs.values())))
    )
    train_and_report_variants(variants, store, config)

    def predict(run_name: str, prepared: PreparedDataset) -> DataFrame:
        model = store.load(run_name)
        return predict_prepared(prepared.rows.filter(IS_TEST), model).select(
            F.lit(run_name).alias("run_name"),
            "order_id",
            F.lit(len(model.feature_cols)).alias("n_features"),
            "actual_days",
            "predicted_days",
        )

    return reduce(
        DataFrame.union,
        concurrently(spark, *(partial(predict, *run) for run in variants.items())),
    )


def training_loss_history(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    config: TrainingConfig = TWO_LAYERS,
) -> DataFrame:
    """Train and save the two-layer network, and return its losses for every epoch."""
    report = train_and_report(
        _prepare_training_dataset(spark, data_dir, config),
        resolve_model_store(spark, model_dir),
        config,
    )
    return report.read("loss_history").drop("attempt")


def train_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    config: TrainingConfig = FOUR_LAYERS,
    stop_after: int = 2,
) -> DataFrame:
    """Test recovery by stopping a run, resuming it and comparing its losses with an uninterrupted run.

    The two attempts share only the input tables and the model folder.
    """
    store_dir = model_dir or create_scratch_folder(spark, "models")

    def stop_and_resume(data: TrainingData) -> Version:
        train(data, ModelStore(spark, store_dir), config, stop_after=stop_after)
        return train_and_report(
            _prepare_training_dataset(spark, data_dir, config),
            ModelStore(spark, store_dir),
            config,
            resume=True,
        )

    with training_data(
        _prepare_training_dataset(spark, data_dir, config), config
    ) as data:
        resumed_report, control_run = concurrently(
            spark,
            partial(stop_and_resume, data),
            partial(train, data, resolve_model_store(spark), config),
        )
    control_history = spark.createDataFrame(history_table(config.run_name, control_run))
    return (
        resumed_report.read("loss_history")
        .join(
            control_history.selectExpr("epoch", "val_loss AS unbroken_val_loss"),
            "epoch",
            "full",
        )
        .select(
            "epoch", "attempt", "train_loss", "val_loss", "unbroken_val_loss", "is_best"
        )
    )


def _median_baseline_error(rows: DataFrame) -> float | None:
    """Return the test MAE of always predicting the training median, a baseline any useful model must beat."""
    median = fit_medians(rows.filter(IS_TRAIN), ["target"], by="split")["train"][
        "target"
    ]
    return (
        rows.filter(IS_TEST)
        .selectExpr(f"avg(abs(target - {double(median)}))")
        .first()[0]
    )


def compare_training_runs(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    configs: Sequence[TrainingConfig] = (FOUR_LAYERS, TWO_LAYERS),
) -> DataFrame:
    """Train several networks concurrently on the same data, and compare their errors.

    ``is_best`` marks the lowest validation loss; ties go to the earliest entry in ``configs``.
    """
    if len({config.run_name for config in configs}) < len(configs):
        raise ValueError("Each run needs a name of its own")
    store = resolve_model_store(spark, model_dir)

    def train_and_evaluate(data: TrainingData, config: TrainingConfig) -> Version:
        return publish_report(
            store, config.run_name, train(data, store, config), data.prepared
        )

    with training_data(
        _prepare_training_dataset(spark, data_dir, configs[0]), configs[0]
    ) as data:
        baseline_mae, *reports = concurrently(
            spark,
            partial(_median_baseline_error, data.prepared.rows),
            *(partial(train_and_evaluate, data, config) for config in configs),
        )
    summaries = (
        report.read("summary").select("*", *aliased_columns(place=str(run_index)))
        for run_index, report in enumerate(reports)
    )
    return reduce(DataFrame.union, summaries).selectExpr(
        "run_name",
        "n_parameters",
        "n_train",
        "n_test",
        f"{double(baseline_mae)} AS baseline_mae",
        "epochs_run",
        "best_epoch",
        "val_mse",
        "test_mse",
        "test_mae",
        "row_number() OVER (ORDER BY val_mse, place) = 1 AS is_best",
    )


def late_delivery_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each order's late-delivery risk from features as of approval, so logistics can intervene."""
    features = order_features(spark, data_dir, history="as_of")
    return classifiers.late_delivery_risk(features)


def open_order_late_risk(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Predict each open order's late-delivery risk, and flag those that are already overdue.

    Logistics can still act on orders that are not overdue. Events after ``as_of`` (default: the latest event
    in the order table) are ignored. Seller history is computed as of each order's approval, as in training.
    """
    tables = read_feature_tables(spark, data_dir)
    as_of = as_of or get_latest_event_time(tables.market_orders) or datetime.min
    snapshot = tables._replace(market_orders=orders_as_of(tables.market_orders, as_of))
    return classifiers.open_order_late_risk(
        cohort_and_open_features(snapshot, "as_of"), as_of
    )


def bad_review_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each delivered order's risk of a bad review, so support can contact the buyer proactively."""
    reviews = read_table(spark, data_dir, "order_reviews")
    return classifiers.bad_review_risk(order_features(spark, data_dir), reviews)


def review_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each delivered order's review score (1 to 5) before the review is written."""
    reviews = read_table(spark, data_dir, "order_reviews")
    return classifiers.expected_review_scores(order_features(spark, data_dir), reviews)
