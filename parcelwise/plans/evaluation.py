"""Jobs that evaluate saved models on the rebuilt dataset and manage the model store."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.feature_spec import DatasetConfig
from parcelwise.model_store import (
    ModelStore,
    load_model,
    group_runs_by_dataset_config,
    load_runs,
)
from parcelwise.operators import evaluation, model_runs
from parcelwise.operators.preparation import prepare_dataset
from parcelwise.operators.splitting import IS_TEST
from parcelwise.plans.features import order_features
from parcelwise.sources.published import publish
from parcelwise.sources.scratch import create_scratch_folder
from parcelwise.sources.tables import read_table

EVALUATED_RUN = "2layer"


def _predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None, run_name: str
) -> DataFrame:
    """Return a model's predictions using the split, seller history mode and features it was trained with."""
    model = load_model(spark, data_dir, model_dir, run_name)
    features = order_features(spark, data_dir, model.recipe.history)
    dataset = prepare_dataset(features, model.recipe, model.feature_cols, clip=None)
    return evaluation.predict_prepared(dataset.rows, model)


def _test_predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None, run_name: str
) -> DataFrame:
    return (
        _predictions(spark, data_dir, model_dir, run_name).filter(IS_TEST).drop("split")
    )


def evaluate_saved_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    run_name: str = EVALUATED_RUN,
) -> DataFrame:
    """Publish ``prediction_comparison`` and return the test MAE of the model and the platform estimate.

    The test split and features are rebuilt from the training configuration saved with the model.
    """
    predictions = _test_predictions(spark, data_dir, model_dir, run_name)
    published = publish(
        spark, output_dir, {"prediction_comparison": predictions.drop("raw")}
    )
    metrics = evaluation.compare_mae_to_estimate(
        published.read("prediction_comparison")
    )
    return metrics.select(F.lit(run_name).alias("run_name"), "*")


def prediction_comparison(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    run_name: str = EVALUATED_RUN,
) -> DataFrame:
    """Return actual, predicted and platform-estimated delivery days for each test order."""
    return _test_predictions(spark, data_dir, model_dir, run_name).drop("raw")


def prediction_error_by_segment(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    run_name: str = EVALUATED_RUN,
) -> DataFrame:
    """Report model bias and error against the platform estimate baseline, by state and by category."""
    return evaluation.errors_by_segment(
        _test_predictions(spark, data_dir, model_dir, run_name)
    )


def promise_date_backtest(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    run_name: str = EVALUATED_RUN,
) -> DataFrame:
    """Backtest how using predictions as promised delivery dates affects promised lead time and lateness."""
    return evaluation.backtest_delivery_estimates(
        _test_predictions(spark, data_dir, model_dir, run_name)
    )


def promise_margins(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    run_name: str = EVALUATED_RUN,
    on_time_targets: Sequence[float] = (0.8, 0.9, 0.95, 0.99),
) -> DataFrame:
    """Compute the safety margin to add to predicted dates to meet each target on-time rate."""
    return evaluation.promise_margins(
        _predictions(spark, data_dir, model_dir, run_name), on_time_targets
    )


def regression_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each saved model's squared and absolute error on its own splits, as measured during training."""

    def compute_split_errors(config: DatasetConfig, runs: DataFrame) -> DataFrame:
        dataset = prepare_dataset(
            order_features(spark, data_dir, config.history), config
        )
        return model_runs.split_errors(runs, dataset.examples)

    runs_by_config = group_runs_by_dataset_config(load_runs(spark, data_dir, model_dir))
    return reduce(
        DataFrame.union,
        (compute_split_errors(config, runs) for config, runs in runs_by_config.items()),
    )


def select_epoch(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the stopping epoch and best epoch that early stopping would select for each logged run."""
    return model_runs.select_epochs(load_runs(spark, data_dir, model_dir))


def import_models(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Save every row of ``model_runs`` to a model store and return a summary of the reloaded runs."""
    store = ModelStore(spark, model_dir or create_scratch_folder(spark, "models"))
    store.save_all(read_table(spark, data_dir, "model_runs"))
    is_default = F.col("run_name").eqNullSafe(store.default_name())
    return model_runs.describe_runs(store.runs()).withColumn("is_default", is_default)
