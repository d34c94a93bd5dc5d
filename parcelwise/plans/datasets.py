"""Jobs that build model-ready datasets or run individual preprocessing steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelwise.feature_spec import (
    CATEGORICAL_SOURCE_COLUMNS,
    DEFAULT_SEED,
    FEATURES,
    DatasetConfig,
    HistoryMode,
    Target,
)
from parcelwise.functions.numeric import Bounds, clamp
from parcelwise.functions.sql import column_name_at
from parcelwise.operators import preparation, scaling
from parcelwise.operators.encoding import Vocabulary
from parcelwise.operators.features import categorical_features
from parcelwise.operators.imputation import fit_medians, imputation_report
from parcelwise.operators.orders import filter_orders_with_items, model_cohort
from parcelwise.operators.outliers import (
    BoundsRule,
    CentralRange,
    QuartileFences,
    fit_bounds,
)
from parcelwise.operators.preparation import FeatureEncoder, prepare_dataset
from parcelwise.operators.quantiles import approximate_quantiles
from parcelwise.operators.splitting import IS_TRAIN, SPLITS, assign_split
from parcelwise.plans.features import order_features, read_feature_tables
from parcelwise.sources.published import PartitionedTables, publish
from parcelwise.sources.tables import read_tables, build_arrow_table

BOUNDS_RULES = {"middle75": CentralRange(), "iqr": QuartileFences()}
# The quantiles used by BOUNDS_RULES, plus the median.
BOUNDS_QUANTILES = {
    "p12_5": 0.125,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p87_5": 0.875,
}


def publish_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: Target = "delivery_days",
    seed: int = DEFAULT_SEED,
    clip: Bounds | BoundsRule | None = CentralRange(),
    history: HistoryMode = "all_time",
    feature_cols: Sequence[str] = FEATURES,
) -> DataFrame:
    """Prepare the dataset for ``target``, publish it and return its rows.

    The output tables are ``train``, ``val`` and ``test``; ``manifest``, with the row counts, feature order,
    scaler, imputation values and clipping bounds; and ``vocabulary``.
    """
    config = DatasetConfig(target, seed, history)
    dataset = prepare_dataset(
        order_features(spark, data_dir, history), config, feature_cols, clip
    )
    tables = {
        "manifest": preparation.manifest(dataset),
        "vocabulary": dataset.encoder.vocabulary.table,
    }
    published = publish(
        spark, output_dir, tables, PartitionedTables(dataset.examples, "split", SPLITS)
    )
    train, val, test = map(published.read, SPLITS)
    return train.union(val).union(test)


def prepare_delivery_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the split, clipped, encoded, imputed and standardised dataset for predicting delivery days."""
    return publish_dataset(spark, data_dir, output_dir, target="delivery_days")


def prepare_late_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the split, encoded, imputed and standardised dataset for predicting late delivery."""
    return publish_dataset(spark, data_dir, output_dir, target="is_late")


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and target range of each split as a sanity check before training."""
    return preparation.dataset_summary(prepare_dataset(order_features(spark, data_dir)))


def _split_delivery_days(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    orders, items = read_tables(spark, data_dir, "market_orders", "order_items")
    cohort = filter_orders_with_items(model_cohort(orders), items)
    return assign_split(cohort.select("order_id", "delivery_days"), seed=seed)


def split_dataset(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each cohort order with items to train, validation or test, consistently across jobs."""
    return _split_delivery_days(spark, data_dir, seed).select("order_id", "split")


def target_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit outlier bounds for delivery days on the train split, using the central range and IQR rules."""
    train = _split_delivery_days(spark, data_dir).filter(IS_TRAIN)
    n_rows, fitted_bounds = fit_bounds(train, "delivery_days", *BOUNDS_RULES.values())
    rows = (
        {
            "method": method,
            "clip_low": bounds.low,
            "clip_high": bounds.high,
            "n_rows": n_rows,
        }
        for method, bounds in zip(BOUNDS_RULES, fitted_bounds)
        if bounds
    )
    schema = "method string, clip_low double, clip_high double, n_rows bigint"
    return spark.createDataFrame(build_arrow_table(rows, schema))


def approx_clip_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delivery-day quantiles used for outlier bounds in a single scan of the train split."""
    train = _split_delivery_days(spark, data_dir).filter(IS_TRAIN)
    return (
        approximate_quantiles(train, ["delivery_days"], list(BOUNDS_QUANTILES.values()))
        .selectExpr(
            "n_values AS n_rows", "posexplode(quantiles) AS (position, approx_days)"
        )
        .selectExpr(
            f"{column_name_at(BOUNDS_QUANTILES, 'position')} AS quantile_name",
            "n_rows",
            "approx_days",
        )
    )


def winsorize_target(
    spark: SparkSession, data_dir: str, fixed_bounds: Bounds = Bounds(3, 30)
) -> DataFrame:
    """Return each order's delivery days clipped separately by each fitted rule and by ``fixed_bounds``."""
    split_df = _split_delivery_days(spark, data_dir)
    _, fitted_bounds = fit_bounds(
        split_df.filter(IS_TRAIN), "delivery_days", *BOUNDS_RULES.values()
    )
    bounds_by_method = {**dict(zip(BOUNDS_RULES, fitted_bounds)), "given": fixed_bounds}
    clip_exprs = (
        f"{clamp('delivery_days', bounds)} AS days_{method}"
        for method, bounds in bounds_by_method.items()
    )
    return split_df.selectExpr("order_id", "split", "delivery_days", *clip_exprs)


def ordinal_encode_fitted(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit vocabularies on the train split, publish them for reuse and ordinal-encode category and state."""
    split_df = assign_split(categorical_features(read_feature_tables(spark, data_dir)))
    vocabulary = Vocabulary.fit(split_df.filter(IS_TRAIN))
    publish(spark, output_dir, {"vocabulary": vocabulary.table})
    return vocabulary.encode(split_df).select(
        "order_id", "split", *CATEGORICAL_SOURCE_COLUMNS
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or invalid values and the median used to impute them, per split and numeric feature."""
    split_df = assign_split(order_features(spark, data_dir))
    return imputation_report(split_df, fit_medians(split_df, by="split"))


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and scale of each feature in the train split, as saved with a model."""
    train = assign_split(order_features(spark, data_dir)).filter(IS_TRAIN)
    return scaling.scaler_statistics(FeatureEncoder.fit(train).transform(train))
