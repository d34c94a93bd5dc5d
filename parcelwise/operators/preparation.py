"""Prepare the feature table for training: split, clip, encode, impute and standardise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame

from parcelwise.feature_spec import (
    FEATURES,
    NUMERIC_FEATURES,
    DatasetConfig,
    Target,
    validate_features,
    select_numeric_features,
)
from parcelwise.functions.numeric import Bounds, clamp
from parcelwise.functions.sql import array_of, double, aliased_columns
from parcelwise.operators.encoding import Vocabulary
from parcelwise.operators.imputation import (
    MEDIAN,
    Medians,
    fit_medians,
    impute,
    impute_by_split,
    find_columns_without_median,
)
from parcelwise.operators.outliers import (
    BoundsRule,
    CentralRange,
    get_required_quantiles,
    fit_bounds,
)
from parcelwise.operators.quantiles import WHOLE_TABLE, Quantiles, exact_quantiles
from parcelwise.operators.scaling import Scaler, fit_scaler, standardize
from parcelwise.operators.splitting import IS_TRAIN, SPLITS, assign_split
from parcelwise.session import concurrently
from parcelwise.sources.scratch import materialize

FillFrom = Literal["own_split", "train", "train_or_zero"]

_TARGET_VALUES = {
    "delivery_days": "delivery_days",
    "delay_days": "delivery_days - estimated_days",
    "is_late": "is_late",
}


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes categorical features with a vocabulary and imputes numeric features with medians.

    Only the numeric features listed in ``filled`` are imputed.
    """

    vocabulary: Vocabulary
    medians: Medians
    filled: tuple[str, ...] = NUMERIC_FEATURES

    @classmethod
    def fit(cls, features_df: DataFrame) -> FeatureEncoder:
        """Fit the vocabulary and medians on a materialised feature table."""
        vocabulary, medians = concurrently(
            features_df.sparkSession,
            lambda: Vocabulary.fit(features_df),
            lambda: fit_medians(features_df),
        )
        return cls(vocabulary, medians.get(WHOLE_TABLE, {}))

    def transform(self, features_df: DataFrame) -> DataFrame:
        """Encode categories and impute missing values, dropping rows that need an unavailable median."""
        return impute(self.vocabulary.encode(features_df), self.medians, self.filled)


@dataclass(frozen=True)
class PreparedDataset:
    """A model-ready dataset and the preprocessing state fitted on its train split.

    ``rows`` contains ``order_id``, ``split``, the standardised features, ``target`` and ``raw``, a
    struct of the original feature table row for reporting results in original units without a join.
    Unselected fields of ``raw`` are pruned from the scan. Orders with a missing value in any
    ``unfillable`` feature have been dropped. ``sizes`` holds the row count per split, if it is known
    without an extra count.
    """

    rows: DataFrame
    encoder: FeatureEncoder
    scaler: Scaler
    clip: Bounds | None
    recipe: DatasetConfig
    unfillable: tuple[str, ...] = ()
    sizes: Mapping[str, int] | None = None

    @property
    def feature_cols(self) -> tuple[str, ...]:
        return self.scaler.columns

    @property
    def examples(self) -> DataFrame:
        """The keys, features and target, without the ``raw`` struct."""
        return self.rows.drop("raw")

    def includes(self, variant: PreparedDataset) -> bool:
        """Return whether this dataset has the same orders as ``variant`` and all of its features.

        Assumes that both datasets use the same split.
        """
        same_orders = (self.recipe, self.clip, self.unfillable) == (
            variant.recipe,
            variant.clip,
            variant.unfillable,
        )
        return same_orders and set(variant.feature_cols) <= set(self.feature_cols)


def prepare_dataset(
    features_df: DataFrame,
    config: DatasetConfig = DatasetConfig(),
    feature_cols: Sequence[str] = FEATURES,
    clip: Bounds | BoundsRule | None = CentralRange(),
    fill_from: FillFrom = "own_split",
) -> PreparedDataset:
    """Prepare a feature table, built with the configured history, for predicting ``config.target``.

    Only ``feature_cols`` are kept, in that order; other features have no effect, including on which
    rows are dropped. ``clip`` clips ``delivery_days`` in all splits, to explicit bounds or to bounds
    fitted on train by a rule; other targets are never clipped. The vocabulary and scaler are fitted on
    train. Missing values are imputed with the median of the row's split or, with ``fill_from="train"``,
    the train median used for scoring. If that median is unavailable the row is dropped, except with
    "train_or_zero", which imputes 0.
    """
    split_sizes: dict[str, int] = {}
    split_df = assign_split(features_df, seed=config.seed, on_sizes=split_sizes.update)
    (dataset,) = prepare_variants(split_df, config, [feature_cols], clip, fill_from)
    # The split sizes are only valid if imputation cannot drop rows.
    return dataset if dataset.unfillable else replace(dataset, sizes=split_sizes)


def prepare_variants(
    split_df: DataFrame,
    config: DatasetConfig,
    feature_lists: Sequence[Sequence[str]],
    clip: Bounds | BoundsRule | None = CentralRange(),
    fill_from: FillFrom = "own_split",
) -> list[PreparedDataset]:
    """Prepare one dataset per feature list as in :func:`prepare_dataset`, sharing the split and its statistics."""
    if config.target not in _TARGET_VALUES:
        raise ValueError(
            f"target must be one of {tuple(_TARGET_VALUES)}, not {config.target!r}"
        )
    if fill_from not in get_args(FillFrom):
        raise ValueError(
            f"fill_from must be one of {get_args(FillFrom)}, not {fill_from!r}"
        )
    numeric_cols = select_numeric_features(
        [name for names in feature_lists for name in validate_features(names)]
    )
    train_df = split_df.filter(IS_TRAIN)
    vocabulary, (medians, bounds) = concurrently(
        split_df.sparkSession,
        lambda: Vocabulary.fit(train_df),
        lambda: _fit_medians_and_bounds(
            split_df if fill_from == "own_split" else train_df,
            numeric_cols,
            config.target,
            clip,
        ),
    )
    fill_values = dict.fromkeys(
        numeric_cols if fill_from == "train_or_zero" else (), 0.0
    ) | medians.get("train", {})
    raw_fields = ", ".join(name for name in split_df.columns if name != "split")
    df = split_df.select(
        "*",
        *aliased_columns(
            target=clamp(_TARGET_VALUES[config.target], bounds),
            raw=f"struct({raw_fields})",
        ),
    )

    def prepare_variant(feature_cols: Sequence[str]) -> PreparedDataset:
        encoder = FeatureEncoder(
            vocabulary, fill_values, select_numeric_features(feature_cols)
        )
        scaler = fit_scaler(encoder.transform(train_df), feature_cols)
        if fill_from == "own_split":
            imputed_df = impute_by_split(vocabulary.encode(df), medians, encoder.filled)
            unfillable_cols = find_columns_without_median(medians, encoder.filled)
        else:
            imputed_df = encoder.transform(df)
            unfillable_cols = [
                name for name in encoder.filled if name not in fill_values
            ]
        scaled_df = standardize(
            imputed_df.selectExpr("order_id", "split", *feature_cols, "target", "raw"),
            scaler,
        )
        return PreparedDataset(
            scaled_df, encoder, scaler, bounds, config, tuple(unfillable_cols)
        )

    return concurrently(
        split_df.sparkSession,
        *(partial(prepare_variant, names) for names in feature_lists),
    )


def _fit_medians_and_bounds(
    df: DataFrame,
    numeric_cols: Sequence[str],
    target: Target,
    clip: Bounds | BoundsRule | None,
) -> tuple[dict[str, Medians], Bounds | None]:
    """Fit medians per split and clip bounds on train, sharing one quantile computation."""
    clip = clip if target == "delivery_days" else None
    probabilities: dict[str, Sequence[float]] = dict.fromkeys(numeric_cols, MEDIAN)
    if clip is not None and not isinstance(clip, tuple):
        probabilities[target] = get_required_quantiles(clip)
        df = df.selectExpr(
            "split", *numeric_cols, f"if({IS_TRAIN}, {target}, NULL) AS {target}"
        )
    quantiles = (
        exact_quantiles(df, list(probabilities), probabilities, by="split")
        if probabilities
        else {}
    )
    medians = fit_medians(df, numeric_cols, by="split", found=quantiles)
    return medians, _fit_target_bounds(
        df.filter(IS_TRAIN), target, clip, quantiles.get(("train", target))
    )


def _fit_target_bounds(
    train_df: DataFrame,
    target: Target,
    clip: Bounds | BoundsRule | None,
    quantiles: Quantiles | None,
) -> Bounds | None:
    if clip is None:
        return None
    if isinstance(clip, tuple):
        return Bounds(*clip)
    _, (bounds,) = fit_bounds(train_df, target, clip, found=quantiles)
    return bounds


def dataset_summary(dataset: PreparedDataset) -> DataFrame:
    """Return the row count, clip bounds and target range and mean for each split."""
    low, high = dataset.clip or (None, None)
    return dataset.rows.groupBy("split").agg(
        *aliased_columns(
            n_rows="count(*)",
            n_features=str(len(dataset.feature_cols)),
            clip_low=double(low),
            clip_high=double(high),
            target_min="double(min(target))",
            target_max="double(max(target))",
            target_mean="avg(target)",
        )
    )


def manifest(dataset: PreparedDataset) -> DataFrame:
    """Return a single row of dataset metadata: row counts, feature order and fitted statistics."""
    low, high = dataset.clip or (None, None)
    return _row_counts(dataset).select(
        "*",
        *aliased_columns(
            feature_cols=array_of(map(repr, dataset.feature_cols)),
            scaler_mean=array_of(map(double, dataset.scaler.mean)),
            scaler_scale=array_of(map(double, dataset.scaler.scale)),
            train_medians=array_of(
                map(double, map(dataset.encoder.medians.get, dataset.feature_cols))
            ),
            clip_low=double(low),
            clip_high=double(high),
        ),
    )


def _row_counts(dataset: PreparedDataset) -> DataFrame:
    if dataset.sizes is None:
        count_exprs = {f"n_{split}": f"count_if(split = '{split}')" for split in SPLITS}
        return dataset.rows.agg(*aliased_columns(n_total="count(*)", **count_exprs))
    sizes = {"total": sum(dataset.sizes.values()), **dataset.sizes}
    single_row_df = dataset.rows.sparkSession.range(1, numPartitions=1)
    return single_row_df.selectExpr(
        *(f"{size}L AS n_{name}" for name, size in sizes.items())
    )


def feature_matrix(features_df: DataFrame) -> DataFrame:
    """Return encoded, imputed features and ``is_late`` for all orders, without splitting or scaling."""
    materialized_df = materialize(features_df, "features")
    imputed_df = FeatureEncoder.fit(materialized_df).transform(materialized_df)
    return imputed_df.selectExpr(
        "order_id",
        *(f"double({feature}) AS {feature}" for feature in FEATURES),
        "is_late",
    )
