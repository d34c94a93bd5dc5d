"""Versioned model storage, keyed by run name.

Each run publishes versions to its own folder, so saving under an existing name replaces only that
model, and an interrupted save leaves the previous version loadable. Each version holds a single-row
``model_runs`` table, the format that every scoring job reads.

A promoted model is copied to a separate folder and becomes the default serving model. Later saves
under the same run name do not affect it.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parcelwise.feature_spec import DatasetConfig, select_numeric_features
from parcelwise.models.delivery_model import (
    SERVING_PREFERENCE,
    DeliveryModel,
    ModelNotFoundError,
    select_model,
)
from parcelwise.operators.encoding import Vocabulary
from parcelwise.operators.preparation import FeatureEncoder
from parcelwise.session import concurrently
from parcelwise.sources.files import FileSystem
from parcelwise.sources.published import OutputFolder, Version
from parcelwise.sources.schemas import SCHEMAS, to_ddl
from parcelwise.sources.scratch import create_scratch_folder
from parcelwise.sources.tables import read_table, build_arrow_table, table_path

_ADDED_COLUMNS = {
    "recipe": "struct<target: string, seed: bigint, history: string>",
    "encoder_version": "bigint",
}
_SAVED_RUN_SCHEMA = to_ddl(SCHEMAS["model_runs"] | _ADDED_COLUMNS)
_MEDIAN_SCHEMA = "feature string, median_value double"
_RUN_PREFIX = "run-"


class ModelStore:
    """Saves, loads and promotes models under the ``root`` directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._writers: dict[str, OutputFolder] = {}

    def folder(self, run_name: str, artifact: str) -> OutputFolder:
        """Return the output folder for a run's ``model`` or another training artifact."""
        return OutputFolder(
            self.spark,
            f"{self.root}/{_RUN_PREFIX}{quote(run_name, safe='')}/{artifact}",
        )

    def save(self, run: Mapping[str, Any]) -> None:
        """Save one row of ``model_runs`` as that run's model."""
        self._publish_model(
            run["run_name"], build_arrow_table([run], _SAVED_RUN_SCHEMA)
        )

    def save_all(self, runs: DataFrame) -> None:
        """Save every row of a ``model_runs`` table. Only run names reach the driver; executors write the rows."""
        aligned_runs = _with_missing_run_columns(runs)
        names = (name for (name,) in runs.select("run_name").toLocalIterator())
        jobs = (
            partial(
                self._publish_model,
                name,
                aligned_runs.filter(aligned_runs.run_name == name),
            )
            for name in names
        )
        concurrently(self.spark, *jobs)

    def _publish_model(self, run_name: str, row: DataFrame | pa.Table) -> None:
        # Training saves often, so cache the writer to avoid listing its versions on every save.
        if run_name not in self._writers:
            self._writers[run_name] = self.folder(run_name, "model")
        self._writers[run_name].publish({"model_runs": row})

    def run_names(self) -> list[str]:
        """Return the sorted names of runs that have a fully published model."""
        folders = FileSystem(self.spark, self.root).names_in(self.root)
        names = (
            unquote(f.removeprefix(_RUN_PREFIX))
            for f in folders
            if f.startswith(_RUN_PREFIX)
        )
        return sorted(name for name in names if self.folder(name, "model").latest())

    def promote(self, model: DeliveryModel, replaced: DeliveryModel) -> None:
        """Atomically promote ``model`` to serve in place of ``replaced``."""
        rows = {"model_runs": model.to_row(), "replaced": replaced.to_row()}
        self._promotions().publish(
            {
                name: build_arrow_table([row], _SAVED_RUN_SCHEMA)
                for name, row in rows.items()
            }
        )

    def last_promotion(self) -> tuple[DeliveryModel, DeliveryModel] | None:
        """Return the latest promoted model and the model it replaced, or None if there is no promotion."""
        latest = self._promotions().latest()
        if latest is None:
            return None
        return tuple(
            DeliveryModel.from_row(latest.read(name).first())
            for name in ("model_runs", "replaced")
        )

    def _promotions(self) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.root}/serving")

    def default_name(self) -> str | None:
        """Return the promoted run's name, falling back to the first saved run in :data:`SERVING_PREFERENCE`."""
        if promotion := self.last_promotion():
            return promotion[0].run_name
        return next(
            (
                name
                for name in SERVING_PREFERENCE
                if self.folder(name, "model").latest()
            ),
            None,
        )

    def version(self, run_name: str) -> Version:
        """Return the latest version of a run, or raise :class:`ModelNotFoundError` if there is none."""
        latest = self.folder(run_name, "model").latest()
        if latest is None:
            raise ModelNotFoundError(f"No model named {run_name!r} in {self.root}")
        return latest

    def runs(self) -> DataFrame:
        """Return all models as a ``model_runs`` table. The promoted model overrides its run's latest version."""
        versions_by_run = {name: self.version(name) for name in self.run_names()}
        if promoted := self._promotions().latest():
            versions_by_run[
                promoted.read("model_runs").select("run_name").first()[0]
            ] = promoted
        return self._read(*versions_by_run.values())

    def _read(self, *versions: Version) -> DataFrame:
        paths = [table_path(version.path, "model_runs") for version in versions]
        return self.spark.read.schema(_SAVED_RUN_SCHEMA).parquet(*paths)

    def load(self, run_name: str | None = None) -> DeliveryModel:
        """Load the latest model saved as ``run_name``, or the default serving model if no name is given."""
        if run_name is not None:
            return select_model(self._read(self.version(run_name)), run_name)
        promotion = self.last_promotion()
        return promotion[0] if promotion else select_model(self.runs())

    def save_encoder(self, run_name: str, encoder: FeatureEncoder) -> int:
        """Save the vocabulary and medians that a run is trained with, and return their version number."""
        medians = (
            {"feature": name, "median_value": value}
            for name, value in encoder.medians.items()
        )
        tables = {
            "vocabulary": encoder.vocabulary.table,
            "medians": build_arrow_table(medians, _MEDIAN_SCHEMA),
        }
        return self.folder(run_name, "encoder").publish(tables).number

    def load_encoder(self, model: DeliveryModel) -> FeatureEncoder | None:
        """Load the encoder that ``model`` was trained with, or return None for an imported model."""
        for version in self.folder(model.run_name, "encoder").versions():
            if version.number == model.encoder_version:
                vocabulary = Vocabulary.from_table(version.read("vocabulary"))
                medians = version.read("medians")
                return FeatureEncoder(
                    vocabulary,
                    dict(medians.collect()),
                    select_numeric_features(model.feature_cols),
                )
        return None


def resolve_model_store(
    spark: SparkSession, model_dir: str | None = None
) -> ModelStore:
    """Return the store at ``model_dir``, or a new one in scratch space if no directory is given."""
    return ModelStore(spark, model_dir or create_scratch_folder(spark, "models"))


def _with_missing_run_columns(runs: DataFrame) -> DataFrame:
    return runs.selectExpr(
        "*",
        *(f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in _ADDED_COLUMNS.items()),
    )


def load_runs(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Load runs from the store at ``model_dir`` if given, otherwise from the ``model_runs`` input table."""
    if model_dir:
        return ModelStore(spark, model_dir).runs()
    return _with_missing_run_columns(read_table(spark, data_dir, "model_runs"))


def load_servable_runs(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return the runs from :func:`load_runs` that predict delivery days."""
    return load_runs(spark, data_dir, model_dir).filter(
        "recipe IS NULL OR recipe.target = 'delivery_days'"
    )


def group_runs_by_dataset_config(runs: DataFrame) -> dict[DatasetConfig, DataFrame]:
    """Group the runs from :func:`load_runs` by the dataset config they were trained with."""
    groups: dict[DatasetConfig, list[str]] = {}
    for run_name, config in runs.select("run_name", "recipe").toLocalIterator():
        groups.setdefault(DatasetConfig(*config or ()), []).append(run_name)
    return {
        config: runs.filter(runs.run_name.isin(names))
        for config, names in groups.items()
    } or {DatasetConfig(): runs}


def load_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    run_name: str | None = None,
) -> DeliveryModel:
    """Load a stored delivery-days model, raising an error if it is missing or predicts another target."""
    if not model_dir:
        return select_model(read_table(spark, data_dir, "model_runs"), run_name)
    model = ModelStore(spark, model_dir).load(run_name)
    if model.recipe.target != "delivery_days":
        raise ValueError(
            f"Run {model.run_name!r} predicts {model.recipe.target}, not delivery days"
        )
    return model
