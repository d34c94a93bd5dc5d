"""The persisted delivery-time model, with helpers to select models from a table of runs."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from parcelwise.feature_spec import FEATURES, DatasetConfig, validate_features
from parcelwise.functions.numeric import Bounds
from parcelwise.models.network import Layer

# Default runs to serve when no run name is given, in priority order.
SERVING_PREFERENCE = ("4layer", "unnamed", "2layer")
# Maximum number of weights and biases sent to tasks at once (32 MB of doubles).
MAX_SHIPPED_PARAMETERS = 4_000_000


class ModelNotFoundError(LookupError):
    """Raised when none of the requested runs exists."""


@dataclass(frozen=True, eq=False)
class DeliveryModel:
    """A neural network with its input scaler and prediction clipping bounds.

    ``recipe`` is the config needed to rebuild the training dataset, and ``encoder_version`` identifies the
    vocabulary and medians in a model store. Rows of the ``model_runs`` input table have neither and use the
    default dataset config.
    """

    run_name: str
    layers: Sequence[Layer]
    scaler_mean: Sequence[float]
    scaler_scale: Sequence[float]
    clip: Bounds | None = None
    train_losses: Sequence[float] = ()
    val_losses: Sequence[float] = ()
    feature_cols: tuple[str, ...] = FEATURES
    recipe: DatasetConfig = DatasetConfig()
    encoder_version: int | None = None

    @property
    def n_parameters(self) -> int:
        return sum(layer.weight.size + layer.bias.size for layer in self.layers)

    @classmethod
    def from_row(cls, row: Row) -> DeliveryModel:
        """Build a model from a ``model_runs`` row. Predictions are clamped only if both bounds are set."""
        bounds = (row.clip_low, row.clip_high)
        has_bounds = all(
            bound is not None and not math.isnan(bound) for bound in bounds
        )
        model = cls(
            row.run_name,
            [
                Layer(np.array(layer.weight), np.array(layer.bias))
                for layer in row.layers
            ],
            row.scaler_mean,
            row.scaler_scale,
            Bounds(*bounds) if has_bounds else None,
            row.train_losses,
            row.val_losses,
            validate_features(row.feature_cols),
            DatasetConfig(*row.asDict().get("recipe") or ()),
            row.asDict().get("encoder_version"),
        )
        if model.n_parameters > MAX_SHIPPED_PARAMETERS:
            raise ValueError(f"Run {row.run_name!r} is too large to send to every task")
        return model

    def to_row(self) -> dict[str, Any]:
        """Serialize the model to a ``model_runs`` row, including its dataset config and encoder version."""
        clip_low, clip_high = self.clip or (None, None)
        return {
            "run_name": self.run_name,
            "hidden_dim": len(self.layers[0].bias),
            "num_hidden": len(self.layers) - 1,
            "feature_cols": list(self.feature_cols),
            "scaler_mean": list(self.scaler_mean),
            "scaler_scale": list(self.scaler_scale),
            "layers": [
                {"weight": weight.tolist(), "bias": bias.tolist()}
                for weight, bias in self.layers
            ],
            "clip_low": clip_low,
            "clip_high": clip_high,
            "train_losses": list(self.train_losses),
            "val_losses": list(self.val_losses),
            "recipe": self.recipe._asdict(),
            "encoder_version": self.encoder_version,
        }


def select_model(runs: DataFrame, run_name: str | None = None) -> DeliveryModel:
    """Return the model for ``run_name``, defaulting to the first available run in :data:`SERVING_PREFERENCE`."""
    candidate_names = SERVING_PREFERENCE if run_name is None else (run_name,)
    rows_by_name = {
        row.run_name: row
        for row in runs.filter(F.col("run_name").isin(*candidate_names)).collect()
    }
    for name in candidate_names:
        if name in rows_by_name:
            return DeliveryModel.from_row(rows_by_name[name])
    raise ModelNotFoundError(
        f"No stored model is named {' or '.join(map(repr, candidate_names))}"
    )


def iter_model_batches(runs: DataFrame) -> Iterator[list[DeliveryModel]]:
    """Fetch models incrementally and yield batches of at most :data:`MAX_SHIPPED_PARAMETERS` parameters."""
    batch, n_parameters = [], 0
    for row in runs.toLocalIterator():
        model = DeliveryModel.from_row(row)
        if n_parameters + model.n_parameters > MAX_SHIPPED_PARAMETERS:
            yield batch
            batch, n_parameters = [], 0
        batch.append(model)
        n_parameters += model.n_parameters
    if batch:
        yield batch
