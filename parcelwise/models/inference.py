"""Model inference as Spark column expressions.

These Arrow UDFs are the only Python step in a prediction. Only the feature array is sent to the Python
worker, where each batch takes a few matrix multiplications; clamping, rounding and naming stay in the JVM.
Explode the resulting arrays with ``posexplode_outer``: with a plain explode, the optimizer adds a
non-empty filter that evaluates the UDF a second time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise.feature_spec import FEATURES
from parcelwise.functions.sql import array_of
from parcelwise.models.delivery_model import DeliveryModel
from parcelwise.models.network import (
    InputSpec,
    Layer,
    outputs,
    outputs_and_gradients,
    to_list_array,
    to_matrix,
)

N_FEATURES = len(FEATURES)

_EXPLANATION_SCHEMA = (
    "output double, scaled array<double>, gradient array<double>, leaders array<int>"
)


def _parts(
    models: Sequence[DeliveryModel], feature_cols: Sequence[str] = FEATURES
) -> list[tuple[Sequence[Layer], InputSpec]]:
    """Return each model's layers and input spec as plain arrays for tasks, indexing into ``feature_cols``."""

    def build_input_spec(model: DeliveryModel) -> InputSpec:
        indices = [feature_cols.index(name) for name in model.feature_cols]
        return InputSpec(
            *map(np.array, (indices, model.scaler_mean, model.scaler_scale))
        )

    return [(model.layers, build_input_spec(model)) for model in models]


def predict_from_scaled(models: Sequence[DeliveryModel]) -> Column:
    """Return an array of unclamped predictions, one per model, from already standardised feature columns."""
    feature_cols = [
        name for name in FEATURES if any(name in model.feature_cols for model in models)
    ]
    networks = _parts(models, feature_cols)

    @F.arrow_udf("array<double>")
    def network_outputs(features: pa.Array) -> pa.Array:
        scaled = to_matrix(features, len(feature_cols))
        return to_list_array(
            np.column_stack(
                [outputs(layers, scaled[:, spec.columns]) for layers, spec in networks]
            )
        )

    return network_outputs(F.expr(array_of(feature_cols)))


def predict_from_raw(models: Sequence[DeliveryModel], features_col: str) -> Column:
    """Return an array of unclamped predictions from a raw feature array, using each model's own scaler."""
    networks = _parts(models)

    @F.arrow_udf("array<double>")
    def network_outputs(features: pa.Array) -> pa.Array:
        raw = to_matrix(features, N_FEATURES)
        return to_list_array(
            np.column_stack(
                [outputs(layers, spec.of(raw)) for layers, spec in networks]
            )
        )

    return network_outputs(features_col)


def predict_by_run_name(
    models: Sequence[DeliveryModel], run_name_col: str, features_col: str
) -> Column:
    """Return each row's unclamped prediction from raw features, using the model named in ``run_name_col``."""
    networks_by_run = dict(zip((model.run_name for model in models), _parts(models)))

    @F.arrow_udf("double")
    def network_output(run_names: pa.Array, features: pa.Array) -> pa.Array:
        raw = to_matrix(features, N_FEATURES)
        predictions = np.empty(len(run_names))
        for name in run_names.unique():
            layers, spec = networks_by_run[name.as_py()]
            mask = pc.equal(run_names, name).to_numpy(zero_copy_only=False)
            predictions[mask] = outputs(layers, spec.of(raw[mask]))
        return pa.array(predictions)

    return network_output(run_name_col, features_col)


def explain_prediction(model: DeliveryModel, features_col: str, top_k: int) -> Column:
    """Return a struct that explains the prediction for a raw feature array by gradient-times-input attribution.

    It holds the unclamped ``output``, the ``scaled`` inputs, the ``gradient`` of the output with respect to
    them, and ``leaders``: the indices of the ``top_k`` largest absolute attributions, with ties broken by
    feature order.
    """
    ((layers, spec),) = _parts([model])

    @F.arrow_udf(_EXPLANATION_SCHEMA)
    def explain_network(features: pa.Array) -> pa.Array:
        scaled = spec.of(to_matrix(features, N_FEATURES))
        output, gradient = outputs_and_gradients(layers, scaled)
        scaled, gradient = (
            spec.spread(values, N_FEATURES) for values in (scaled, gradient)
        )
        top_idx = np.argsort(-np.abs(scaled * gradient), kind="stable")[:, :top_k]
        return pa.StructArray.from_arrays(
            [
                pa.array(output),
                to_list_array(scaled),
                to_list_array(gradient),
                to_list_array(top_idx.astype("int32")),
            ],
            names=["output", "scaled", "gradient", "leaders"],
        )

    return explain_network(features_col)
