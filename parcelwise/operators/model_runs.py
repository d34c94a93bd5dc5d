"""Batch analysis of stored model runs: architecture, best epoch, error metrics and prediction changes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.numeric import clamp
from parcelwise.functions.sql import array_of, double, aliased_columns
from parcelwise.models.delivery_model import DeliveryModel, iter_model_batches
from parcelwise.models.inference import predict_from_scaled, predict_from_raw
from parcelwise.models.stopping import DEFAULT_PATIENCE
from parcelwise.operators.evaluation import regression_errors
from parcelwise.operators.splitting import SPLITS
from parcelwise.sources.scratch import materialize
from parcelwise.sources.tables import build_arrow_table


def map_model_batches(
    runs: DataFrame,
    batch_fn: Callable[[Sequence[DeliveryModel]], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of models small enough to send to tasks, and union the results.

    All models usually fit in one batch, which takes one pass over the data. Otherwise each batch's result
    is materialized before the next is planned, so that no job includes more than one batch.
    """
    result = runs.sparkSession.createDataFrame(build_arrow_table([], schema))
    pending = None
    for batch in iter_model_batches(runs):
        if pending is not None:
            result = result.unionByName(materialize(pending, "models"))
        pending = batch_fn(batch)
    return result if pending is None else result.unionByName(pending)


def _with_run_name(per_model: DataFrame, models: Sequence[DeliveryModel]) -> DataFrame:
    run_names = F.lit([model.run_name for model in models])
    return per_model.withColumn("run_name", F.get(run_names, "model")).drop("model")


def split_errors(runs: DataFrame, examples: DataFrame) -> DataFrame:
    """Compute error metrics for unclamped predictions per run and split. Empty splits report 0."""

    def evaluate_batch(models: Sequence[DeliveryModel]) -> DataFrame:
        per_model = (
            examples.withColumn("outputs", predict_from_scaled(models))
            .selectExpr(
                "split", "target", "posexplode_outer(outputs) AS (model, output)"
            )
            .groupBy("model", "split")
            .agg(*regression_errors())
        )
        return _with_run_name(per_model, models)

    schema = "run_name string, split string, n_rows bigint, mse double, mae double"
    run_splits = runs.selectExpr("run_name", f"explode(array{SPLITS}) AS split")
    return run_splits.join(
        map_model_batches(runs, evaluate_batch, schema), ["run_name", "split"], "left"
    ).selectExpr(
        "run_name",
        "split",
        *(f"coalesce({name}, 0) AS {name}" for name in ("n_rows", "mse", "mae")),
    )


def compare_to_serving_model(
    runs: DataFrame, valid_requests: DataFrame, serving: DeliveryModel
) -> DataFrame:
    """Compare each run's clamped predictions on ``valid_requests`` with those of the serving model."""

    def compare_batch(batch: Sequence[DeliveryModel]) -> DataFrame:
        candidates = [model for model in batch if model.run_name != serving.run_name]
        models = [serving, *candidates]
        lower_bounds, upper_bounds = zip(
            *(model.clip or (None, None) for model in models)
        )
        lower_expr, upper_expr = (
            f"{array_of(map(double, bounds))}[model]"
            for bounds in (lower_bounds, upper_bounds)
        )
        per_model = (
            valid_requests.withColumn("outputs", predict_from_raw(models, "features"))
            .select(
                *aliased_columns(served=clamp("outputs[0]", serving.clip)), "outputs"
            )
            .selectExpr("served", "posexplode_outer(outputs) AS (model, output)")
            # Every batch needs the serving model as a baseline, but only the batch containing it reports it.
            .filter("true" if len(candidates) < len(batch) else "model > 0")
            # least and greatest ignore nulls, so models without bounds are not clamped.
            .select(
                "*",
                *aliased_columns(
                    prediction=f"least(greatest(output, {lower_expr}), {upper_expr})"
                ),
            )
            .groupBy("model")
            .agg(
                *aliased_columns(
                    n_requests="count(*)",
                    mean_prediction="avg(prediction)",
                    n_clamped="count_if(prediction != output)",
                    mean_abs_change="avg(abs(prediction - served))",
                    max_abs_change="max(abs(prediction - served))",
                )
            )
        )
        return _with_run_name(per_model, models)

    schema = """run_name string, n_requests bigint, mean_prediction double, n_clamped bigint,
                mean_abs_change double, max_abs_change double"""
    metrics = map_model_batches(runs, compare_batch, schema)
    return (
        runs.select("run_name")
        .join(metrics, "run_name", "left")
        .fillna(0, ["n_requests", "n_clamped"])
    )


def select_epochs(runs: DataFrame, patience: int = DEFAULT_PATIENCE) -> DataFrame:
    """Replay early stopping on each run's logged losses to find its stop epoch and best epoch.

    A run stops once validation loss has exceeded training loss for ``patience`` consecutive epochs.
    The best epoch is the first with the lowest validation loss up to that point. A NaN loss resets
    the count and is never selected.
    """
    # Spark treats NaN as greater than any number, so only the validation loss needs a NaN check.
    overfit = "zip_with(val_losses, train_losses, (val, train) -> val > train AND NOT isnan(val))"
    should_stop = f"""transform(overfit, (_, index) -> CASE WHEN index + 1 >= {patience:d}
                      THEN array_min(slice(overfit, index + 2 - {patience:d}, {patience:d})) END)"""
    best_loss = "array_min(filter(slice(val_losses, 1, stop_epoch), loss -> loss < double('inf')))"
    return (
        runs.select(
            "run_name",
            "val_losses",
            *aliased_columns(n_epochs="size(val_losses)", overfit=overfit),
        )
        .select(
            "*", *aliased_columns(fired_at=f"int(array_position({should_stop}, true))")
        )
        .select(
            "*", *aliased_columns(stop_epoch="if(fired_at > 0, fired_at, n_epochs)")
        )
        .select("*", *aliased_columns(best_val_loss=best_loss))
        .selectExpr(
            "run_name",
            "n_epochs",
            "stop_epoch",
            "fired_at > 0 AS rule_fired",
            "int(array_position(val_losses, best_val_loss)) AS best_epoch",
            "best_val_loss",
        )
    )


def describe_runs(runs: DataFrame) -> DataFrame:
    """Return each run's architecture, clip bounds and two fingerprints for detecting parameter changes.

    ``abs_parameter_sum`` covers weights and biases. ``probe_output`` is the unclamped output for an
    all-ones feature vector, so it also covers the scaler and the layer order.
    """
    parameters = (
        "flatten(transform(layers, layer -> concat(flatten(layer.weight), layer.bias)))"
    )
    probe_input = (
        "zip_with(scaler_mean, scaler_scale, (mean, scale) -> (1 - mean) / scale)"
    )

    def linear_layer_expr(layer: str, inputs: str) -> str:
        return f"""zip_with({layer}.weight, {layer}.bias, (weights, bias) ->
                   aggregate(zip_with(weights, {inputs}, (w, x) -> w * x), bias, (a, b) -> a + b))"""

    last_hidden = f"""aggregate(slice(layers, 1, size(layers) - 1), {probe_input}, (given, layer) ->
                      transform({linear_layer_expr('layer', 'given')}, unit -> if(unit < 0, 0D, unit)))"""
    return runs.select(
        "*", *aliased_columns(parameters=parameters, last_hidden=last_hidden)
    ).selectExpr(
        "run_name",
        "hidden_dim",
        "num_hidden",
        "size(feature_cols) AS n_features",
        "bigint(size(parameters)) AS n_parameters",
        "aggregate(parameters, 0D, (sum, value) -> sum + abs(value)) AS abs_parameter_sum",
        "clip_low",
        "clip_high",
        f"{linear_layer_expr('element_at(layers, -1)', 'last_hidden')}[0] AS probe_output",
    )
