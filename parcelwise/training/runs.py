"""Train the delivery-time network with per-epoch checkpoints, so runs can be stopped and resumed."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame

from parcelwise.feature_spec import (
    DEFAULT_SEED,
    FEATURES,
    DatasetConfig,
    HistoryMode,
    Target,
    validate_features,
)
from parcelwise.model_store import ModelStore
from parcelwise.models.delivery_model import MAX_SHIPPED_PARAMETERS, DeliveryModel
from parcelwise.models.network import layer_views
from parcelwise.models.stopping import (
    DEFAULT_PATIENCE,
    EPOCH_FIELDS,
    EpochLoss,
    best_epoch,
    is_overfitting,
)
from parcelwise.operators.preparation import PreparedDataset
from parcelwise.operators.splitting import IS_TRAIN
from parcelwise.session import apply_defaults, concurrently
from parcelwise.sources.published import OutputFolder
from parcelwise.sources.scratch import cached, reliable_checkpoint
from parcelwise.sources.tables import build_arrow_table
from parcelwise.training.shards import (
    EpochConfig,
    EpochResult,
    pack_shards,
    coalesce_shards,
    sweep,
)

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = f"settings string, fitted array<double>, state binary, history array<struct<{EPOCH_FIELDS}>>"
# Distributed floating-point sums differ in their last digits between runs.
_SAME_DATA_TOLERANCE = 1e-9
# Every epoch streams all blocks to the workers. Small Arrow batches avoid large buffers and copies on both sides.
_TRANSFER_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8000k"}


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for a training run. ``patience=None`` disables early stopping.

    Training rows are partitioned into at least ``min_shards`` shards of up to roughly ``shard_rows`` rows. In every
    epoch each shard takes one step per ``batch_size`` of its own rows, regardless of dataset size, so four shards
    with a batch size of 16 process 64 rows per step. Smaller shards increase parallelism but average more models.
    """

    run_name: str = "4layer"
    hidden_dim: int = 10
    num_hidden: int = 4
    learning_rate: float = 1e-3
    epochs: int = 150
    batch_size: int = 16
    shard_rows: int = 50_000
    min_shards: int = 4
    dropout: float = 0.0
    patience: int | None = DEFAULT_PATIENCE
    seed: int = DEFAULT_SEED
    target: Target = "delivery_days"
    history: HistoryMode = "all_time"
    feature_cols: Sequence[str] = FEATURES

    def __post_init__(self) -> None:
        validate_features(self.feature_cols)
        counts = (
            self.hidden_dim,
            self.num_hidden,
            self.epochs,
            self.batch_size,
            self.shard_rows,
            self.min_shards,
        )
        if min(counts) < 1 or (self.patience is not None and self.patience < 1):
            raise ValueError(
                "Layer sizes, epochs, batch and shard sizes and patience must be at least 1"
            )
        if self.learning_rate <= 0 or not 0 <= self.dropout < 1:
            raise ValueError(
                "The learning rate must be positive and dropout from 0 to below 1"
            )
        if self.n_parameters > MAX_SHIPPED_PARAMETERS:
            raise ValueError("The network is too large to send to every task")

    @property
    def recipe(self) -> DatasetConfig:
        return DatasetConfig(self.target, self.seed, self.history)

    def shard_count(self, n_train: int) -> int:
        """Return the number of shards, which depends on the row count and this config but not on the cluster."""
        return max(self.min_shards, math.ceil(n_train / self.shard_rows))

    @property
    def sizes(self) -> tuple[int, ...]:
        """The number of units in each layer, from input to output."""
        return len(self.feature_cols), *[self.hidden_dim] * self.num_hidden, 1

    @property
    def n_parameters(self) -> int:
        return sum(
            (n_inputs + 1) * n_units for n_inputs, n_units in pairwise(self.sizes)
        )


FOUR_LAYERS = TrainingConfig()
TWO_LAYERS = TrainingConfig(
    "2layer", hidden_dim=32, num_hidden=2, learning_rate=1e-4, epochs=100
)


@dataclass(frozen=True)
class TrainingData:
    """A prepared dataset packed into shards, reusable across training runs."""

    prepared: PreparedDataset
    shards: DataFrame
    n_shards: int
    mean_target: float

    @property
    def n_train(self) -> int:
        return self.prepared.scaler.n_rows


@contextmanager
def training_data(
    prepared: PreparedDataset, config: TrainingConfig = FOUR_LAYERS
) -> Iterator[TrainingData]:
    """Pack the shards and cache them on the executors. Lost shards are recovered from the checkpoint."""
    if not prepared.scaler.n_rows:
        raise ValueError("There are no train rows to learn from")
    n_shards = config.shard_count(prepared.scaler.n_rows)
    shards_df, (mean_target,) = concurrently(
        prepared.rows.sparkSession,
        lambda: reliable_checkpoint(
            pack_shards(prepared.examples, prepared.feature_cols, n_shards)
        ),
        prepared.rows.filter(IS_TRAIN).selectExpr("avg(target)").first,
    )
    apply_defaults(shards_df.sparkSession, _TRANSFER_DEFAULTS)
    n_cores = shards_df.sparkSession.sparkContext.defaultParallelism
    with cached(coalesce_shards(shards_df, n_shards, n_cores)) as coalesced_df:
        yield TrainingData(prepared, coalesced_df, n_shards, mean_target)


def initial_state(config: TrainingConfig, mean_target: float) -> np.ndarray:
    """Return initial parameters and zeroed Adam moments for a network that predicts roughly the target mean.

    Early stopping can end a run after three epochs, so those must not be spent learning the target
    mean or recovering dead units. The first layer has small random weights and active units,
    later hidden layers start near the identity, and output weights alternate in sign.
    """
    rng = np.random.default_rng(config.seed)
    state = np.zeros((3, config.n_parameters))
    first_layer, *middle_layers, output_layer = layer_views(state[0], config.sizes)
    first_layer.weight[:] = rng.normal(
        0, 0.1 / math.sqrt(config.sizes[0]), first_layer.weight.shape
    )
    first_layer.bias[:] = 0.1
    for layer in middle_layers:
        layer.weight[:] = np.eye(config.hidden_dim) + rng.normal(
            0, 0.01, layer.weight.shape
        )
    output_layer.weight[:] = np.resize([1, -1], config.hidden_dim) * math.sqrt(
        2 / config.hidden_dim
    )
    output_layer.bias[:] = mean_target
    return state


@dataclass(frozen=True)
class _TrainingProgress:
    """Checkpoint state needed to resume a run. ``settings`` and the ``fitted`` statistics identify the run."""

    settings: str
    fitted: tuple[float, ...]
    state: np.ndarray
    history: tuple[EpochLoss, ...] = ()

    @classmethod
    def start(cls, data: TrainingData, config: TrainingConfig) -> _TrainingProgress:
        # Only the stopping criteria may change between attempts.
        settings = json.dumps(
            {
                **asdict(config),
                "epochs": None,
                "patience": None,
                "n_train": data.n_train,
            }
        )
        scaler = data.prepared.scaler
        fitted = (
            *scaler.mean,
            *scaler.scale,
            data.mean_target,
            *(data.prepared.clip or (-math.inf, math.inf)),
        )
        return cls(settings, fitted, initial_state(config, data.mean_target))

    def restored_from(self, folder: OutputFolder) -> _TrainingProgress:
        if folder.latest() is None:
            return self
        saved = folder.read("progress").first()
        tolerance = _SAME_DATA_TOLERANCE
        if saved.settings != self.settings or not np.allclose(
            saved.fitted, self.fitted, tolerance, tolerance
        ):
            raise ValueError(
                f"{folder.folder} holds a run with other settings or data: {saved.settings}"
            )
        state = np.frombuffer(saved.state).reshape(self.state.shape)
        return replace(
            self,
            state=state,
            history=tuple(EpochLoss(*entry) for entry in saved.history),
        )

    def save(self, folder: OutputFolder) -> None:
        row = {**vars(self), "state": self.state.tobytes()}
        folder.publish({"progress": build_arrow_table([row], _PROGRESS_SCHEMA)})
        folder.drop_own_superseded(keep=1)

    def model(
        self, prepared: PreparedDataset, config: TrainingConfig, encoder_version: int
    ) -> DeliveryModel:
        return DeliveryModel(
            config.run_name,
            layer_views(self.state[0], config.sizes),
            prepared.scaler.mean,
            prepared.scaler.scale,
            prepared.clip,
            train_losses=[entry.train_loss for entry in self.history],
            val_losses=[entry.val_loss for entry in self.history],
            feature_cols=prepared.feature_cols,
            recipe=prepared.recipe,
            encoder_version=encoder_version,
        )


def _get_parameter_indices(
    config: TrainingConfig, packed: TrainingConfig
) -> np.ndarray:
    """Return the indices of a run's parameters within the network that uses all ``packed`` features."""
    first_layer, *other_layers = layer_views(
        np.arange(packed.n_parameters), packed.sizes
    )
    weight_indices = first_layer.weight[
        :, [packed.feature_cols.index(name) for name in config.feature_cols]
    ]
    return np.concatenate(
        [weight_indices, first_layer.bias, *chain(*other_layers)], axis=None
    )


def _run_shared_pass(
    data: TrainingData,
    configs: Sequence[TrainingConfig],
    states: Mapping[int, np.ndarray],
    epoch_config: EpochConfig | None,
) -> dict[int, EpochResult]:
    """Run one pass over the data for all ``states``, which are keyed by their run's index in ``configs``."""
    packed = replace(configs[0], feature_cols=data.prepared.feature_cols)
    indices = {run: _get_parameter_indices(configs[run], packed) for run in states}
    networks = np.zeros((len(states), 3, packed.n_parameters))
    # Features that a run excludes have zero weights. An infinite second moment stops Adam from updating them.
    networks[:, 2] = math.inf
    for network, (run, state) in zip(networks, states.items()):
        network[:, indices[run]] = state
    results = zip(
        states, *sweep(data.shards, data.n_shards, packed.sizes, networks, epoch_config)
    )
    return {
        run: EpochResult(val_loss, train_loss, state[:, indices[run]])
        for run, val_loss, train_loss, state in results
    }


def _run_epochs(
    data: TrainingData,
    configs: Sequence[TrainingConfig],
    runs: Mapping[int, _TrainingProgress],
    last_epoch: int,
) -> Iterator[dict[int, _TrainingProgress]]:
    """Yield the progress after each remaining epoch, up to ``last_epoch``. Runs that overfit stop early.

    All ``runs`` must be at the same epoch. An epoch's validation loss is computed by the job that
    trains the next epoch, which halves the number of passes over the data.
    """
    config, history = configs[0], runs[0].history
    epochs = range(len(history) + 1, last_epoch + 1)
    attempt = history[-1].attempt + 1 if history else 1

    def run_epoch(
        latest: Mapping[int, _TrainingProgress | EpochResult],
        active_runs: Iterable[int],
        epoch: int,
    ) -> dict[int, EpochResult]:
        epoch_config = EpochConfig(
            epoch, config.batch_size, config.learning_rate, config.dropout, config.seed
        )
        states = {run: latest[run].state for run in active_runs}
        return _run_shared_pass(
            data, configs, states, epoch_config if epoch in epochs else None
        )

    next_results = None
    for epoch in epochs:
        runs = {
            run: progress
            for run, progress in runs.items()
            if not is_overfitting(progress.history, config.patience)
        }
        if not runs:
            return
        results = next_results or run_epoch(runs, runs, epoch)
        next_results = run_epoch(results, runs, epoch + 1)
        for run, progress in runs.items():
            losses = EpochLoss(
                epoch, attempt, results[run].train_loss, next_results[run].val_loss
            )
            log.info("%s: %s", configs[run].run_name, losses)
            runs[run] = replace(
                progress, state=results[run].state, history=(*progress.history, losses)
            )
        yield runs


def train(
    data: TrainingData,
    store: ModelStore,
    config: TrainingConfig = FOUR_LAYERS,
    resume: bool = False,
    stop_after: int | None = None,
) -> tuple[EpochLoss, ...]:
    """Train a model, save it to ``store`` under the run name and return its per-epoch losses.

    The model is saved whenever validation loss improves and a checkpoint after every epoch, in that
    order, so the best model so far stays loadable after any interruption. ``resume`` continues from the
    checkpoint with exactly the same result as an uninterrupted run. ``stop_after`` pauses at that epoch.
    """
    return _train_runs(data, store, [data.prepared], [config], resume, stop_after)[0]


def train_variants(
    data: TrainingData,
    store: ModelStore,
    variants: Mapping[str, PreparedDataset],
    config: TrainingConfig = FOUR_LAYERS,
) -> dict[str, tuple[EpochLoss, ...]]:
    """Train each named variant of the packed data as in :func:`train`, sharing one pass per epoch.

    Each run uses only its variant's features and stops early based on its own losses.
    """
    configs = [
        replace(config, run_name=name, feature_cols=variant.feature_cols)
        for name, variant in variants.items()
    ]
    return dict(
        zip(variants, _train_runs(data, store, list(variants.values()), configs))
    )


def _train_runs(
    data: TrainingData,
    store: ModelStore,
    variants: Sequence[PreparedDataset],
    configs: Sequence[TrainingConfig],
    resume: bool = False,
    stop_after: int | None = None,
) -> list[tuple[EpochLoss, ...]]:
    runs, folders, encoder_versions = {}, [], []
    for run, (prepared, config) in enumerate(zip(variants, configs)):
        expected = (
            config.recipe,
            tuple(config.feature_cols),
            config.shard_count(data.n_train),
        )
        if expected != (
            prepared.recipe,
            prepared.feature_cols,
            data.n_shards,
        ) or not data.prepared.includes(prepared):
            raise ValueError(
                f"The data were not prepared and packed by the settings of run {config.run_name!r}"
            )
        folders.append(store.folder(config.run_name, "progress"))
        initial_progress = _TrainingProgress.start(
            replace(data, prepared=prepared), config
        )
        runs[run] = (
            initial_progress.restored_from(folders[run]) if resume else initial_progress
        )
        encoder_versions.append(store.save_encoder(config.run_name, prepared.encoder))

    def save_checkpoints(
        updated_runs: Mapping[int, _TrainingProgress], with_models: bool = True
    ) -> None:
        for run, progress in updated_runs.items():
            if with_models and best_epoch(progress.history) == len(progress.history):
                store.save(
                    progress.model(
                        variants[run], configs[run], encoder_versions[run]
                    ).to_row()
                )
            progress.save(folders[run])

    last_epoch = (
        configs[0].epochs if stop_after is None else min(stop_after, configs[0].epochs)
    )
    # Save each epoch in the background while the next one trains, so the cluster does not block on storage I/O.
    with ThreadPoolExecutor(max_workers=1) as writer:
        # Checkpoint the initial state so a later resume cannot pick up an older run with the same name.
        save_future = writer.submit(save_checkpoints, runs, with_models=False)
        for updated_runs in _run_epochs(data, configs, runs, last_epoch):
            save_future.result()
            save_future, runs = (
                writer.submit(save_checkpoints, updated_runs),
                runs | updated_runs,
            )
        save_future.result()
    for run, progress in runs.items():
        if progress.history and best_epoch(progress.history) is None:
            raise ArithmeticError(
                f"Run {configs[run].run_name!r} never reached a finite validation loss"
            )
    return [progress.history for progress in runs.values()]
