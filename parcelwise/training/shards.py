"""Data-parallel training: each shard trains on its own rows, and the results are averaged every epoch.

This is iterative parameter mixing (McDonald, Hall and Mann, 2010) with Adam inside each shard. An
epoch is one Spark job without a shuffle of training rows. Shard assignment and row order depend
only on the order id and the seed. Results are therefore deterministic across task retries and
cluster sizes.

A task trains several shards in lockstep, which is many times cheaper than training them sequentially.
The grouping of shards into tasks depends on cluster size and does not affect any shard's result.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from parcelwise.functions.sql import array_of
from parcelwise.models.network import Layer, layer_views, outputs, to_matrix
from parcelwise.training.lockstep import run_adam_passes

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of shard results summed at one node of the tree aggregation.
MERGE_FAN_IN = 128
# Maximum number of results collected to the driver per epoch. Above this, they are pre-aggregated on the executors.
MAX_COLLECTED = 4
# Maximum number of shards a task holds and trains at a time. More would not fit in the CPU cache.
MAX_STACKED_SHARDS = 24

_ROWS_PER_BLOCK = 2_000
# Single precision halves the data read per epoch. Validation rows keep double precision, so that
# the saved model reproduces their loss.
_DTYPE_BY_IS_TRAIN = {True: np.float32, False: np.float64}
_SUMS_SCHEMA = StructType().add("shard", "integer").add("sums", "binary")


class EpochConfig(NamedTuple):
    """Hyperparameters shared by all shards for one epoch. Epochs are numbered from 1."""

    epoch: int
    batch_size: int
    learning_rate: float
    dropout: float
    seed: int


class EpochResult(NamedTuple):
    """Result of one pass: the ``val_loss`` of the input state, and the updated ``state`` after training.

    If the pass covers several networks, each field has one entry per network.
    """

    val_loss: float | list[float]
    train_loss: float | list[float]
    state: np.ndarray


def pack_shards(
    examples_df: DataFrame, feature_cols: Sequence[str], n_shards: int
) -> DataFrame:
    """Pack training and validation rows into dense blocks, with one partition per shard.

    Order ids are unique and hashed, so shards are evenly sized regardless of skew in the raw tables.
    """
    return (
        examples_df.filter("split IN ('train', 'val')")
        .selectExpr(
            f"int(pmod(xxhash64(order_id), {n_shards})) AS shard",
            "order_id",
            "split = 'train' AS is_train",
            f"{array_of([*feature_cols, 'double(target)'])} AS example",
        )
        .repartitionById(n_shards, "shard")
        .mapInArrow(_pack_partition, "shard int, is_train boolean, block binary")
    )


def _pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    table = pa.Table.from_batches(input_batches).sort_by("order_id")
    examples = to_matrix(table["example"].combine_chunks(), len(table["example"][0]))
    shard = table["shard"][:1].combine_chunks()
    for is_train, dtype in _DTYPE_BY_IS_TRAIN.items():
        split_examples = examples[table["is_train"].to_numpy() == is_train].astype(
            dtype
        )
        for start in range(0, len(split_examples), _ROWS_PER_BLOCK):
            block = split_examples[start : start + _ROWS_PER_BLOCK].tobytes()
            yield pa.record_batch(
                {"shard": shard, "is_train": [is_train], "block": [block]}
            )


def coalesce_shards(shards_df: DataFrame, n_shards: int, n_cores: int) -> DataFrame:
    """Coalesce whole shards into the fewest full task waves that ``MAX_STACKED_SHARDS`` allows."""
    return shards_df.coalesce(
        n_cores * math.ceil(n_shards / (n_cores * MAX_STACKED_SHARDS))
    )


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        for shard, is_train, block in zip(
            batch["shard"].to_pylist(), batch["is_train"].to_pylist(), batch["block"]
        ):
            yield shard, is_train, np.frombuffer(
                block.as_buffer(), _DTYPE_BY_IS_TRAIN[is_train]
            ).reshape(-1, width)


def _unpack_shards(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Yield each shard's id, training rows and validation blocks. The blocks stay separate to fit in the CPU cache."""
    for shard, blocks in groupby(_iter_blocks(batches, width), itemgetter(0)):
        train_blocks = [np.empty((0, width), _DTYPE_BY_IS_TRAIN[True])]
        val_blocks = []
        for _, is_train, block in blocks:
            (train_blocks if is_train else val_blocks).append(block)
        yield shard, np.concatenate(train_blocks), val_blocks


def all_finite(shards_df: DataFrame) -> bool:
    """Return whether every packed value is finite."""
    return (
        shards_df.mapInArrow(_check_partition_finite, "finite boolean")
        .selectExpr("every(finite)")
        .first()[0]
    )


def _check_partition_finite(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    finite_flags = [
        np.isfinite(block).all() for _, _, block in _iter_blocks(batches, width=1)
    ]
    yield pa.record_batch({"finite": [all(finite_flags)]})


def sweep(
    shards_df: DataFrame,
    n_shards: int,
    sizes: Sequence[int],
    state: np.ndarray,
    lesson: EpochConfig | None,
) -> EpochResult:
    """Compute the validation loss of ``state`` and, if ``lesson`` is set, train the next epoch in the same job.

    ``state`` may stack several networks on a leading axis. Rows are read and permuted once for all of them.
    """
    sums_df = shards_df.mapInArrow(
        partial(_train_partition, sizes, state, lesson), _SUMS_SCHEMA
    )
    while n_shards > min(MAX_COLLECTED, MERGE_FAN_IN):
        grouped = sums_df.selectExpr(
            "*", f"int(shard DIV {MERGE_FAN_IN}) AS parent"
        ).groupBy("parent")
        sums_df = grouped.applyInArrow(_merge_partial_sums, _SUMS_SCHEMA)
        n_shards = math.ceil(n_shards / MERGE_FAN_IN)
    totals = _add_in_order(sums_df.collect()).reshape(*state.shape[:-2], -1)
    n_val, val_error, n_train, train_error = totals[..., :4].T
    return EpochResult(
        val_loss=(val_error / np.maximum(n_val, 1)).tolist(),
        train_loss=(train_error / n_train).tolist(),
        state=totals[..., 4:].reshape(state.shape) / n_train[..., None, None],
    )


def _train_partition(
    sizes: Sequence[int],
    state: np.ndarray,
    lesson: EpochConfig | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shards = _unpack_shards(batches, width=sizes[0] + 1)
    networks = state.reshape(-1, *state.shape[-2:])
    while sums := _train_shard_stack(
        sizes,
        networks,
        lesson,
        islice(shards, max(MAX_STACKED_SHARDS // len(networks), 1)),
    ):
        yield from sums


def _sum_squared_errors(
    parameters: np.ndarray, sizes: Sequence[int], blocks: Iterable[np.ndarray]
) -> float:
    layers = [
        Layer(np.asfortranarray(weight), bias)
        for weight, bias in layer_views(parameters, sizes)
    ]
    errors = (outputs(layers, block[:, :-1]) - block[:, -1] for block in blocks)
    return sum(error @ error for error in errors)


def _train_shard_stack(
    sizes: Sequence[int],
    networks: np.ndarray,
    lesson: EpochConfig | None,
    shards: Iterable[tuple[int, np.ndarray, list[np.ndarray]]],
) -> list[pa.RecordBatch]:
    shard_stats, train_matrices, rngs = [], [], []
    for shard, train_rows, val_blocks in shards:
        val_errors = [
            _sum_squared_errors(state[0], sizes, val_blocks) for state in networks
        ]
        shard_stats.append(
            (shard, sum(map(len, val_blocks)), val_errors, len(train_rows))
        )
        if lesson:
            rngs.append(np.random.default_rng([lesson.seed, lesson.epoch, shard]))
            train_matrices.append(
                train_rows.take(rngs[-1].permutation(len(train_rows)), axis=0)
            )
    states = [networks] * len(shard_stats)
    train_errors = np.zeros(len(shard_stats))
    if train_matrices:
        states, train_errors = run_adam_passes(
            networks,
            sizes,
            train_matrices,
            lesson.batch_size,
            passes_done=lesson.epoch - 1,
            learning_rate=lesson.learning_rate,
            dropout=lesson.dropout,
            randoms=rngs,
        )
    rows = []
    for (shard, n_val, val_error, n_train), trained_state, train_error in zip(
        shard_stats, states, train_errors
    ):
        metrics = np.broadcast_arrays(n_val, val_error, n_train, train_error)
        weighted_state = (
            trained_state * n_train if n_train else np.zeros_like(trained_state)
        )
        rows.append(
            _build_sums_row(
                shard,
                np.column_stack([*metrics, weighted_state.reshape(len(networks), -1)]),
            )
        )
    return rows


def _merge_partial_sums(children: pa.Table) -> pa.Table:
    totals = _add_in_order(
        zip(children["shard"].to_pylist(), children["sums"].to_pylist())
    )
    return pa.Table.from_batches(
        [_build_sums_row(children["parent"][0].as_py(), totals)]
    )


def _add_in_order(results: Iterable[tuple[int, bytes]]) -> np.ndarray:
    """Sum results in shard order rather than arrival order, because floating-point addition is order-dependent."""
    return sum(np.frombuffer(sums) for _, sums in sorted(results))


def _build_sums_row(shard: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"shard": pa.array([shard], pa.int32()), "sums": [sums.tobytes()]}
    )
