"""Disk-backed arrays and priority queues for tasks whose data does not fit in memory."""

from __future__ import annotations

import io
import mmap
from collections.abc import Iterator
from dataclasses import dataclass
from tempfile import TemporaryFile

import numpy as np

_MAX_RUNS = 64


@dataclass(frozen=True)
class Workspace:
    """A task's spill directory and in-memory batch size.

    Files in ``folder`` are anonymous and are deleted with their array, even if the task is killed.
    If ``folder`` is None, arrays stay in memory.
    """

    folder: str | None
    batch: int = 1 << 15

    def array(self, size: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if it exceeds one batch and ``folder`` is set."""
        if self.folder is None or size <= self.batch:
            return np.zeros(size, dtype)
        with TemporaryFile(dir=self.folder) as file:
            file.truncate(size * np.dtype(dtype).itemsize)
            return np.frombuffer(mmap.mmap(file.fileno(), 0), dtype)

    def batches(self, size: int, scale: int = 1) -> Iterator[tuple[int, int]]:
        """Yield (start, end) batch bounds over ``size`` items. ``scale`` enlarges batches for small items."""
        step = self.batch * scale
        return ((start, min(start + step, size)) for start in range(0, size, step))


class AppendOnlyArray:
    """An array of unknown length that is written sequentially and then read."""

    def __init__(self, workspace: Workspace, dtype: type):
        self._file = (
            TemporaryFile(dir=workspace.folder) if workspace.folder else io.BytesIO()
        )
        self._dtype = np.dtype(dtype)

    def __len__(self) -> int:
        return self._file.tell() // self._dtype.itemsize

    def append(self, values: np.ndarray) -> None:
        self._file.write(values.astype(self._dtype, copy=False).tobytes())

    def finish(self) -> np.ndarray:
        with self._file as file:
            if isinstance(file, io.BytesIO):
                return np.frombuffer(file.getvalue(), self._dtype)
            file.flush()
            return np.frombuffer(
                mmap.mmap(file.fileno(), 0) if len(self) else b"", self._dtype
            )


class ExternalPriorityQueue:
    """A priority queue of records ordered by their ``key`` field, with batched push and pop.

    Records are stored as sorted runs. Short runs are buffered in memory until their total size exceeds
    a batch, then merged and spilled to disk. Spilled runs are compacted when there are too many.
    Runs are only read from the front.
    """

    def __init__(self, workspace: Workspace, runs: list[np.ndarray] | None = None):
        self._workspace = workspace
        self._stored, self._fresh = runs or [], []

    def __bool__(self) -> bool:
        return bool(self._stored or self._fresh)

    def push(self, records: np.ndarray) -> None:
        if len(records):
            self._fresh.append(_sort_by_key(records))
        if sum(map(len, self._fresh)) > self._workspace.batch:
            self._stored.append(self._merged(self._fresh))
            self._fresh = []
        if len(self._stored) > _MAX_RUNS:
            self._stored.sort(key=len)
            self._stored[: _MAX_RUNS // 2] = [
                self._merged(self._stored[: _MAX_RUNS // 2])
            ]

    def pop(self) -> np.ndarray:
        """Remove roughly one batch of the smallest records and return them in key order."""
        runs = self._stored + self._fresh
        n_stored = len(self._stored)
        counts = self._leading_counts(runs)
        remaining = [run[count:] for run, count in zip(runs, counts)]
        self._stored, self._fresh = list(filter(len, remaining[:n_stored])), list(
            filter(len, remaining[n_stored:])
        )
        return _sort_by_key(
            np.concatenate([run[:count] for run, count in zip(runs, counts)])
        )

    def drain(self) -> Iterator[np.ndarray]:
        while self:
            yield self.pop()

    def _leading_counts(self, runs: list[np.ndarray]) -> list[int]:
        """Count the records to pop from each run, using a cutoff key estimated from a strided sample."""
        stride = max(self._workspace.batch // (4 * len(runs)), 1)
        n_samples = self._workspace.batch // stride
        leading_keys = [run["key"][: n_samples * stride] for run in runs]
        samples = np.concatenate([keys[stride - 1 :: stride] for keys in leading_keys])
        if len(samples) < n_samples:
            return [len(run) for run in runs]
        cutoff = np.partition(samples, n_samples - 1)[n_samples - 1]
        counts = []
        for keys in leading_keys:
            offset = stride * np.searchsorted(keys[stride - 1 :: stride], cutoff)
            counts.append(
                offset
                + np.searchsorted(keys[offset : offset + 4 * stride], cutoff, "right")
            )
        return counts

    def _merged(self, runs: list[np.ndarray]) -> np.ndarray:
        merged = self._workspace.array(sum(map(len, runs)), runs[0].dtype)
        offset = 0
        for records in ExternalPriorityQueue(self._workspace, runs).drain():
            merged[offset : offset + len(records)] = records
            offset += len(records)
        return merged


def _sort_by_key(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(records["key"], kind="stable"))
