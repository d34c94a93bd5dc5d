"""Early stopping and best-epoch selection."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

DEFAULT_PATIENCE = 3
EPOCH_FIELDS = "epoch int, attempt int, train_loss double, val_loss double"


class EpochLoss(NamedTuple):
    """Losses for a completed epoch. ``attempt`` starts at 1 and increments each time the run restarts."""

    epoch: int
    attempt: int
    train_loss: float
    val_loss: float


def is_overfitting(history: Sequence[EpochLoss], patience: int | None) -> bool:
    """Return whether validation loss exceeded training loss in each of the last ``patience`` epochs."""
    if patience is None or len(history) < patience:
        return False
    return all(entry.val_loss > entry.train_loss for entry in history[-patience:])


def best_epoch(history: Sequence[EpochLoss]) -> int | None:
    """Return the earliest epoch with the lowest validation loss, or None if no loss is finite."""
    finite_entries = [entry for entry in history if entry.val_loss < math.inf]
    return (
        min(finite_entries, key=lambda entry: entry.val_loss).epoch
        if finite_entries
        else None
    )
