"""Seeded train/validation/test split with exact sizes and no global sort.

Rows are ordered by a hash of their key, so split assignment does not depend on row order or
partitioning. Instead of ranking every row, the two split boundaries are found from row counts
per hash prefix. Each row is then assigned by comparing its hash with those two constants.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.feature_spec import DEFAULT_SEED
from parcelwise.functions.sql import aliased_columns
from parcelwise.sources.scratch import materialize

SPLITS = ("train", "val", "test")
IS_TRAIN = "split = 'train'"
IS_VAL = "split = 'val'"
IS_TEST = "split = 'test'"

# Each scan extends the prefix by this many hex digits, which narrows the search 4096-fold.
DIGITS_PER_SCAN = 3

SizesListener = Callable[[Mapping[str, int]], None]


class _SplitBoundary(NamedTuple):
    """A split boundary at zero-based offset ``skip`` within the sorted keys that start with ``prefix``."""

    prefix: str
    skip: int

    def narrowed(self, counts: Sequence[tuple[str, int]]) -> _SplitBoundary:
        offset = self.skip
        for prefix, n_rows in counts:
            if not prefix.startswith(self.prefix):
                continue
            if offset < n_rows:
                if offset and prefix == self.prefix:
                    raise ValueError("Rows to be split must have distinct keys")
                return _SplitBoundary(prefix, offset)
            offset -= n_rows
        return self


def _prefix_counts(
    keyed_df: DataFrame, within: Sequence[str], depth: int
) -> list[tuple[str, int]]:
    """Return sorted row counts per extended prefix for keys whose first ``depth`` digits are in ``within``."""
    return sorted(
        keyed_df.filter(F.expr(f"left(shuffle_key, {depth})").isin(*within))
        .groupBy(
            *aliased_columns(prefix=f"left(shuffle_key, {depth + DIGITS_PER_SCAN})")
        )
        .count()
        .collect()
    )


def materialize_for_split(
    rows: DataFrame, key: str = "order_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Materialize ``rows`` with a ``shuffle_key`` so :func:`split_materialized` can split any subset."""
    shuffle_key = aliased_columns(
        shuffle_key=f"concat(md5(concat('{seed:d}:', {key})), {key})"
    )
    return materialize(rows.select("*", *shuffle_key), "split")


def _check_percentages(train_pct: int, val_pct: int) -> None:
    if min(train_pct, val_pct) < 0 or train_pct + val_pct >= 100:
        raise ValueError(
            "Split percentages must not be negative and must leave room for a test set"
        )


def assign_split(
    rows: DataFrame,
    key: str = "order_id",
    seed: int = DEFAULT_SEED,
    train_pct: int = 60,
    val_pct: int = 20,
    among: str = "true",
    on_sizes: SizesListener | None = None,
) -> DataFrame:
    """Materialize ``rows`` and add a ``split`` column. Train and validation sizes are rounded down.

    ``key`` must be unique and non-null. Only rows matching the SQL predicate ``among`` are assigned; the
    rest get a null split. The result reads the materialized table, so it is cheap to rescan when fitting
    preprocessing statistics. The ``on_sizes`` callback receives the row count of each split.
    """
    _check_percentages(train_pct, val_pct)
    return split_materialized(
        materialize_for_split(rows, key, seed), train_pct, val_pct, among, on_sizes
    )


def split_materialized(
    keyed_df: DataFrame,
    train_pct: int = 60,
    val_pct: int = 20,
    among: str = "true",
    on_sizes: SizesListener | None = None,
) -> DataFrame:
    """Split the output of :func:`materialize_for_split` like :func:`assign_split`, without rematerializing it."""
    _check_percentages(train_pct, val_pct)
    eligible_df = keyed_df.filter(among)
    counts_by_prefix = dict(
        _prefix_counts(eligible_df.fillna("", "shuffle_key"), [""], depth=0)
    )
    # Rows with a null key are not ranked. They do not affect the boundaries and go to the test set.
    n_null_keys = counts_by_prefix.pop("", 0)
    counts = list(counts_by_prefix.items())
    n_rows = sum(n for _, n in counts)
    n_train = n_rows * train_pct // 100
    n_val = n_rows * val_pct // 100
    boundaries = [
        _SplitBoundary("", rank).narrowed(counts) for rank in (n_train, n_train + n_val)
    ]
    depth = DIGITS_PER_SCAN
    while unresolved_prefixes := [
        boundary.prefix for boundary in boundaries if boundary.skip
    ]:
        counts = _prefix_counts(eligible_df, unresolved_prefixes, depth)
        boundaries = [
            boundary.narrowed(counts) if boundary.skip else boundary
            for boundary in boundaries
        ]
        depth += DIGITS_PER_SCAN

    key_col = F.col("shuffle_key")
    train, val, test = SPLITS
    if on_sizes:
        on_sizes(
            {train: n_train, val: n_val, test: n_rows - n_train - n_val + n_null_keys}
        )
    split = (
        F.when(key_col < boundaries[0].prefix, train)
        .when(key_col < boundaries[1].prefix, val)
        .otherwise(test)
    )
    return keyed_df.withColumn("split", F.when(F.expr(among), split)).drop(
        "shuffle_key"
    )
