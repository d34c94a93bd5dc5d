"""Weighted MinHash signatures using DartMinHash (Christiani, 2020).

Each element seeds a Poisson process that generates points ("darts") in the (weight, rank) quadrant.
A dart hits a weighted set if its weight is below the set's weight for that element. Each dart is
assigned to one signature coordinate, and the signature stores the minimum-rank hit per coordinate.
The probability that two sets agree in a coordinate is exactly their weighted Jaccard similarity,
and a signature of k coordinates costs about ``elements + k log k`` hashes, not ``elements * k``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from parcelwise.llm.arrays import (
    bounded_slices,
    derive_hashes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from parcelwise.llm.texts import Strings, WordSpans, rolling_hashes

_BATCH_DARTS = 1 << 17
# Inverse-CDF lookup from a uniform 16-bit value to a Poisson(1) variate.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
_DART_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """Sets of distinct 64-bit elements with positive weights, stored as flat arrays with offsets."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: Strings, width: int) -> WeightedSets:
        """Build each text's set of ``width``-word shingles, sorted by hash and weighted by frequency.

        A text with fewer than ``width`` words, including an empty one, produces a single shingle.
        """
        words = WordSpans.of(texts)
        padded_lengths = np.maximum(words.counts, width)
        starts = lengths_to_offsets(padded_lengths)[:-1]
        counts = padded_lengths - width + 1
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        shingles = rolling_hashes(padded, width)[concat_ranges(starts, counts)]
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        run_starts = np.flatnonzero(run_start_mask(shingles, parent_indices(counts)))
        return cls(
            shingles[run_starts],
            np.diff(run_starts, append=len(shingles)),
            np.searchsorted(run_starts, offsets),
        )

    @property
    def totals(self) -> np.ndarray:
        """Total weight of each set."""
        sizes = np.diff(self.offsets)
        return np.bincount(parent_indices(sizes), self.weights, len(sizes))

    def jaccard(self, first: int, second: int) -> float:
        """Return the exact weighted Jaccard similarity of the sets at the two indices."""
        left, right = (
            slice(self.offsets[i], self.offsets[i + 1]) for i in (first, second)
        )
        _, left_idx, right_idx = np.intersect1d(
            self.elements[left], self.elements[right], True, True
        )
        intersection = np.minimum(
            self.weights[left][left_idx], self.weights[right][right_idx]
        ).sum()
        return intersection / (
            self.weights[left].sum() + self.weights[right].sum() - intersection
        )


def signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Return the minimum dart rank per set and coordinate. The rank identifies the dart; empty sets get inf."""
    totals, sizes = sets.totals, np.diff(sets.offsets)
    min_ranks = np.full((len(totals), n_hashes), np.inf)
    pending = np.flatnonzero(totals > 0)
    n_darts = n_hashes * (math.log(n_hashes) + 2)
    while len(pending):
        for batch_slice in bounded_slices(sizes[pending] + int(n_darts), _BATCH_DARTS):
            batch = pending[batch_slice]
            members = concat_ranges(sets.offsets[batch], sizes[batch])
            set_idx = np.repeat(batch, sizes[batch])
            hit_idx, ranks, bucket_bits = _generate_darts(
                sets.elements[members], sets.weights[members], n_darts / totals[set_idx]
            )
            np.minimum.at(
                min_ranks.ravel(),
                set_idx[hit_idx] * n_hashes + (bucket_bits * n_hashes >> 16),
                ranks,
            )
        pending = pending[np.isinf(min_ranks[pending]).any(axis=1)]
        n_darts = 2 * n_darts
    return min_ranks


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and 16 spare hash bits of each dart within the weight and rank limits.

    Region r covers the weights from 2^r - 1 to 2^(r+1) - 1 and is split along the rank axis into unit-area
    cells. Only cells that overlap the (weight, max rank) rectangle are hashed, however large the weight.
    """
    n_regions = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_idx = parent_indices(n_regions)
    region = concat_ranges(0, n_regions)
    region_width = np.ldexp(1.0, region)
    weight_limit = (weights[element_idx] + 1) / region_width - 1
    rank_limit = max_ranks[element_idx] * region_width

    n_cells = np.ceil(rank_limit).astype(np.int64)
    cell_region = parent_indices(n_cells)
    cell_idx = concat_ranges(0, n_cells)
    cell_hashes = derive_hashes(
        derive_hashes(elements[element_idx], region)[cell_region], cell_idx
    )
    n_darts = _DART_COUNT_LOOKUP[(cell_hashes >> 48).view(np.int64)]
    dart_cell = parent_indices(n_darts)
    dart_hashes = derive_hashes(cell_hashes[dart_cell], concat_ranges(1, n_darts)).view(
        np.int64
    )
    dart_region = cell_region[dart_cell]

    scaled_rank = cell_idx[dart_cell] + (dart_hashes & 0xFFFFFFFF) / (1 << 32)
    scaled_weight = (dart_hashes >> 32 & 0xFFFF) / (1 << 16)
    hits = np.flatnonzero(
        (scaled_rank < rank_limit[dart_region])
        & (scaled_weight < weight_limit[dart_region])
    )
    hit_region = dart_region[hits]
    return (
        element_idx[hit_region],
        scaled_rank[hits] / region_width[hit_region],
        dart_hashes[hits] >> 48 & 0xFFFF,
    )
