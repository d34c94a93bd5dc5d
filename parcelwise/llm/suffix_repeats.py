"""Find repeated substrings within a shard using a sparse suffix array.

Finding long repeats does not require sorting every suffix. Positions are sampled based on the bytes that
follow them (closed syncmers), so equal substrings have equal samples, at most a fixed gap apart. Each sample
is replaced by the rank of a prefix that extends past the next sample, and induced sorting of those ranks
gives the samples' exact lexicographic order and longest common prefixes (LCPs). Matches are then extended
backward from each sample to the previous one to check every start position in between.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from parcelwise.llm.arrays import mix64, sliding_minimum
from parcelwise.llm.external import ExternalPriorityQueue, Workspace
from parcelwise.llm.induced_sort import Suffixes, expand_reduced_suffixes, sort_suffixes
from parcelwise.llm.texts import rolling_hashes

_MAX_GAP = 30
_NGRAM_BYTES = 4
# Number of padding bytes required after the last segment.
PADDING_BYTES = 2 * _MAX_GAP + _NGRAM_BYTES


def find_repeat_starts(
    text: np.ndarray, ends: np.ndarray, width: int, workspace: Workspace
) -> Iterator[np.ndarray]:
    """Yield batches of start positions of the ``width``-byte windows that occur more than once.

    ``text`` holds segments ending at ``ends``, followed by ``PADDING_BYTES`` bytes of padding. Windows never
    cross a segment boundary.
    """
    ngram_bytes = min(_NGRAM_BYTES, max(width // 2, 1))
    gap = min(_MAX_GAP, max((width - ngram_bytes + 1) // 2, 1))
    samples, ranks = _sample_and_rank(text, int(ends[-1]), ngram_bytes, gap, workspace)
    suffix_array = sort_suffixes(ranks, width, workspace)
    for offset, (positions, lcps) in _rebatch_by_lcp_group(
        expand_reduced_suffixes(text, samples, suffix_array, width, workspace),
        width - gap + 1,
    ):
        sample_indices = suffix_array["position"][offset : offset + len(positions)]
        min_starts = np.where(sample_indices > 0, samples[sample_indices - 1] + 1, 0)
        repeat_starts = _extend_matches_backward(
            text, ends, width, positions, lcps, positions - min_starts
        )
        yield np.sort(np.concatenate([positions[:0], *repeat_starts]))


def _sample_and_rank(
    text: np.ndarray, size: int, ngram_bytes: int, gap: int, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sampled positions and their ranks, followed by an end-of-text sentinel with rank zero."""
    key_bytes = 2 * gap + ngram_bytes
    record_dtype = np.dtype([("key", f"S{key_bytes}"), ("number", np.int32)])
    samples = workspace.array(size + 1, np.int64)
    count = 0
    queue = ExternalPriorityQueue(workspace)
    for start, end in workspace.batches(size, scale=8):
        ngram_hashes = mix64(
            rolling_hashes(
                text[start : end + gap + ngram_bytes - 1].astype(np.uint64), ngram_bytes
            )
        ).astype(np.uint32)
        min_hashes = sliding_minimum(ngram_hashes, gap + 1)
        positions = start + np.flatnonzero(
            (ngram_hashes[:-gap] == min_hashes) | (ngram_hashes[gap:] == min_hashes)
        )
        records = np.empty(len(positions), record_dtype)
        records["key"] = (
            sliding_window_view(text, key_bytes)[positions]
            .view(record_dtype["key"])
            .ravel()
        )
        records["number"] = np.arange(count, count + len(positions))
        queue.push(records)
        samples[count : count + len(positions)] = positions
        count += len(positions)
    samples[count] = size

    ranks = workspace.array(count + 1, np.int32)
    last_rank = 0
    last_key = None
    for records in queue.drain():
        keys = records["key"]
        batch_ranks = last_rank + np.cumsum(
            np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        )
        ranks[records["number"]] = batch_ranks
        last_rank, last_key = batch_ranks[-1], keys[-1]
    return samples[: count + 1], ranks


def _rebatch_by_lcp_group(
    batches: Iterable[Suffixes], min_lcp: int
) -> Iterator[tuple[int, Suffixes]]:
    """Yield (offset, batch) pairs, keeping suffixes with an LCP of at least ``min_lcp`` in the same batch."""
    offset = 0
    positions = np.empty(0, np.int64)
    lcps = np.empty(0, np.int64)
    for batch_positions, batch_lcps in batches:
        positions = np.append(positions, batch_positions)
        lcps = np.append(lcps, batch_lcps)
        if split_index := np.flatnonzero(lcps < min_lcp).max(initial=0):
            yield offset, (positions[:split_index], lcps[:split_index])
            offset = offset + split_index
            positions = positions[split_index:]
            lcps = lcps[split_index:]
    yield offset, (positions, lcps)


def _extend_matches_backward(
    text: np.ndarray,
    ends: np.ndarray,
    width: int,
    positions: np.ndarray,
    lcps: np.ndarray,
    lookback: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield the starts of repeated windows among the sorted samples and the ``lookback`` positions before each.

    Windows that start ``shift`` bytes before two samples are equal if those bytes match and the samples
    lie in the same suffix array interval with an LCP of at least ``width - shift``.
    """
    max_lcps = np.maximum(lcps, np.append(lcps[1:], 0))
    candidates = np.flatnonzero(max_lcps + lookback >= width)
    # A window that fits in its segment contains its sample, so the sample position identifies the segment.
    segment_ids = np.minimum(
        np.searchsorted(ends, positions[candidates], "right"), len(ends) - 1
    )
    min_shifts = positions[candidates] + width - ends[segment_ids]
    max_shifts = np.minimum(
        lookback[candidates],
        positions[candidates] - np.where(segment_ids > 0, ends[segment_ids - 1], 0),
    )
    context_ids = np.zeros(len(candidates), np.int64)
    shift = 0
    while (is_active := max_shifts >= np.maximum(min_shifts, shift)).any():
        candidates = candidates[is_active]
        min_shifts = min_shifts[is_active]
        max_shifts = max_shifts[is_active]
        context_ids = context_ids[is_active]
        if shift:
            context_ids = _dictionary_encode(
                context_ids << 8 | text[positions[candidates] - shift]
            )
        in_bounds = min_shifts <= shift
        window_ids = _dictionary_encode(
            np.cumsum(lcps < width - shift)[candidates[in_bounds]] << 32
            | context_ids[in_bounds]
        )
        yield positions[candidates[in_bounds]][
            np.bincount(window_ids)[window_ids] > 1
        ] - shift
        shift += 1


def _dictionary_encode(keys: np.ndarray) -> np.ndarray:
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
