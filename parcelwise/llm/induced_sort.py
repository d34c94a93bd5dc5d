"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

This follows SA-IS (Nong, Zhang and Chan, 2009), with queues in place of buckets as in Bingmann,
Fischer and Osipov (2013). The leftmost S-type (LMS) suffixes, which start at local minima of the text,
are sorted by recursing on the ranks of the LMS substrings. One pass induces the order of the L-type
suffixes from the LMS suffixes, and a pass in the opposite direction induces the S-type suffixes.

Each pass uses a disk-backed priority queue. An entry holds a suffix's first symbol, the sequence number
at which its successor was dequeued, its position, and the successor's LCP with its own neighbour. Entries
are popped in batches. The text and all results are memory-mapped, so only a few batches are in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from parcelwise.llm.arrays import run_start_mask
from parcelwise.llm.external import ExternalPriorityQueue, Workspace

SUFFIX_DTYPE = np.dtype([("position", np.int32), ("lcp", np.int32)])
_QUEUE_ENTRY_DTYPE = np.dtype(
    [("key", np.int64), ("position", np.int32), ("lcp", np.int32)]
)
# Key layout: symbol (high 32 bits), a flag that sorts seeds after induced suffixes, then the sequence number.
_SEED_FLAG = 1 << 31
_MAX_SEQUENCE_NUMBER = _SEED_FLAG - 1

Suffixes = tuple[np.ndarray, np.ndarray]


def sort_suffixes(text: np.ndarray, max_lcp: int, workspace: Workspace) -> np.ndarray:
    """Return the sorted suffixes, each with its LCP with the previous one, capped at ``max_lcp``.

    ``text`` must contain fewer than 2^31 positive 32-bit symbols followed by a single zero sentinel.
    """
    if len(text) >= _MAX_SEQUENCE_NUMBER:
        raise ValueError(f"A text of {len(text)} symbols is too long")
    if len(text) == 1:
        return np.zeros(1, SUFFIX_DTYPE)
    lms_positions = _find_lms_positions(text, workspace)
    ranks, order = _rank_lms_substrings(text, lms_positions, workspace)
    if ranks[order["position"][-1]] < len(ranks) - 1:
        order = sort_suffixes(ranks, max_lcp, workspace)
    return _induce_suffixes(
        text,
        expand_reduced_suffixes(text, lms_positions, order, max_lcp, workspace),
        max_lcp,
        workspace,
    )


def expand_reduced_suffixes(
    text: np.ndarray,
    starts: np.ndarray,
    order: np.ndarray,
    max_lcp: int,
    workspace: Workspace,
) -> Iterator[Suffixes]:
    """Map sorted suffixes of the reduced string (one symbol per substring at ``starts``) back to ``text``."""
    for start, end in workspace.batches(len(order)):
        substring_idx = order["position"][start:end]
        reduced_lcps = order["lcp"][start:end]
        positions = starts[substring_idx]
        prev_positions = np.append(
            starts[order["position"][max(start - 1, 0)]], positions[:-1]
        )
        base_lcps = np.minimum(
            starts[substring_idx + reduced_lcps] - positions, max_lcp
        )
        lcps = base_lcps + common_prefix_lengths(
            text, positions + base_lcps, prev_positions + base_lcps, max_lcp - base_lcps
        )
        yield positions, np.where(positions == prev_positions, 0, lcps)


def common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray | int
) -> np.ndarray:
    """Return the LCP length for each pair of positions in ``text``, capped at ``limits``."""
    limits = np.minimum(limits, len(text) - np.maximum(left, right))
    lengths, step = np.zeros(len(left), np.int64), 1
    active = np.flatnonzero(limits > 0)
    while len(active):
        offsets = lengths[active, None] + np.arange(step)
        left_symbols, right_symbols = (
            text.take(starts[active, None] + offsets, mode="clip")
            for starts in (left, right)
        )
        mismatches = left_symbols != right_symbols
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), step)
        active, step = active[~has_mismatch & (lengths[active] < limits[active])], min(
            4 * step, 16
        )
    return np.minimum(lengths, limits)


def _find_lms_positions(text: np.ndarray, workspace: Workspace) -> np.ndarray:
    lms_positions = workspace.array(len(text) // 2 + 1, np.int32)
    count = 0
    run_starts = np.empty(0, np.int64)
    is_descent = np.empty(0, bool)
    for start, end in workspace.batches(len(text) - 1):
        diffs = np.diff(text[start : end + 1])
        change_idx = np.flatnonzero(diffs)
        run_starts = np.append(run_starts[-1:], change_idx + start + 1)
        is_descent = np.append(is_descent[-1:], diffs[change_idx] < 0)
        batch_lms = run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]
        lms_positions[count : count + len(batch_lms)] = batch_lms
        count += len(batch_lms)
    lms_positions[count] = len(text) - 1
    return lms_positions[: count + 1]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each LMS substring and the substring indices in rank order."""
    lms_id_by_position = workspace.array(len(text), np.int32)
    for start, end in workspace.batches(len(lms_positions)):
        lms_id_by_position[lms_positions[start:end]] = np.arange(start, end) + 1
    unsorted_seeds = (
        (lms_positions[start:end], 0)
        for start, end in workspace.batches(len(lms_positions))
    )
    induced_positions = _induce_suffixes(text, unsorted_seeds, 0, workspace)["position"]

    ranks = workspace.array(len(lms_positions), np.int32)
    order = workspace.array(len(lms_positions), SUFFIX_DTYPE)
    count, prev_idx = 0, len(lms_positions) - 1
    for start, end in workspace.batches(len(text)):
        lms_ids = lms_id_by_position[induced_positions[start:end]]
        substring_idx = np.append(prev_idx, lms_ids[lms_ids > 0] - 1)
        starts = lms_positions[substring_idx]
        lengths = lms_positions.take(substring_idx + 1, mode="clip") - starts + 1
        lcps = common_prefix_lengths(text, starts[1:], starts[:-1], lengths[1:])
        is_distinct = (lcps < lengths[1:]) | (lengths[1:] != lengths[:-1])
        ranks[substring_idx[1:]] = ranks[prev_idx] + np.cumsum(is_distinct)
        order["position"][count : count + len(is_distinct)] = substring_idx[1:]
        count = count + len(is_distinct)
        prev_idx = substring_idx[-1]
    return ranks, order


def _induce_suffixes(
    text: np.ndarray,
    lms_suffixes: Iterable[Suffixes],
    max_lcp: int,
    workspace: Workspace,
) -> np.ndarray:
    """Induce the order of all suffixes from the given order of the LMS suffixes."""
    l_suffixes, count = workspace.array(len(text) + 1, SUFFIX_DTYPE), 0
    for positions, lcps, is_seed in _InductionPass(
        text, max_lcp, workspace, upward=True
    ).run(lms_suffixes):
        out = l_suffixes[count : count + np.count_nonzero(~is_seed)]
        out["position"], out["lcp"] = positions[~is_seed], lcps[~is_seed]
        count += len(out)

    # In reverse order each suffix is compared with the next one, so the LCP values shift by one.
    seeds = l_suffixes["position"][:count][::-1]
    seed_lcps = l_suffixes["lcp"][1 : count + 1][::-1]
    seed_batches = (
        (seeds[lo:hi], seed_lcps[lo:hi]) for lo, hi in workspace.batches(count)
    )
    suffixes = workspace.array(len(text) + 1, SUFFIX_DTYPE)
    end = len(text)
    for positions, lcps, _ in _InductionPass(
        text, max_lcp, workspace, upward=False
    ).run(seed_batches):
        start = end - len(positions)
        suffixes["position"][start:end], suffixes["lcp"][start + 1 : end + 1] = (
            positions[::-1],
            lcps[::-1],
        )
        end = start
    suffixes["position"][0] = len(text) - 1
    return suffixes[:-1]


class _InductionPass:
    """A single induced sorting pass, in ascending or descending suffix order."""

    def __init__(
        self, text: np.ndarray, max_lcp: int, workspace: Workspace, upward: bool
    ):
        self._text = text
        self._max_lcp = max_lcp
        self._upward = upward
        self._queue = ExternalPriorityQueue(workspace)
        self._max_batch = 8 * workspace.batch
        self._time = 0
        self._last = np.array([(-1, 0, 0)], _QUEUE_ENTRY_DTYPE)

    def run(
        self, seeds: Iterable[Suffixes]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield seeds and induced suffixes in order, as batches of positions, LCPs and a seed mask."""
        count = 0
        for positions, lcps in seeds:
            self._queue.push(
                self._tuples(
                    positions, _SEED_FLAG + count + np.arange(len(positions)), lcps
                )
            )
            count += len(positions)
        while self._queue:
            popped = self._queue.pop()
            while (expanded := self._with_descendants(popped)) is None:
                self._queue.push(popped[len(popped) // 2 :])
                popped = popped[: len(popped) // 2]
            batch = self._settle(*expanded)

            parents, children = self._predecessors(batch)
            is_deferred = children["key"] > popped["key"][-1]
            children["key"] += self._time + parents - _MAX_SEQUENCE_NUMBER
            children["lcp"] = batch["lcp"][parents] + 1
            self._queue.push(children.compress(is_deferred))
            self._time, self._last = self._time + len(batch), batch[-1:]
            yield batch["position"], batch["lcp"], batch["key"] & _SEED_FLAG > 0

    def _tuples(
        self,
        positions: np.ndarray,
        sequence_numbers: np.ndarray | int,
        lcps: np.ndarray | int,
    ) -> np.ndarray:
        symbols = self._text[positions].astype(np.int64)
        entries = np.empty(len(positions), _QUEUE_ENTRY_DTYPE)
        entries["key"] = (
            symbols if self._upward else _MAX_SEQUENCE_NUMBER - symbols
        ) << 32 | sequence_numbers
        entries["position"], entries["lcp"] = positions, lcps
        return entries

    def _predecessors(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parent indices and the preceding suffixes they induce, with placeholder sequence numbers."""
        predecessors = self._tuples(entries["position"] - 1, _MAX_SEQUENCE_NUMBER, 0)
        parents = np.flatnonzero(
            (predecessors["key"] >= entries["key"]) & (predecessors["position"] >= 0)
        )
        return parents, predecessors.take(parents)

    def _with_descendants(
        self, popped: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[int]] | None:
        """Expand the batch with all suffixes it induces within its key range, or return None if too large.

        Also return each entry's parent index (popped entries are their own parent) and each generation's end offset.
        """
        generations = [popped]
        parents = [np.arange(len(popped))]
        ends = [0, len(popped)]
        while len(generations[-1]):
            if ends[-1] > self._max_batch:
                return None
            parent_idx, children = self._predecessors(generations[-1])
            in_range = children["key"] <= popped["key"][-1]
            generations.append(children.compress(in_range))
            parents.append(parent_idx[in_range] + ends[-2])
            ends.append(ends[-1] + len(generations[-1]))
        return np.concatenate(generations), np.concatenate(parents), ends[1:-1]

    def _settle(
        self, entries: np.ndarray, parents: np.ndarray, ends: list[int]
    ) -> np.ndarray:
        """Sort the entries into their final order and compute their LCP values."""
        order, ranks = _rank_chains(entries["key"], parents)
        entries["key"][ends[0] :] += (
            self._time + ranks[parents[ends[0] :]] - _MAX_SEQUENCE_NUMBER
        )
        batch = entries.take(order)
        previous = np.concatenate([self._last, batch[:-1]])

        # Adjacent suffixes inherit the LCP if their successors were also adjacent; otherwise compare the text.
        same_symbol = batch["key"] >> 32 == previous["key"] >> 32
        inherits_lcp = same_symbol & (batch["key"] == previous["key"] + 1)
        lcps = np.where(inherits_lcp, batch["lcp"], 0)
        to_compare = np.flatnonzero(same_symbol & ~inherits_lcp)
        lcps[to_compare] = common_prefix_lengths(
            self._text,
            batch["position"][to_compare],
            previous["position"][to_compare],
            self._max_lcp,
        )
        for start, end in zip(ends, ends[1:]):
            child_idx = start + np.flatnonzero(inherits_lcp[ranks[start:end]])
            lcps[ranks[child_idx]] = lcps[ranks[parents[child_idx]]] + 1
        batch["lcp"] = np.minimum(lcps, self._max_lcp)
        return batch


def _rank_chains(
    keys: np.ndarray, parents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and ranks by key, breaking ties by parent rank using pointer doubling."""
    order = np.arange(len(keys))
    ranks = np.empty(len(keys), np.int64)
    while True:
        order = order[np.argsort(keys[order], kind="stable")]
        is_distinct = run_start_mask(keys[order])
        ranks[order] = np.cumsum(is_distinct) - 1
        if is_distinct.all():
            return order, ranks
        keys = ranks << 32 | ranks[parents]
        parents = parents[parents]
