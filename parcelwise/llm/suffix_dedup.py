"""Exact substring deduplication using external-memory suffix arrays.

Every window of the given width has an *anchor* (its minimizer): the substring of a third of that width with
the lowest hash. Equal windows have equal anchors, so partitioning by anchor misses no duplicates. Consecutive
windows with the same anchor are grouped into a *segment* and shuffled together.

1. Count anchors to select the segments each shard must sort. A segment with a unique anchor has no duplicates,
   and only two copies of identical segments need sorting: any surplus copies are known duplicates.
2. Each shard writes its segments to disk, builds a suffix array by external induced sorting, and reports the
   windows that match an adjacent suffix over the full width.
3. Each block removes the reported spans.

A hot anchor, one that occurs in many distinct contexts (e.g. at the edge of a common passage), could make one
shard as large as the corpus. To avoid this skew, its windows are partitioned by 128-bit fingerprint instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parcelwise.llm.arrays import (
    merge_spans,
    mix64,
    lengths_to_offsets,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
    sliding_minimum,
)
from parcelwise.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    Inbox,
    id_sort_key,
    message_schema,
    pack_messages,
    assign_shards,
)
from parcelwise.llm.external import AppendOnlyArray, Workspace
from parcelwise.llm.suffix_repeats import PADDING_BYTES, find_repeat_starts
from parcelwise.llm.texts import (
    from_bytes,
    rolling_hashes,
    span_hashes,
    to_bytes,
    remove_spans,
)
from parcelwise.sources.files import FileSystem
from parcelwise.sources.scratch import create_scratch_folder

# Segment status (the "fate" field): skip, add to the suffix array, remove as a surplus copy, or fingerprint (hot anchor).
_UNIQUE, _SORTED, _SURPLUS, _CROWDED = range(4)
# A block marks an anchor as hot above this many distinct contexts, without sending them all to the anchor's shard.
_MAX_CONTEXTS_IN_BLOCK = 64
_FINGERPRINT_BYTES = 16
_SCAN_BYTES = 1 << 17
_BATCH_SEGMENTS = 1 << 10
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame,
    width: int = 400,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_contexts: int | None = None,
    workspace: Workspace | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every window of ``width`` UTF-8 bytes that occurs more than once in ``docs``.

    All occurrences are removed, including overlapping ones within a document. Windows never cross documents
    and are matched against the original input. Returns every row with ``n_bytes``, ``n_removed``, the maximal
    half-open ``removed_spans``, and the ``kept`` bytes, which are binary because a removal may split a
    character. Null text is treated as empty. Ids are only used for partitioning and may be null; duplicate
    rows count as repeats of each other.

    Shards are sorted in the shared checkpoint folder if executors have it mounted, and otherwise in memory
    unless ``workspace`` points to a mounted folder. An anchor's windows are partitioned by fingerprint if it
    has more than ``max_contexts`` distinct segments, by default enough to fill about a third of a block.
    Neither setting affects the result.
    """
    if width < 1:
        raise ValueError("width must be positive")
    workspace = workspace or Workspace(_mounted_scratch_dir(docs.sparkSession))
    blocks = DocumentBlocks.of(docs, text_col, id_sort_key(docs, id_col), block_bytes)
    if max_contexts is None:
        max_contexts = max(blocks.mean_bytes // (4 * width), _MAX_CONTEXTS_IN_BLOCK)
    segments = blocks.send(
        partial(_emit_segments, width, max_contexts, blocks.count),
        message_schema("fate", "start", "length", "anchor", "fingerprint"),
    )
    statuses = blocks.at_shards(
        segments,
        partial(_classify_shard_segments, max_contexts),
        message_schema("fate", "start", "length"),
    )
    payloads = blocks.receive(
        statuses,
        partial(_emit_segment_payloads, width, blocks.count),
        message_schema("fate", "start", "length", "content"),
    )

    def search_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        inboxes = (Inbox(key[0].as_py(), pa.table(batch)) for batch in batches)
        for block_ids, starts, ends in _find_repeats(inboxes, width, workspace):
            yield from _pack_spans(key[0].as_py(), block_ids, starts, ends).to_batches()

    spans = blocks.by_recipient(payloads).applyInArrow(
        search_shard, message_schema("start", "length")
    )
    return blocks.finish(spans, _remove_repeated_spans, _RESULT_SCHEMA)


def _mounted_scratch_dir(spark: SparkSession) -> str | None:
    folder = create_scratch_folder(spark, "suffixes")
    return urlsplit(folder).path if FileSystem(spark, folder).is_mounted else None


def _find_anchors(
    data: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the positions where the anchor changes, the new anchors, and the positions where an anchor recurs."""
    anchor_bytes = max(width // 3, 1)
    byte_hashes = mix64(np.arange(256))
    results = [(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64))]
    for offset in range(0, len(data) - width + 1, _SCAN_BYTES):
        hashes = rolling_hashes(
            byte_hashes[data[offset : offset + _SCAN_BYTES + width]], anchor_bytes
        )
        min_hashes = sliding_minimum(hashes, width - anchor_bytes + 1)
        changed = run_start_mask(min_hashes)
        recurs = ~changed[1:] & (hashes[: len(min_hashes) - 1] == min_hashes[:-1])
        results.append(
            (
                offset + np.flatnonzero(changed),
                mix64(min_hashes[changed]),
                offset + np.flatnonzero(recurs),
            )
        )
    changes, anchors, recurrences = map(np.concatenate, zip(*results))
    return (
        changes[run_start_mask(anchors)],
        anchors[run_start_mask(anchors)],
        recurrences,
    )


def _split_segments(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's start, length and anchor, and whether it may contain internal repeats.

    A segment contains at most ``width`` windows.
    """
    changes, anchors, recurrences = _find_anchors(data, width)
    boundaries = np.union1d(changes, offsets)
    text_ends = offsets[np.searchsorted(offsets, boundaries[:-1], "right")]
    stops = np.minimum(boundaries[1:], text_ends - width + 1)
    n_segments = np.maximum(-((boundaries[:-1] - stops) // width), 0)
    starts = (
        np.repeat(boundaries[:-1], n_segments) + concat_ranges(0, n_segments) * width
    )
    last_starts = np.minimum(np.repeat(stops, n_segments), starts + width) - 1
    maybe_periodic = np.searchsorted(recurrences, last_starts) > np.searchsorted(
        recurrences, starts
    )
    return (
        starts,
        last_starts + width - starts,
        anchors[np.searchsorted(changes, starts, "right") - 1],
        maybe_periodic,
    )


def _classify_segments(
    anchors: np.ndarray,
    fingerprints: np.ndarray,
    prior_statuses: np.ndarray,
    max_contexts: int,
) -> np.ndarray:
    """Return each segment's status, based on its prior status and the anchor and fingerprint counts."""
    order = np.lexsort((fingerprints, anchors))
    anchor_ids = np.cumsum(run_start_mask(anchors[order])) - 1
    prior_statuses = prior_statuses[order]
    is_first_copy = run_start_mask(anchor_ids, fingerprints[order])
    is_hot = (np.bincount(anchor_ids, is_first_copy) > max_contexts) | (
        np.bincount(anchor_ids, prior_statuses == _CROWDED) > 0
    )
    needs_sort = (np.bincount(anchor_ids)[anchor_ids] > 1) | (prior_statuses == _SORTED)
    statuses = np.empty(len(order), np.uint8)
    statuses[order] = np.select(
        [positions_in_runs(is_first_copy) >= 2, is_hot[anchor_ids], needs_sort],
        [_SURPLUS, _CROWDED, _SORTED],
        _UNIQUE,
    )
    return statuses


def _emit_segments(
    width: int, max_contexts: int, n_shards: int, block: int, docs: pa.Table
) -> pa.Table:
    """Emit a block's segments, sharded by anchor. Locally resolved segments go to the block's own shard."""
    data, offsets = to_bytes(docs["text"])
    starts, lengths, anchors, maybe_periodic = _split_segments(data, offsets, width)
    fingerprints = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _BATCH_SEGMENTS):
        batch = slice(batch_start, batch_start + _BATCH_SEGMENTS)
        local_starts = starts[batch] - starts[batch_start]
        batch_data = data[starts[batch_start] : starts[batch][-1] + lengths[batch][-1]]
        fingerprints[batch] = span_hashes(
            batch_data, local_starts, local_starts + lengths[batch]
        )

    initial_statuses = np.where(maybe_periodic, _SORTED, _UNIQUE)
    statuses = _classify_segments(
        anchors,
        fingerprints,
        initial_statuses,
        min(max_contexts, _MAX_CONTEXTS_IN_BLOCK),
    )
    is_resolved = statuses >= _SURPLUS
    hot_indices = np.flatnonzero(statuses == _CROWDED)
    is_resolved[hot_indices[np.unique(anchors[hot_indices], return_index=True)[1]]] = (
        False
    )
    shards = np.where(is_resolved, block, assign_shards(anchors, n_shards))
    order = np.argsort(shards, kind="stable")
    short_anchors = np.where(is_resolved, 0, anchors | 1).astype(np.uint32)
    fields = {
        "fate": statuses,
        "start": starts,
        "length": lengths,
        "anchor": short_anchors,
        "fingerprint": fingerprints,
    }
    return pack_messages(
        block, shards[order], **{name: values[order] for name, values in fields.items()}
    )


def _classify_shard_segments(max_contexts: int, inbox: Inbox) -> pa.Table:
    statuses = inbox.read("fate", np.uint8).copy()
    anchors = inbox.read("anchor", np.uint32)
    is_unresolved = anchors > 0
    fingerprints = inbox.read("fingerprint", np.uint64)[is_unresolved]
    statuses[is_unresolved] = _classify_segments(
        anchors[is_unresolved], fingerprints, statuses[is_unresolved], max_contexts
    )
    is_candidate = statuses != _UNIQUE
    starts = inbox.read("start")[is_candidate]
    lengths = inbox.read("length")[is_candidate]
    return pack_messages(
        inbox.recipient,
        inbox.senders[is_candidate],
        fate=statuses[is_candidate],
        start=starts,
        length=lengths,
    )


def _gather_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return np.concatenate(
        [data[:0], *(data[start:end] for start, end in zip(starts, starts + lengths))]
    )


def _has_duplicate(*sorted_columns: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(*sorted_columns)
    return ~(is_run_start & np.roll(is_run_start, -1))


def _emit_segment_payloads(
    width: int, n_shards: int, docs: pa.Table, inbox: Inbox
) -> pa.Table:
    """Emit the bytes of segments to sort, window fingerprints for hot anchors, and known duplicate spans."""
    data, _ = to_bytes(docs["text"])
    statuses = inbox.read("fate", np.uint8)
    starts = inbox.read("start")
    lengths = inbox.read("length")
    is_hot = statuses == _CROWDED
    needs_sort = statuses == _SORTED
    is_surplus = statuses == _SURPLUS
    pack = partial(_pack_segment_messages, inbox.recipient)

    segments = starts[needs_sort], lengths[needs_sort]
    sort_messages = pack(
        _SORTED, inbox.senders[needs_sort], *segments, _gather_spans(data, *segments)
    )

    window_starts, fingerprints = _fingerprint_strings(
        data, starts[is_hot], lengths[is_hot], width
    )
    run_starts = np.flatnonzero(run_start_mask(*fingerprints.T))
    shards = assign_shards(fingerprints[run_starts, 0], n_shards)
    fingerprint_messages = pack(
        _CROWDED,
        shards,
        window_starts[run_starts],
        np.full(len(run_starts), width),
        fingerprints[run_starts],
    )

    repeat_starts = window_starts[_has_duplicate(*fingerprints.T)]
    span_starts, span_ends = merge_spans(
        np.r_[starts[is_surplus], repeat_starts],
        np.r_[(starts + lengths)[is_surplus], repeat_starts + width],
    )
    duplicate_messages = pack(
        _SURPLUS,
        np.full(len(span_starts), inbox.recipient),
        span_starts,
        span_ends - span_starts,
        data[:0],
    )
    return pa.concat_tables([sort_messages, fingerprint_messages, duplicate_messages])


def _payload_sizes(statuses: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.select(
        [statuses == _SORTED, statuses == _CROWDED], [lengths, _FINGERPRINT_BYTES]
    )


def _pack_segment_messages(
    block: int,
    fate: int,
    shards: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    content: np.ndarray,
) -> pa.Table:
    statuses = np.full(len(starts), fate, np.uint8)
    messages = pack_messages(block, shards, fate=statuses, start=starts, length=lengths)
    content_offsets = lengths_to_offsets(_payload_sizes(statuses, lengths))[
        lengths_to_offsets(messages["size"].to_numpy())
    ]
    return messages.append_column(
        "content", from_bytes(content, content_offsets, pa.binary())
    )


def _fingerprint_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and two-part fingerprint of every window in the segments, sorted by fingerprint."""
    content = _gather_spans(data, starts, lengths)
    n_windows = lengths - width + 1
    local_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], n_windows)
    half_width = (width + 1) // 2
    parts = []
    for byte_hashes in mix64(np.arange(512)).reshape(2, -1):
        half_hashes = mix64(rolling_hashes(byte_hashes[content], half_width))
        parts.append(
            mix64(rolling_hashes(half_hashes, width - half_width + 1)[local_starts])
        )
    order = np.lexsort(parts[::-1])
    return concat_ranges(starts, n_windows)[order], np.column_stack(parts)[order]


def _find_repeats(
    inboxes: Iterable[Inbox], width: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (block ids, starts, ends) for the duplicate spans across all of a shard's messages."""
    text = AppendOnlyArray(workspace, np.uint8)
    ends, origins, hot_windows = (
        AppendOnlyArray(workspace, np.int64) for _ in range(3)
    )
    for inbox in inboxes:
        statuses = inbox.read("fate", np.uint8)
        starts = inbox.read("start")
        lengths = inbox.read("length")
        is_hot = statuses == _CROWDED
        needs_sort = statuses == _SORTED
        is_surplus = statuses == _SURPLUS
        yield inbox.senders[is_surplus], starts[is_surplus], (starts + lengths)[
            is_surplus
        ]
        content = inbox.read("content", np.uint8)
        is_text = np.repeat(needs_sort, _payload_sizes(statuses, lengths))
        fingerprints = content[~is_text].view(np.int64).reshape(-1, 2)
        hot_windows.append(
            np.column_stack([fingerprints, inbox.senders[is_hot], starts[is_hot]])
        )
        segment_offsets = len(text) + lengths_to_offsets(lengths[needs_sort])
        origins.append(
            np.column_stack(
                [inbox.senders[needs_sort], starts[needs_sort] - segment_offsets[:-1]]
            )
        )
        ends.append(segment_offsets[1:])
        text.append(content[is_text])

    window_rows = hot_windows.finish().reshape(-1, 4)
    hash_high, hash_low, block_ids, starts = window_rows[
        np.lexsort((window_rows[:, 1], window_rows[:, 0]))
    ].T
    is_duplicate = _has_duplicate(hash_high, hash_low)
    yield block_ids[is_duplicate], starts[is_duplicate], starts[is_duplicate] + width

    if len(text):
        text.append(np.zeros(PADDING_BYTES, np.uint8))
        ends = ends.finish()
        origins = origins.finish().reshape(-1, 2)
        for repeat_starts in find_repeat_starts(text.finish(), ends, width, workspace):
            block_ids, shifts = origins[np.searchsorted(ends, repeat_starts, "right")].T
            yield block_ids, repeat_starts + shifts, repeat_starts + shifts + width


def _pack_spans(
    shard: int, block_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    block_offsets = block_ids.astype(np.int64) << 32
    starts, ends = merge_spans(block_offsets + starts, block_offsets + ends)
    return pack_messages(
        shard, starts >> 32, start=starts & 0xFFFFFFFF, length=ends - starts
    )


def _remove_repeated_spans(docs: pa.Table, inbox: Inbox) -> dict:
    data, offsets = to_bytes(docs["text"])
    starts = inbox.read("start")
    starts, ends = merge_spans(starts, starts + inbox.read("length"))
    # Merging can join spans from adjacent documents, so split them again at document boundaries.
    boundaries = np.unique(
        offsets[
            np.searchsorted(starts, offsets) > np.searchsorted(ends, offsets, "right")
        ]
    )
    starts = np.sort(np.append(starts, boundaries))
    ends = np.sort(np.append(ends, boundaries))
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    kept_data, kept_offsets = remove_spans(data, offsets, starts, ends)
    spans = pa.StructArray.from_arrays(
        [starts - offsets[doc_indices], ends - offsets[doc_indices]], ["start", "end"]
    )
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": np.diff(offsets - kept_offsets),
        "removed_spans": pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets).astype(np.int32), spans
        ),
        "kept": from_bytes(kept_data, kept_offsets, pa.binary()),
    }
