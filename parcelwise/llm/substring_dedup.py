"""Deduplicate word windows, using a count-min sketch to filter out unique windows first.

1. Each block sends a sparse count-min sketch to the shards that hold the partitions of the merged
   sketch. Partitioning lets the sketch scale with the corpus without being broadcast.
2. A sketch can only overestimate, so a window with an estimated count below two is unique. The other
   windows get a longer fingerprint and are grouped exactly to find the first occurrence of each.
3. Each block removes the words covered by later occurrences.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from parcelwise.llm.arrays import derive_hashes, mix64, run_start_mask, span_mask
from parcelwise.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    Inbox,
    id_sort_key,
    message_schema,
    pack_messages,
    assign_shards,
)
from parcelwise.llm.texts import WordSpans, from_bytes, rolling_hashes, remove_spans


def remove_repeated_windows(
    docs: DataFrame,
    width: int = 20,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    sketch_depth: int = 3,
    counters_per_window: float = 4.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every word in ``docs`` that belongs to a previously seen window of ``width`` words.

    Words are split on ASCII whitespace and compared without normalization. Occurrences are ordered
    by document id, then by position, always based on the original input. A word is removed together
    with its trailing whitespace; all other bytes are preserved.

    Returns every row with its text replaced, plus ``n_words`` (before removal) and ``n_removed``.
    Null text stays null and has no words. Non-integer ids are ordered by their hash, and null ids
    sort last. Rows that share an id are separate documents, ordered by a hash of their text, so one
    of several identical rows keeps its words. The sketch dimensions only affect how many windows
    reach the exact pass.
    """
    if width < 1 or sketch_depth < 1:
        raise ValueError("width and sketch_depth must be positive")
    blocks = DocumentBlocks.of(docs, text_col, id_sort_key(docs, id_col), block_bytes)
    sketches = blocks.send(
        partial(_sketch_block, width, blocks.count), message_schema("key", "count")
    )
    estimate_counts = partial(_merge_sketches, sketch_depth, counters_per_window)
    estimates = blocks.at_shards(sketches, estimate_counts, message_schema("repeated"))
    candidates = blocks.receive(
        estimates,
        partial(_fingerprint_candidates, width, blocks.count),
        message_schema("settled", "key", "fingerprint", "doc_order", "word"),
    )
    duplicates = blocks.at_shards(
        candidates, _find_duplicate_windows, message_schema("word")
    )
    return blocks.finish(
        duplicates,
        partial(_remove_duplicate_windows, width),
        "text string, n_words long, n_removed long",
    )


def count_min_estimates(
    keys: np.ndarray, counts: np.ndarray, depth: int, n_counters: int
) -> np.ndarray:
    """Add ``counts`` to a count-min sketch with ``depth`` rows and return each key's estimated count."""
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    counts = counts.astype(np.uint32)
    for row in range(depth):
        buckets = assign_shards(derive_hashes(keys, row), n_counters)
        counters = np.zeros(n_counters, np.uint32)
        np.add.at(counters, buckets, counts)
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _window_hashes(
    words: WordSpans, starts: np.ndarray, width: int, seed: int = 0
) -> np.ndarray:
    return mix64(rolling_hashes(words.hashes(seed), width)[starts])


def _sketch_block(width: int, n_shards: int, block: int, docs: pa.Table) -> pa.Table:
    """Build the block's sparse sketch: window hash keys and their counts, capped at two."""
    words = WordSpans.of(docs["text"])
    hashes, counts = np.unique(
        _window_hashes(words, words.window_starts(width), width), return_counts=True
    )
    capped_counts = np.minimum(counts, 2).astype(np.uint8)
    return pack_messages(
        block,
        assign_shards(hashes, n_shards),
        key=hashes.astype(np.uint32),
        count=capped_counts,
    )


def _merge_sketches(depth: int, counters_per_window: float, inbox: Inbox) -> pa.Table:
    keys = inbox.read("key", np.uint32)
    n_counters = max(int(len(keys) * counters_per_window), 1)
    estimates = count_min_estimates(
        keys, inbox.read("count", np.uint8), depth, n_counters
    )
    return inbox.answer(repeated=estimates >= 2)


def _fingerprint_candidates(
    width: int, n_shards: int, docs: pa.Table, inbox: Inbox
) -> pa.Table:
    """Emit the candidate duplicate windows, each identified within its shard by 96 hash bits.

    Windows that occur earlier in the same block, or belong to a row with ``copy`` > 0, are known duplicates
    and are flagged ``settled``. They only need to return to their block, so they are routed by block id
    rather than by hash, which keeps hot windows from skewing a shard.
    """
    words = WordSpans.of(docs["text"])
    starts = words.window_starts(width)
    hashes = _window_hashes(words, starts, width)
    is_candidate = inbox.read("repeated", bool)[
        np.unique(hashes, return_inverse=True)[1]
    ]
    starts = starts[is_candidate]
    hashes = hashes[is_candidate]
    fingerprints = _window_hashes(words, starts, width, seed=1)
    doc_idx = words.text_of(starts)
    is_known_duplicate = (
        _duplicate_mask(hashes, fingerprints, starts)
        | (docs["copy"].to_numpy() > 0)[doc_idx]
    )
    shards = np.where(
        is_known_duplicate, inbox.recipient, assign_shards(hashes, n_shards)
    )
    hashes[is_known_duplicate] = fingerprints[is_known_duplicate] = 0
    order = np.argsort(shards, kind="stable")
    return pack_messages(
        inbox.recipient,
        shards[order],
        settled=is_known_duplicate[order],
        key=hashes[order].astype(np.uint32),
        fingerprint=fingerprints[order],
        doc_order=docs["order"].to_numpy()[doc_idx[order]],
        word=starts[order],
    )


def _find_duplicate_windows(inbox: Inbox) -> pa.Table:
    is_duplicate = inbox.read("settled", bool).copy()
    needs_check = ~is_duplicate
    keys = inbox.read("key", np.uint32)
    fingerprints = inbox.read("fingerprint", np.uint64)
    doc_order = inbox.read("doc_order")
    is_duplicate[needs_check] = _duplicate_mask(
        keys[needs_check], fingerprints[needs_check], doc_order[needs_check]
    )
    return pack_messages(
        inbox.recipient,
        inbox.senders[is_duplicate],
        word=inbox.read("word")[is_duplicate],
    )


def _duplicate_mask(
    keys: np.ndarray, fingerprints: np.ndarray, sort_keys: np.ndarray
) -> np.ndarray:
    """Flag all but the first entry per (key, fingerprint), ordered by ``sort_keys`` and then input position."""
    order = np.lexsort((sort_keys, fingerprints, keys))
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = ~run_start_mask(keys[order], fingerprints[order])
    return is_duplicate


def _remove_duplicate_windows(width: int, docs: pa.Table, inbox: Inbox) -> dict:
    words = WordSpans.of(docs["text"])
    window_starts = inbox.read("word")
    removed_idx = np.flatnonzero(
        span_mask(window_starts, window_starts + width, len(words.starts))
    )
    doc_idx = words.text_of(removed_idx)
    next_starts = np.append(words.starts, len(words.data))[removed_idx + 1]
    starts = words.starts[removed_idx]
    ends = np.minimum(next_starts, words.text_offsets[doc_idx + 1])
    remaining_bytes, offsets = remove_spans(
        words.data, words.text_offsets, starts, ends
    )
    return {
        "text": pc.if_else(
            docs["text"].is_valid(),
            from_bytes(remaining_bytes, offsets, pa.string()),
            None,
        ),
        "n_words": words.counts,
        "n_removed": np.bincount(doc_idx, minlength=len(docs)),
    }
