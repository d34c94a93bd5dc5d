"""Document scoring by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The target model is trained on the in-domain documents and the background model on the full corpus.
Both use the same vocabulary, order and smoothing, and the background counts are scaled to the size
of the target set so that smoothing has the same weight in both. The counts stay sharded across the
cluster and are never pruned, collected or broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.arrays import (
    derive_hashes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    run_start_mask,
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
from parcelwise.llm.frames import resolve_column_name
from parcelwise.llm.texts import WordSpans

_START, _END, _UNKNOWN, _ALL_TOKENS, _ALL_WORDS = mix64(np.arange(5))
# Word status that a shard returns to a block. One block owns each known word and counts it in the vocabulary size.
_RARE, _KNOWN, _KNOWN_AND_OWNED = range(3)
_KEY_COUNTS_SCHEMA = message_schema("low", "step", "count")
_SCORES_SCHEMA = (
    "n_tokens long, target_entropy double, background_entropy double, score double"
)


@dataclass(frozen=True)
class NgramModel:
    """Parameters of a word n-gram model with Dirichlet smoothing towards the next lower order.

    The vocabulary contains words that occur at least ``min_count`` times in the corpus; all others map to one
    unknown token. ``word_prior`` and ``history_prior`` are the pseudocounts per word and per history.
    """

    order: int = 2
    min_count: int = 2
    word_prior: float = 0.1
    history_prior: float = 1_000.0

    def __post_init__(self):
        if self.order < 1 or self.word_prior <= 0 or self.history_prior <= 0:
            raise ValueError(f"Not a usable model: {self}")


def score_by_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    model: NgramModel = NgramModel(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_tokens``, each model's cross-entropy in bits per token, and ``score`` to ``docs``.

    The target set is the documents whose id appears in the single column of ``target_ids``. The score is
    ``target_entropy - background_entropy``; lower means more similar to the target. Text is split on ASCII
    whitespace and an end token is appended, so null or empty text has only the end token. Scoring is
    leave-one-out: a document's own counts are excluded, so being in the target set gives it no advantage.
    Duplicate rows are counted each time, and null ids are never in the target set. If there is no other
    target document, both models are uniform and the score is 0.
    """
    id_type = docs.schema[resolve_column_name(docs, id_col)].dataType
    targets = (
        target_ids.toDF("id").withColumn("id", F.col("id").try_cast(id_type)).dropna()
    )
    blocks = DocumentBlocks.of(docs, text_col, id_sort_key(docs, id_col), block_bytes)
    target_messages = blocks.address(
        targets.select(id_sort_key(targets, "id")), "target_id"
    )
    word_counts = blocks.send(partial(_count_words, blocks.count), _KEY_COUNTS_SCHEMA)
    vocabulary = blocks.at_shards(
        word_counts,
        partial(_select_vocabulary, model.min_count),
        message_schema("status"),
    )
    block_metadata = vocabulary.unionByName(target_messages, allowMissingColumns=True)
    ngram_counts = blocks.receive(
        block_metadata,
        partial(_count_ngrams, model.order, blocks.count),
        _KEY_COUNTS_SCHEMA,
    )
    global_counts = blocks.at_shards(
        ngram_counts, _sum_counts, message_schema("target", "background")
    )
    scoring_inputs = block_metadata.unionByName(global_counts, allowMissingColumns=True)
    return blocks.finish(scoring_inputs, partial(_score_block, model), _SCORES_SCHEMA)


def _pack_key_counts(
    block: int, n_shards: int, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack keys and counts into shard messages. Shard size is bounded, so 48 bits identify a key in its shard.

    The keys are sorted, so the 16 bits after the shard bits are delta-encoded as small integers.
    """
    shards = assign_shards(keys, n_shards)
    high_bits = ((keys >> 32) * np.uint64(n_shards) >> 16 & 0xFFFF).view(np.int64)
    deltas = np.where(run_start_mask(shards), high_bits, np.diff(high_bits, prepend=0))
    return pack_messages(
        block, shards, low=keys.astype(np.uint32), step=deltas, count=counts
    )


def _unpack_keys(inbox: Inbox) -> np.ndarray:
    prefix_sums = lengths_to_offsets(inbox.read("step"))
    is_sender_start = run_start_mask(inbox.senders)
    high_bits = prefix_sums[1:] - np.maximum.accumulate(
        np.where(is_sender_start, prefix_sums[:-1], 0)
    )
    return high_bits << 32 | inbox.read("low", np.uint32)


def _triangular_numbers(counts: np.ndarray) -> np.ndarray:
    """Return the triangular numbers T(n), used to encode two counts k <= n as one small integer, T(n) + k."""
    return counts * (counts + 1) >> 1


def _unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and each key's place among them, hashing first because most repeat."""
    encoded = pa.array(keys).dictionary_encode()
    unique_keys, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return unique_keys, inverse[encoded.indices.to_numpy()]


def _count_words(n_shards: int, block: int, docs: pa.Table) -> pa.Table:
    keys, counts = np.unique(WordSpans.of(docs["text"]).hashes(), return_counts=True)
    return _pack_key_counts(block, n_shards, keys, counts)


def _select_vocabulary(min_count: int, inbox: Inbox) -> pa.Table:
    _, first_indices, group_ids = np.unique(
        _unpack_keys(inbox), return_index=True, return_inverse=True
    )
    is_known = np.bincount(group_ids, inbox.read("count")) >= min_count
    status = np.where(is_known, _KNOWN, _RARE).astype(np.uint8)[group_ids]
    status[first_indices[is_known]] = _KNOWN_AND_OWNED
    return inbox.answer(status=status)


class _BlockNgrams:
    """A block's n-grams: their sorted ``keys`` and, per order, the index of the n-gram ending at each token."""

    def __init__(self, docs: pa.Table, inbox: Inbox, order: int):
        words = WordSpans.of(docs["text"])
        status = inbox.read("status", np.uint8)
        self.n_owned_words = np.sum(status == _KNOWN_AND_OWNED)
        unique_hashes, inverse = _unique_with_inverse(words.hashes())
        tokens = np.insert(
            np.where(status == _RARE, _UNKNOWN, unique_hashes)[inverse],
            words.word_offsets[1:],
            _END,
        )
        self.n_tokens = words.counts + 1
        self.doc, self.firsts = (
            parent_indices(self.n_tokens),
            lengths_to_offsets(self.n_tokens)[:-1],
        )
        self.in_target = np.isin(
            docs["order"].to_numpy(), inbox.read("target_id", ">i8")
        )[self.doc]

        ngrams = [tokens]
        while len(ngrams) < order:
            histories = np.roll(ngrams[-1], 1)
            histories[self.firsts] = _START
            ngrams.append(mix64(derive_hashes(histories, len(ngrams)) ^ tokens))
        self.keys, inverse = _unique_with_inverse(
            np.concatenate([[_ALL_TOKENS, _ALL_WORDS, _END], *ngrams])
        )
        self.all_tokens, self.all_words, self.end = inverse[:3]
        self.ending_at = inverse[3:].reshape(order, -1)


def _count_ngrams(order: int, n_shards: int, docs: pa.Table, inbox: Inbox) -> pa.Table:
    ngrams = _BlockNgrams(docs, inbox, order)
    target_counts = np.bincount(
        ngrams.ending_at[:, ngrams.in_target].ravel(), minlength=len(ngrams.keys)
    )
    background_counts = np.bincount(
        ngrams.ending_at.ravel(), minlength=len(ngrams.keys)
    )
    target_counts[ngrams.all_tokens], background_counts[ngrams.all_tokens] = (
        ngrams.in_target.sum(),
        len(ngrams.doc),
    )
    background_counts[ngrams.all_words] = ngrams.n_owned_words
    return _pack_key_counts(
        inbox.recipient,
        n_shards,
        ngrams.keys,
        _triangular_numbers(background_counts) + target_counts,
    )


def _sum_counts(inbox: Inbox) -> pa.Table:
    group_ids = pa.array(_unpack_keys(inbox)).dictionary_encode().indices.to_numpy()
    packed_counts = inbox.read("count")
    background_counts = (np.sqrt(8 * packed_counts + 1).astype(np.int64) - 1) >> 1
    counts = {
        "target": packed_counts - _triangular_numbers(background_counts),
        "background": background_counts,
    }
    return inbox.answer(
        **{
            name: np.bincount(group_ids, n).astype(np.int64)[group_ids]
            for name, n in counts.items()
        }
    )


def _score_block(model: NgramModel, docs: pa.Table, inbox: Inbox) -> dict:
    ngrams = _BlockNgrams(docs, inbox, model.order)
    target_counts = inbox.read("target")
    background_counts = inbox.read("background")
    term_freqs_by_order = [
        _term_frequencies(key_indices, ngrams.doc) for key_indices in ngrams.ending_at
    ]
    vocabulary_size = background_counts[ngrams.all_words] + len((_END, _UNKNOWN))
    target_size = (
        target_counts[ngrams.all_tokens]
        - ngrams.in_target * ngrams.n_tokens[ngrams.doc]
    )

    def cross_entropy(counts: np.ndarray, in_model: np.ndarray | bool) -> np.ndarray:
        history_counts = (
            counts[ngrams.all_tokens] - in_model * ngrams.n_tokens[ngrams.doc]
        )
        scale = target_size / np.maximum(history_counts, 1)
        probability = 1 / vocabulary_size
        prior = model.word_prior * vocabulary_size
        for key_indices, term_freqs in zip(ngrams.ending_at, term_freqs_by_order):
            ngram_counts = counts[key_indices] - in_model * term_freqs
            probability = (ngram_counts * scale + prior * probability) / (
                history_counts * scale + prior
            )
            history_counts = np.roll(ngram_counts, 1)
            prior = model.history_prior
            history_counts[ngrams.firsts] = (
                counts[ngrams.end]
                - np.broadcast_to(in_model, ngram_counts.shape)[ngrams.firsts]
            )
        return np.bincount(ngrams.doc, -np.log2(probability)) / ngrams.n_tokens

    target_entropy = cross_entropy(target_counts, ngrams.in_target)
    background_entropy = cross_entropy(background_counts, True)
    return {
        "n_tokens": ngrams.n_tokens,
        "target_entropy": target_entropy,
        "background_entropy": background_entropy,
        "score": target_entropy - background_entropy,
    }


def _term_frequencies(key_indices: np.ndarray, docs: np.ndarray) -> np.ndarray:
    group_ids = (
        pa.array(docs << 32 | key_indices).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(group_ids)[group_ids]
