"""Tokenize texts into SentencePiece ids with a batched Viterbi search.

Texts are split wherever no piece can span two adjacent characters, and each distinct word is
encoded once. Words of equal length form a matrix and are processed one character at a time: substring
hashes are looked up in the sorted piece keys, and a row-wise argmax picks the piece stored as backpointer.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, so their
sum is not meaningful. However, a piece sequence is the BPE encoding of its text if and only if every
adjacent pair is the BPE encoding of that pair's text. The same search therefore reproduces the model's
ids once all other transitions are masked out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from parcelwise.llm.arrays import (
    GOLDEN_GAMMA,
    find_sorted_indices,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from parcelwise.llm.piece_model import BYTE, NORMAL, UNKNOWN, USER_DEFINED, PieceModel
from parcelwise.llm.texts import from_bytes, to_bytes, to_code_points

_UNKNOWN_PENALTY = 10.0
_USER_DEFINED_PENALTY = 0.1
_TABLE_BITS = 20
_BATCH_CHARACTERS = 1 << 16


class PieceTable:
    """Lookup table of matchable pieces, keyed by a hash of their characters.

    Arrays indexed by piece id end with a sentinel entry, so id -1 means no piece.
    """

    def __init__(self, model: PieceModel):
        types = np.array([*model.types, UNKNOWN])
        is_matchable = np.isin(types, (NORMAL, USER_DEFINED))
        piece_texts = [
            piece if can_match else ""
            for piece, can_match in zip([*model.pieces, ""], is_matchable)
        ]
        self.points, self.offsets = to_code_points(piece_texts)
        self.lengths = np.diff(self.offsets)
        self.width = max(int(self.lengths.max()), 1)
        self.powers = np.cumprod(
            np.append(np.uint64(1), np.full(2 * self.width, GOLDEN_GAMMA))
        )
        self.unknown = model.types.index(UNKNOWN)

        hashes = np.zeros(len(types), np.uint64)
        np.add.at(
            hashes,
            parent_indices(self.lengths),
            mix64(self.points) * self.powers[concat_ranges(0, self.lengths)],
        )
        ids = np.flatnonzero(is_matchable)
        ids = ids[np.argsort(hashes[ids])]
        self._keys = hashes[ids]
        self._ids = np.append(ids, -1).astype(np.int32)
        self._key_begins = np.zeros(1 << _TABLE_BITS, bool)
        self._key_begins[_hash_slots(self._keys)] = True

        self.scores = np.array([*model.scores, -np.inf], np.float32)
        normal_scores = self.scores[types == NORMAL]
        is_user_defined = types == USER_DEFINED
        self.scores[is_user_defined] = (
            self.lengths[is_user_defined] * max(normal_scores.max(), 0)
            - _USER_DEFINED_PENALTY
        )
        self.scores[self.unknown] = normal_scores.min() - _UNKNOWN_PENALTY

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1. A hash prefix filter skips the search for most misses."""
        ids = np.full(hashes.shape, -1, np.int32)
        is_candidate = self._key_begins[_hash_slots(hashes)]
        ids[is_candidate] = self._ids[
            find_sorted_indices(self._keys, hashes[is_candidate])
        ]
        return ids


class MergeRules:
    """Checks which pieces of a BPE model may be adjacent, caching results in a fixed-size table."""

    def __init__(self, table: PieceTable):
        self._table = table
        self._verdicts = np.full(1 << _TABLE_BITS, -1, np.int64)

    def allow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 31 | right
        cache_entries = self._verdicts[self._slots(pairs)]
        cache_misses = np.flatnonzero(cache_entries >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_entries = new_pairs << 1 | self._survive_merging(
                new_pairs >> 31, new_pairs & (1 << 31) - 1
            )
            self._verdicts[self._slots(new_pairs)] = new_entries
            cache_entries[cache_misses] = new_entries[inverse]
        return cache_entries & 1 == 1

    @staticmethod
    def _slots(pairs: np.ndarray) -> np.ndarray:
        return _hash_slots(pairs.view(np.uint64) * GOLDEN_GAMMA)

    def _survive_merging(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether merging each pair's characters in BPE rank order reproduces the same two pieces.

        The unknown piece has no characters, so it also serves as the start-of-word marker.
        """
        table = self._table
        piece_ids = np.column_stack([left, right]).ravel()
        piece_idx = parent_indices(table.lengths[piece_ids])
        hashes = mix64(
            table.points[
                concat_ranges(table.offsets[piece_ids], table.lengths[piece_ids])
            ]
        )
        lengths = np.ones(len(hashes), np.int64)
        is_valid = np.ones(len(left), bool)
        while len(piece_idx):
            pair_idx = piece_idx >> 1
            candidates = np.flatnonzero(pair_idx[:-1] == pair_idx[1:])
            merged_hashes = (
                hashes[candidates]
                + hashes[candidates + 1] * table.powers[lengths[candidates]]
            )
            scores = table.scores[table.lookup(merged_hashes)]
            best_scores = np.full(len(left), -np.inf, np.float32)
            np.maximum.at(best_scores, pair_idx[candidates], scores)
            best_idx = np.flatnonzero(
                (scores == best_scores[pair_idx[candidates]]) & np.isfinite(scores)
            )
            leftmost_idx = best_idx[
                np.unique(pair_idx[candidates[best_idx]], return_index=True)[1]
            ]
            merge_idx = candidates[leftmost_idx]

            unmergeable_idx = candidates[
                np.isinf(best_scores[pair_idx[candidates]])
                & (piece_idx[candidates] == piece_idx[candidates + 1])
            ]
            is_valid[pair_idx[unmergeable_idx]] = False
            is_valid[
                pair_idx[merge_idx[piece_idx[merge_idx] != piece_idx[merge_idx + 1]]]
            ] = False
            hashes[merge_idx] = merged_hashes[leftmost_idx]
            lengths[merge_idx] += lengths[merge_idx + 1]
            keep_mask = (is_valid & np.isfinite(best_scores))[pair_idx]
            keep_mask[merge_idx + 1] = False
            piece_idx = piece_idx[keep_mask]
            hashes = hashes[keep_mask]
            lengths = lengths[keep_mask]
        return is_valid


class ViterbiEncoder:
    """Encodes batches of strings as piece ids. Create one instance per task."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._table = table = PieceTable(model)
        self._rules = MergeRules(table) if model.by_merges else None
        piece_idx = parent_indices(table.lengths)
        # A hash collision only leaves two words joined, and the search still splits them.
        self._spanned = np.zeros(1 << _TABLE_BITS, bool)
        self._spanned[_bigram_slots(table.points)[piece_idx[:-1] == piece_idx[1:]]] = (
            True
        )
        byte_pieces = sorted(
            (model.pieces[piece_id], piece_id)
            for piece_id, piece_type in enumerate(model.types)
            if piece_type == BYTE
        )
        self._byte_ids = np.array([piece_id for _, piece_id in byte_pieces], np.int32)

    def encode(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of piece ids and each string's offset into it."""
        words, text_offsets = self._cut_into_words(
            *to_code_points(self._model.normalize(strings))
        )
        word_bytes, byte_offsets = to_bytes(words.dictionary)
        code_points = word_bytes.view(np.uint32)
        word_piece_ids, word_offsets = self._encode_words(
            code_points, byte_offsets // code_points.itemsize
        )
        encoded_words = pa.ListArray.from_arrays(
            pa.array(word_offsets, pa.int32()), word_piece_ids
        ).take(words.indices)
        ids = encoded_words.flatten().to_numpy()
        offsets = encoded_words.offsets.to_numpy()[text_offsets]
        return (
            (ids, offsets) if len(self._byte_ids) else self._fuse_unknowns(ids, offsets)
        )

    def _cut_into_words(
        self, code_points: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a dictionary-encoded array of all words and each text's offset into it."""
        is_boundary = np.ones(len(code_points) + 1, bool)
        for start in range(0, len(code_points), _BATCH_CHARACTERS):
            chunk = code_points[start : start + _BATCH_CHARACTERS + 1]
            is_boundary[start + 1 : start + len(chunk)] = ~self._spanned[
                _bigram_slots(chunk)
            ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(code_points, boundaries * code_points.itemsize, pa.binary())
        return words.dictionary_encode(), np.searchsorted(boundaries, text_offsets)

    def _encode_words(
        self, code_points: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ids_by_end = np.empty(len(code_points), np.int32)
        lengths = np.diff(offsets)
        for length in np.unique(lengths):
            starts = offsets[:-1][lengths == length]
            batch_size = max(_BATCH_CHARACTERS // length, 1)
            for batch_start in range(0, len(starts), batch_size):
                positions = (
                    starts[batch_start : batch_start + batch_size]
                    + np.arange(length)[:, None]
                )
                ids_by_end[positions] = self._best_paths(
                    self._lattice(code_points[positions])
                )
        ends = np.flatnonzero(ids_by_end >= 0)
        ids = ids_by_end[ends]
        offsets = np.searchsorted(ends, offsets)
        return (
            self._spell_unknowns(ids, offsets, code_points[ends])
            if len(self._byte_ids)
            else (ids, offsets)
        )

    def _lattice(self, code_points: np.ndarray) -> np.ndarray:
        """Return the ids of the pieces ending at each position of each word, longest first, with -1 for no match."""
        table = self._table
        width = min(table.width, len(code_points))
        lattice = np.full((*code_points.shape, width), -1, np.int32)
        hashes = char_hashes = mix64(code_points)
        for size in range(1, width + 1):
            lattice[size - 1 :, :, -size] = table.lookup(hashes)
            hashes = hashes[:-1] + char_hashes[size:] * table.powers[size]
        single_char_ids = lattice[:, :, -1]
        single_char_ids[single_char_ids < 0] = table.unknown
        return lattice

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        """Return each word's Viterbi path, with piece ids at their end positions and -1 elsewhere."""
        table = self._table
        length, n_words, width = lattice.shape
        word_idx = np.arange(n_words)
        # Left-pad both arrays so that every position can look back ``width`` steps.
        best_scores = np.zeros((width + length, n_words), np.float32)
        backpointers = np.full((width + length, n_words), table.unknown, np.int32)
        for pos, piece_ids in enumerate(lattice):
            path_scores = best_scores[pos : pos + width].T + table.scores[piece_ids]
            if self._rules:
                edge_words, edge_starts = np.nonzero(piece_ids >= 0)
                is_invalid = ~self._rules.allow(
                    backpointers[pos + edge_starts, edge_words],
                    piece_ids[edge_words, edge_starts],
                )
                path_scores[edge_words[is_invalid], edge_starts[is_invalid]] = -np.inf
            best_idx = path_scores.argmax(axis=1)
            best_scores[pos + width], backpointers[pos + width] = (
                path_scores[word_idx, best_idx],
                piece_ids[word_idx, best_idx],
            )

        paths = np.full((length, n_words), -1, np.int32)
        ends = np.full(n_words, length - 1)
        piece_lengths = np.maximum(table.lengths, 1)
        while len(word_idx):
            paths[ends, word_idx] = piece_ids = backpointers[ends + width, word_idx]
            ends -= piece_lengths[piece_ids]
            word_idx = word_idx[ends >= 0]
            ends = ends[ends >= 0]
        return paths

    def _spell_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray, last_code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback: replace each unknown character with the pieces for its UTF-8 bytes."""
        is_unknown = ids == self._table.unknown
        code_points = last_code_points[is_unknown]
        piece_counts = np.ones(len(ids), np.int64)
        piece_counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], code_points, "right"
        )
        expanded_ids = np.repeat(ids, piece_counts)
        utf8 = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        expanded_ids[expanded_ids == self._table.unknown] = self._byte_ids[utf8]
        return expanded_ids, lengths_to_offsets(piece_counts)[offsets]

    def _fuse_unknowns(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Collapse consecutive unknown pieces into one, for models without byte fallback."""
        is_unknown = ids == self._table.unknown
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = ~(is_unknown[1:] & is_unknown[:-1])
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], lengths_to_offsets(keep_mask)[offsets]


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - _TABLE_BITS).view(np.int64)


def _bigram_slots(code_points: np.ndarray) -> np.ndarray:
    multiplier = np.uint32(GOLDEN_GAMMA >> 32)
    return (
        code_points[:-1] * multiplier + code_points[1:]
    ) * multiplier >> 32 - _TABLE_BITS
