"""Convert batches of Arrow strings to NumPy arrays of bytes, code points, words and word hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelwise.llm.arrays import (
    GOLDEN_GAMMA,
    bounded_slices,
    derive_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    span_mask,
)

Strings = pa.Array | pa.ChunkedArray


def bounded_batches(
    texts: pa.Array, max_bytes: int, max_rows: int | None = None
) -> Iterator[slice]:
    """Split ``texts`` into slices that keep a kernel's working memory proportional to ``max_bytes``."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes, max_rows
    )


def to_bytes(values: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    buffer_offset = np.frombuffer(values.buffers()[1], np.int64)[values.offset]
    return (
        np.frombuffer(values.buffers()[2], np.uint8, offsets[-1], buffer_offset),
        offsets,
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary column from the bytes of ``data`` and the row ``offsets``."""
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets left after removing sorted, disjoint spans, each within one row."""
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return data[~span_mask(starts, ends, len(data))], offsets - removed_before


def to_strings(texts: Strings) -> list[str]:
    """Convert to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def to_code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and each string's offset."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span. Different seeds give independent hashes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_chunks = (lengths + 7) >> 3
    offsets = lengths_to_offsets(n_chunks)
    chunk_indices = concat_ranges(0, n_chunks)
    chunks = uint64_view[np.repeat(starts, n_chunks) + (chunk_indices << 3)]
    chunks[offsets[1:] - 1] <<= ((-lengths & 7) << 3).astype(np.uint64)
    salts = mix64(np.arange(n_chunks.max()) + (seed << 40))
    return derive_hashes(
        np.add.reduceat(mix64(chunks ^ salts[chunk_indices]), offsets[:-1]), lengths
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every window of ``width`` hashes, in about log2(width) passes."""
    if len(hashes) < width:
        return hashes[:0]
    modulus = 1 << 8 * hashes.itemsize
    window_hashes, window_size = hashes, 1
    for bit in bin(width)[3:]:
        window_hashes = (
            window_hashes[:-window_size] * pow(int(GOLDEN_GAMMA), window_size, modulus)
            + window_hashes[window_size:]
        )
        window_size *= 2
        if bit == "1":
            window_hashes = (
                window_hashes[:-1] * (int(GOLDEN_GAMMA) % modulus)
                + hashes[window_size:]
            )
            window_size += 1
    return window_hashes


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of the words in a batch of texts, split on ASCII whitespace."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: Strings) -> WordSpans:
        data, text_offsets = to_bytes(texts)
        is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.word_offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends, seed)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the first word index of every ``width``-word window that lies within one text."""
        return concat_ranges(
            self.word_offsets[:-1], np.maximum(self.counts - width + 1, 0)
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.word_offsets, word_indices, "right") - 1
