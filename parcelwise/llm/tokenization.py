"""SentencePiece encoding and decoding of DataFrames, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructType

from parcelwise.llm.arrays import bounded_slices, lengths_to_offsets
from parcelwise.llm.frames import with_streamed_fields
from parcelwise.llm.piece_model import BYTE, CONTROL, SPACE_SYMBOL, UNKNOWN, PieceModel
from parcelwise.llm.piece_viterbi import ViterbiEncoder
from parcelwise.llm.texts import bounded_batches, from_bytes, to_bytes, to_strings

# The Viterbi search runs once per distinct word in a batch, so larger batches reuse more results.
_BATCH_BYTES = 4 << 20
_BATCH_IDS = 1 << 20


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    verify: bool = False,
    *,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add the SentencePiece token ids of each full text to ``docs``, without BOS or EOS tokens.

    Empty text gives an empty list and null text gives null. Out-of-vocabulary characters fall back to byte
    pieces if the model has them, and to the unknown piece otherwise. With ``verify``, the ids are decoded in
    the same pass and a ``round_trip`` column indicates whether the result matches the original text.
    """
    fields = StructType().add(ids_col, ArrayType(IntegerType()))
    if verify:
        fields.add("round_trip", "boolean")
    split_batch = partial(bounded_batches, max_bytes=_BATCH_BYTES)
    return with_streamed_fields(
        docs, text_col, split_batch, partial(_Encoder, model, verify), fields
    )


def decode_pieces(
    docs: DataFrame,
    model: PieceModel,
    *,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Add the decoded text of each list of token ids to ``docs``.

    A null list gives null. Control ids are skipped, null or out-of-vocabulary ids decode as the unknown
    piece, and byte pieces that form invalid UTF-8 decode to U+FFFD. With byte fallback and no
    normalization, the round trip is lossless, except that U+2581 in a text is decoded as a space.
    """

    def split_batch(id_lists: pa.Array) -> Iterator[slice]:
        return bounded_slices(_list_lengths(id_lists), _BATCH_IDS)

    return with_streamed_fields(
        docs,
        ids_col,
        split_batch,
        partial(_Decoder, model),
        StructType().add(text_col, "string"),
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


class _Encoder:
    def __init__(self, model: PieceModel, verify: bool):
        self._search = ViterbiEncoder(model)
        self._decoder = _Decoder(model) if verify else None

    def __call__(self, texts: pa.Array) -> list[pa.Array]:
        ids, offsets = self._search.encode(to_strings(texts))
        id_lists = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids), mask=texts.is_null()
        )
        if not self._decoder:
            return [id_lists]
        return [id_lists, pc.equal(*self._decoder(id_lists), texts).fill_null(True)]


class _Decoder:
    def __init__(self, model: PieceModel):
        self._size = len(model.pieces)
        self._unknown = model.types.index(UNKNOWN)
        self._spells = np.array(model.types) != CONTROL
        leading_pieces = [
            piece.removeprefix(SPACE_SYMBOL * model.add_dummy_prefix)
            for piece in model.pieces
        ]
        # The second half of the lookup table holds each piece's surface form at the start of a text.
        typed_pieces = zip([*model.pieces, *leading_pieces], model.types * 2)
        self._surfaces = pa.array(
            [
                _surface_bytes(piece, piece_type, model)
                for piece, piece_type in typed_pieces
            ],
            pa.large_binary(),
        )

    def __call__(self, id_lists: pa.Array) -> list[pa.Array]:
        offsets = lengths_to_offsets(_list_lengths(id_lists))
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown)
        non_control_positions = np.append(np.flatnonzero(self._spells[ids]), len(ids))
        leading_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        ids[leading_positions[leading_positions < offsets[1:]]] += self._size
        data, piece_offsets = to_bytes(self._surfaces.take(ids))
        decoded_bytes = from_bytes(data, piece_offsets[offsets], pa.binary())
        try:
            texts = decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array(to_strings(decoded_bytes), pa.string())
        return [pc.if_else(id_lists.is_valid(), texts, None)]


def _surface_bytes(piece: str, piece_type: int, model: PieceModel) -> bytes:
    if piece_type == BYTE:
        return bytes.fromhex(piece[3:-1])
    if piece_type == CONTROL:
        return b""
    return (
        model.unknown_surface
        if piece_type == UNKNOWN
        else piece.replace(SPACE_SYMBOL, " ")
    ).encode()
