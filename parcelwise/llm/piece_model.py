"""Parse the SentencePiece model fields needed for encoding and decoding."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
SPACE_SYMBOL = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id, with its text normalization settings.

    ``rewriting_proto`` holds the serialised model if normalization goes beyond escaping spaces, e.g.
    NFKC. Executors need the ``sentencepiece`` package only in that case, and only for normalization.
    """

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    types: tuple[int, ...]
    by_merges: bool = False
    add_dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "
    rewriting_proto: bytes | None = None

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to the 32k model in ``TOKENIZER_DIR``."""
        return cls.parse(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
            ).read_bytes()
        )

    @classmethod
    def parse(cls, proto: bytes) -> PieceModel:
        """Parse a serialised unigram or BPE model. The integer keys are protobuf field numbers."""
        model_fields = list(_fields(proto))
        piece_entries = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == 1
        ]
        trainer, normalizer = (
            dict(_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model_type = trainer.get(3, _UNIGRAM)
        whitespace_as_suffix = trainer.get(24, False)
        has_character_map = bool(normalizer.get(2))
        trims_spaces = normalizer.get(4, True)
        types = tuple(entry.get(3, NORMAL) for entry in piece_entries)
        if (
            model_type not in (_UNIGRAM, _BPE)
            or whitespace_as_suffix
            or not normalizer.get(5, True)
        ):
            raise ValueError(
                "Only unigram and BPE models that mark the starts of words are supported"
            )
        if model_type == _BPE and {USER_DEFINED, UNUSED} & set(types):
            raise ValueError(
                "BPE models with user-defined or unused pieces are not supported"
            )
        return cls(
            pieces=tuple(entry[1].decode() for entry in piece_entries),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0]
                for entry in piece_entries
            ),
            types=types,
            by_merges=model_type == _BPE,
            add_dummy_prefix=bool(normalizer.get(3, True)),
            unknown_surface=(
                trainer[44].decode() if 44 in trainer else cls.unknown_surface
            ),
            rewriting_proto=proto if has_character_map or trims_spaces else None,
        )

    def normalize(self, strings: list[str]) -> list[str]:
        """Apply the model's normalization and whitespace escaping to each string."""
        if self.rewriting_proto:
            from sentencepiece import SentencePieceProcessor

            return SentencePieceProcessor(model_proto=self.rewriting_proto).normalize(
                strings
            )
        prefix = SPACE_SYMBOL if self.add_dummy_prefix else ""
        return [
            string and prefix + string.replace(" ", SPACE_SYMBOL) for string in strings
        ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the (field number, value) pairs of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
