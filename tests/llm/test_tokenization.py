"""Test token ids against the sentencepiece package, and check encode/decode round trips."""

import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from parcelwise.llm import queries
from parcelwise.llm.piece_model import (
    DEFAULT_MODEL_FILE,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from parcelwise.llm.piece_viterbi import ViterbiEncoder
from parcelwise.llm.tokenization import decode_pieces, encode_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    preserves_clashing_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support import create_df, read_input_rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE))
    )


def encode(model, strings):
    ids, offsets = ViterbiEncoder(model).encode(strings)
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def build_serialised_model(pieces, model_type, trims_spaces=False):
    """Build a serialised SentencePiece model protobuf from (piece, score, type) entries."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [
        encode_field(1, piece.encode())
        + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        for piece, score, piece_type in pieces
    ]
    settings = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, bytes([0x20, trims_spaces])
    )
    return b"".join(encode_field(1, entry) for entry in entries) + settings


def test_adversarial_strings_match_sentencepiece_bpe_ids(model, processor):
    rng = random.Random(0)
    strings = [
        "".join(rng.choices(model.pieces, k=6)).replace("▁", rng.choice(["", " "]))
        for _ in range(3_000)
    ]
    strings += ["".join(rng.choices(" -=*.ab\t", k=40)) for _ in range(1_000)]
    strings += [" " * 77, "a" * 3_000, "𝔘\U0010ffff", *filter(None, EDGE_CASE_TEXTS)]
    assert encode(model, strings) == processor.encode(strings)


@pytest.mark.parametrize(
    "model_type, trims_spaces", [(1, False), (1, True), (2, False)]
)
def test_small_unigram_and_bpe_vocabularies_without_byte_fallback(
    model_type, trims_spaces
):
    rng = random.Random(model_type)
    vocabulary = sorted(
        {
            *"▁abc",
            *("".join(rng.choices("▁abc", k=rng.randint(2, 4))) for _ in range(80)),
        }
    )
    pieces = [
        ("<unk>", 0, UNKNOWN),
        *((piece, -rng.randint(1, 12), NORMAL) for piece in vocabulary),
    ]
    pieces += [("[x]", 0, USER_DEFINED)] * (model_type == 1)
    proto = build_serialised_model(pieces, model_type, trims_spaces)
    strings = [
        "".join(rng.choices([*" aabbcc?", "[x]"], k=rng.randint(0, 25)))
        for _ in range(1_000)
    ]
    assert encode(PieceModel.parse(proto), strings) == SentencePieceProcessor(
        model_proto=proto
    ).encode(strings)


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel.parse(build_serialised_model([("<unk>", 0, UNKNOWN)], model_type=4))


def test_edge_case_and_long_texts_round_trip(spark, model, processor):
    texts = [
        *EDGE_CASE_TEXTS,
        "  two\n",
        "twice",
        "twice",
        "<s><0x41>",
        generate_text(0, 700_000),
    ]
    encoded_df = encode_pieces(
        with_clashing_columns(documents(spark, texts)).selectExpr("*", "1 token_ids"),
        model,
    )
    rows = collect_sorted_by_id(decode_pieces(encoded_df, model, text_col="decoded"))
    assert [row.token_ids for row in rows] == [None, *processor.encode(texts[1:])]
    assert [row.decoded for row in rows] == texts and preserves_clashing_columns(rows)
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_decodes_special_and_invalid_token_ids(spark, model, processor):
    word_id = processor.piece_to_id("▁a")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    sequences = [
        [1, word_id, 2, word_id],
        [1],
        [lead_byte_id, word_id],
        [0],
        [None],
        [-1],
        [10**6],
    ]
    rows = collect_sorted_by_id(
        decode_pieces(
            create_df(spark, enumerate(sequences), "doc_id long, token_ids array<int>"),
            model,
        )
    )
    assert [row.text for row in rows] == ["a a", "", "� a", *[" ⁇ "] * 4]


def test_matches_sentencepiece_on_sample_documents(spark, sample_dir, processor):
    texts = [
        row["text"]
        for row in sorted(
            read_input_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    rows = collect_sorted_by_id(queries.tokenized_documents(spark, sample_dir))
    assert [row.token_ids for row in rows] == processor.encode(texts)
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in rows)
