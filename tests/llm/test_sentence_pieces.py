"""Tests that encoding matches the sentencepiece library and that decoding round-trips."""

import math
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cinelake.llm.queries import piece_tokens
from cinelake.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceModel,
    decode,
    encode,
    load_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_sample_texts
from tests.support import assert_same_rows

FRAGMENTS = [
    " ",
    "    ",
    "\n",
    "\r",
    "\0",
    "▁",
    "a",
    "aa",
    "-",
    "=",
    ".",
    "the",
    "ing",
    "tion",
]
FRAGMENTS += [
    "<s>",
    "<0x41>",
    "é",
    "ﬁ",
    "12",
    "梦",
    "𓀀",
    "😀",
    "ла",
    "inter",
    "national",
]
fragment_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
texts = st.lists(fragment_texts | st.text(), max_size=8)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def unigram_file(library):
    """Return a serialized unigram model with the same vocabulary and synthetic rank-based scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def serialize_piece(piece_id):
        type_predicates = {
            2: library.is_unknown,
            3: library.is_control,
            6: library.is_byte,
        }
        piece_type = next(
            (
                code
                for code, predicate in type_predicates.items()
                if predicate(piece_id)
            ),
            1,
        )
        score = struct.pack("<f", -round(64 * math.log(piece_id + 2)) / 64)
        piece = encode_field(1, library.id_to_piece(piece_id).encode())
        return piece + b"\x15" + score + b"\x18" + bytes([piece_type])

    byte_fallback = encode_field(2, b"\x98\x02\x01")
    keep_spaces = encode_field(3, b"\x20\x00")
    return (
        b"".join(encode_field(1, serialize_piece(n)) for n in range(len(library)))
        + byte_fallback
        + keep_spaces
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts)
@example([" " * 70 + "x", "-" * 333, "a" * 1000])
def test_bpe_ids_match_library(library, batch):
    ids = load_model().encode(pa.array(batch, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in batch]
    assert load_model().decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in batch
    ]


def test_unigram_ids_match_library(unigram_file, sample):
    batch = [
        *filter(None, read_sample_texts(sample).values()),
        " ".join(FRAGMENTS),
        "".join(FRAGMENTS),
    ]
    expected = SentencePieceProcessor(model_proto=unigram_file).encode(batch)
    assert PieceModel(unigram_file).encode(pa.array(batch)).to_pylist() == expected


def test_long_word_tokenization_matches_library(library, unigram_file):
    rng = random.Random(0)
    batch = [
        "".join(rng.choices(alphabet, k=40_000))
        for alphabet in ("a", "ACGT", "etains", " ")
    ]
    unigram = (
        PieceModel(unigram_file),
        SentencePieceProcessor(model_proto=unigram_file),
    )
    for model, reference in [(load_model(), library), unigram]:
        assert model.encode(pa.array(batch)).to_pylist() == reference.encode(batch)


def test_decode_handles_null_special_and_invalid_ids():
    ids = pa.array(
        [None, [], [1, 2], [0, None, -5, 10**6], [3 + 0xFF]], pa.list_(pa.int32())
    )
    assert load_model().decode(ids).to_pylist() == ["", "", "", (" ⁇ " * 4)[1:], "�"]


def test_sample_encoding_matches_library(spark, sample, library):
    encoded = {
        doc_id: library.encode(text or "")
        for doc_id, text in read_sample_texts(sample).items()
    }
    expected = [(doc_id, ids, len(ids), True) for doc_id, ids in encoded.items()]
    assert_same_rows(piece_tokens(spark, sample), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_encode_decode_round_trip(spark, rows):
    decoded_df = decode(encode(documents(spark, rows), load_model()), load_model())
    assert_same_rows(decoded_df, [(row[0], row[1] or "") for row in rows])
