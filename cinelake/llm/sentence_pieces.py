"""SentencePiece encoding and decoding over Arrow batches.

The sentencepiece library is used only to load the model and normalise text. Each batch is split
into words at boundaries that no piece can span. Each distinct word is segmented once by a batched
Viterbi search, and the token ids are then reassembled per document. No shuffle is required.
"""

from __future__ import annotations

import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cinelake.llm.piece_lattice import NO_PIECE, PieceLattice, code_points
from cinelake.llm.steps import Batches, broadcast_model, select_and_repartition
from cinelake.llm.words import (
    buffers,
    chunk_batches,
    array_from_offsets,
    expand_counts,
    lists,
    counts_to_offsets,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "▁"
_UNKNOWN_SURFACE = " ⁇ "
# Larger chunks have a lower proportion of distinct words to encode.
_CHUNK_BYTES = 3 << 20


class PieceModel:
    """A unigram or BPE model without user-defined symbols, stored in a few megabytes of arrays."""

    def __init__(self, model_file: bytes) -> None:
        self._library = processor = SentencePieceProcessor(model_proto=model_file)
        self._unknown = processor.unk_id()
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        pieces, surfaces, byte_ids = {}, [], {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    _UNKNOWN_SURFACE.encode() if piece_id == self._unknown else b""
                )
            else:
                surfaces.append(piece.encode())
                if not processor.is_unused(piece_id):
                    pieces[piece_id] = piece
        self._surfaces = pa.array(surfaces, pa.binary())
        self._byte_ids = (
            np.array([byte_ids[byte] for byte in range(256)]) if byte_ids else None
        )

        scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(len(processor))]
        )
        # A BPE model's scores are ranks, whereas a unigram model's are log-probabilities.
        self._lattice = PieceLattice(
            pieces, scores, is_bpe=bool((scores == scores.round()).all())
        )
        # Whether text can be split between two bytes, indexed by [second byte, first byte].
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(surfaces[piece_id] for piece_id in pieces), np.uint8
        )
        self._may_cut[vocab_bytes[1:], vocab_bytes[:-1]] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text into token ids. Null or empty text yields an empty list."""
        normalize = self._library.normalize
        normalized = [
            normalize(text or "").replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        text_starts, data = buffers(pa.array(normalized, pa.string()))
        is_boundary = np.ones(len(data) + 1, bool)
        for start in range(1, len(data), 1 << 16):
            block = data[start - 1 : start + (1 << 16)]
            byte_pairs = np.ndarray(len(block) - 1, "<u2", block, strides=(1,))
            is_boundary[start : start + len(byte_pairs)] = self._may_cut.take(
                byte_pairs
            )
        is_boundary[text_starts] = True
        word_starts = np.flatnonzero(is_boundary)

        words = array_from_offsets(data, word_starts, pa.string()).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        offsets = ids_per_word.offsets.take(np.searchsorted(word_starts, text_starts))
        return pa.ListArray.from_arrays(offsets, ids_per_word.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids into text. A null list yields an empty string.

        Control ids are skipped, out-of-vocabulary ids decode to the unknown token, and invalid
        UTF-8 bytes are replaced with U+FFFD.
        """
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        piece_starts, data = buffers(self._surfaces.take(flat_ids))
        text_starts = piece_starts[
            counts_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        dummy_prefix = b" " if self._adds_space else b""
        raw_texts = array_from_offsets(data, text_starts, pa.binary()).to_pylist()
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in raw_texts
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        _, data = buffers(words)
        word_offsets = counts_to_offsets(pc.utf8_length(words).to_numpy())
        positions, ids = self._lattice.split(
            code_points(data.tobytes().decode()), word_offsets
        )
        is_unknown = ids == NO_PIECE
        counts = np.ones(len(ids), np.int64)
        if self._byte_ids is None:
            ids[is_unknown] = self._unknown
        else:
            byte_starts = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
            starts = byte_starts[positions[is_unknown]]
            counts[is_unknown] = byte_starts[positions[is_unknown] + 1] - starts
            char_idx, byte_offset = expand_counts(counts[is_unknown])
            ids = np.repeat(ids, counts)
            ids[ids == NO_PIECE] = self._byte_ids[data[starts[char_idx] + byte_offset]]
        token_counts = np.diff(
            counts_to_offsets(counts)[np.searchsorted(positions, word_offsets)]
        )
        return lists(ids.astype(np.int32), token_counts)


@cache
def load_model(path: str | None = None) -> PieceModel:
    """Load a model from a local file, by default `$TOKENIZER_DIR/piece_bpe_32k.model`."""
    return PieceModel(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each row's full `text`, returning `doc_id`, `ids`, `n_tokens` and `lossless`.

    `lossless` is true if decoding reproduces the text, which holds unless normalisation changes it
    or the model has no piece for a character. Null text is treated as empty and yields no tokens.
    Rows with a null or duplicate `doc_id` are encoded as usual, and extra columns are ignored.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def encode_batches(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            ids = model_broadcast.value.encode(chunk["text"])
            for batch in chunk_batches([chunk.append_column("ids", ids)]):
                decoded = model_broadcast.value.decode(batch["ids"])
                lossless = pc.equal(decoded, batch["text"].fill_null(""))
                columns = [
                    batch["doc_id"],
                    batch["ids"],
                    batch["ids"].value_lengths(),
                    lossless,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "ids", "n_tokens", "lossless"]
                )

    texts = select_and_repartition(docs, F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        encode_batches, "doc_id bigint, ids array<int>, n_tokens int, lossless boolean"
    )


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `ids` with `PieceModel.decode`, returning `doc_id` and `text`."""
    model_broadcast = broadcast_model(encoded.sparkSession, model)

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            texts = model_broadcast.value.decode(batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    tokens = encoded.select(F.col("doc_id").cast("bigint"), "ids")
    return tokens.mapInArrow(decode_batches, "doc_id bigint, text string")
