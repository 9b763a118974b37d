"""Vectorised tokenisation and word hashing for Arrow batches within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WHITE_SPACE = b" \t\n\v\f\r"
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# Per-row overhead used when sizing chunks, so that chunks of empty texts stay bounded.
_ROW_BYTES = 64


class Words:
    """Tokenised texts, with words stored as byte ranges of one buffer. A null text has no words.

    Text `i` has `counts[i]` words, at indices `first[i]` to `first[i + 1]` (exclusive).
    """

    def __init__(self, texts: pa.Array, separators: bytes = _WHITE_SPACE) -> None:
        strings = texts.cast(pa.string()).fill_null("")
        offsets, content = buffers(pc.binary_join_element_wise("", strings, " "))
        normalized = content.tobytes().translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        self.data = np.frombuffer(normalized + b" " * 9, np.uint8)
        in_word = self.data != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def packed(self, offsets: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        """Pack `n_bytes` bytes (at most eight) from each offset into a uint64."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return windows[offsets] & _BYTE_MASKS.take(n_bytes, mode="clip")

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of all bytes of each word."""
        lengths = self.ends - self.starts
        sums = mix64(self.packed(self.starts, lengths)) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        word_idx, block_idx = expand_counts((lengths[long_word_idx] - 1) >> 3)
        word_idx = long_word_idx[word_idx]
        offsets = 8 * (block_idx + 1)
        tail_blocks = self.packed(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        np.add.at(
            sums,
            word_idx,
            mix64(tail_blocks + offsets.view(np.uint64) * ODD_MULTIPLIER),
        )
        return mix64(sums)

    def spellings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the words as strings, optionally filtered by a mask or slice."""
        bounds = np.column_stack([self.starts[selection], self.ends[selection]])
        words_and_gaps = array_from_offsets(
            self.data, np.append(bounds, len(self.data)), pa.string()
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def chunk_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of whole rows with about `n_bytes` of `text`, to bound memory."""
    for batch in batches:
        for start, stop in chunk_bounds(text_bytes(batch), n_bytes):
            yield batch.slice(start, stop - start)


def chunk_bounds(sizes: np.ndarray, n_bytes: int) -> Iterator[tuple[int, int]]:
    """Return (start, stop) indices for chunks of about `n_bytes`, given the size of each text."""
    return run_bounds(counts_to_offsets(sizes + _ROW_BYTES)[:-1] // n_bytes)


def text_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Return the length in bytes of each row's `text`."""
    return pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)


def run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, stop) indices of each run of equal values."""
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return pairwise([0, *changes.tolist(), len(values)] if len(values) else [])


def buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets, rebased to 0, and the data buffer of a string or binary array."""
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def array_from_offsets(
    content: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array from a data buffer and byte offsets."""
    arrow_buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, arrow_buffers)


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Split flat values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function for 64-bit integers."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the n-gram of `width` words at each position; invalid where it runs past a text's end."""
    ngrams = hashes.copy()
    for shift in range(1, width):
        ngrams *= ODD_MULTIPLIER
        ngrams[:-shift] += hashes[shift:]
    return mix64(ngrams)
