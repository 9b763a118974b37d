"""A linear-chain conditional random field (CRF) for word-level tagging with a small label set.

Each word's features are its affixes, character trigrams and lexicon entry. Learned transition
weights favour the same label for adjacent words unless the emissions indicate a change (Lafferty,
McCallum and Pereira, 2001).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cinelake.llm.words import ODD_MULTIPLIER, Words, expand_counts, counts_to_offsets

_FEATURE_HASH_BITS = 16
# Two-byte affixes are already covered by the trigrams at the word boundaries.
_AFFIX_BYTES = (1, 3, 4)
_LEXICON_MIN_COUNT = 3

_MEAN_RUN_WORDS = 30
_SEQUENCE_WORDS = 40
_BATCH_SEQUENCES = 100
# The weights need this many updates to converge, even on a small sample.
_MIN_STEPS = 50
_LEARNING_RATE = 0.2


@dataclass(frozen=True)
class WordCrf:
    """A trained CRF. Its size is bounded by the training sample and the number of labels."""

    lexicon_words: np.ndarray
    lexicon_entries: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, words: Words, labels: np.ndarray, n_labels: int, seed: int, epochs: int = 1
    ) -> WordCrf:
        """Fit the model on labelled words, spliced into sequences that contain label changes.

        Every word is seen at least `epochs` times, so the step count grows with the sample size.
        """
        model = cls(
            *_build_lexicon(words.hashes(), labels, n_labels),
            weights=np.zeros((n_labels, 1 << _FEATURE_HASH_BITS), np.float32),
            transitions=np.zeros((n_labels, n_labels), np.float32),
        )
        if len(words):
            model._train(words, labels, epochs, np.random.default_rng(seed))
        return model

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal label probabilities, conditioned on its whole text."""
        vocab_ids, features, offsets = self._features(words)
        emissions = self._evidence(features, offsets[:-1]).take(vocab_ids, axis=0)
        return forward_backward(emissions, np.exp(self.transitions), words.counts)[0]

    def _features(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's vocabulary id, the vocabulary's hashed features, and their offsets."""
        encoded = pa.array(words.hashes()).dictionary_encode()
        vocab_ids = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        example_idx = np.empty(len(hashes), np.int64)
        example_idx[vocab_ids] = np.arange(len(words))
        starts = words.starts[example_idx]
        ends = words.ends[example_idx]

        idx = np.searchsorted(self.lexicon_words, hashes)
        word_features = [
            np.where(self.lexicon_words[idx] == hashes, self.lexicon_entries[idx], 0)
        ]
        for n_bytes in _AFFIX_BYTES:
            n_bytes = np.minimum(ends - starts, n_bytes)
            word_features += [
                words.packed(starts, n_bytes),
                words.packed(ends - n_bytes, n_bytes),
            ]

        offsets = counts_to_offsets(ends - starts + len(word_features))
        values = np.empty(offsets[-1], np.uint64)
        vocab_idx, byte_idx = expand_counts(ends - starts)
        values[offsets[vocab_idx] + byte_idx] = words.packed(
            starts[vocab_idx] + byte_idx - 1, 3
        )
        for slot, feature in enumerate(word_features, start=1):
            values[offsets[1:] - slot] = feature + np.uint64(slot << 32)
        return (
            vocab_ids,
            (values * ODD_MULTIPLIER >> 64 - _FEATURE_HASH_BITS).view(np.int64),
            offsets,
        )

    def _evidence(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each word's emission potentials, relative to its maximum and clipped above 0."""
        scores = np.stack(
            [np.add.reduceat(row.take(features), offsets) for row in self.weights]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), -30)).T.copy()

    def _train(
        self, words: Words, labels: np.ndarray, epochs: int, rng: np.random.Generator
    ) -> None:
        """Maximise the likelihood of spliced sequences with AdaGrad, updating weights in place."""
        vocab_ids, features, offsets = self._features(words)
        identity = np.eye(len(self.weights), dtype=np.float32)
        parameters = (self.weights, self.transitions)
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for sequences in _generate_spliced_batches(len(words), epochs, rng):
            batch_vocab_ids = vocab_ids[sequences.ravel()]
            targets = identity[labels[sequences]]
            n_features = offsets[batch_vocab_ids + 1] - offsets[batch_vocab_ids]
            word_idx, feature_idx = expand_counts(n_features)
            active = features[offsets[batch_vocab_ids][word_idx] + feature_idx]
            marginals, expected_transitions = forward_backward(
                self._evidence(active, counts_to_offsets(n_features)[:-1]),
                np.exp(self.transitions),
                np.full(_BATCH_SEQUENCES, _SEQUENCE_WORDS),
                count_moves=True,
            )
            errors = (targets.reshape(marginals.shape) - marginals).T
            gradients = (
                np.stack(
                    [
                        np.bincount(active, row[word_idx], 1 << _FEATURE_HASH_BITS)
                        for row in errors
                    ]
                ),
                np.einsum("swa,swb->ab", targets[:, :-1], targets[:, 1:])
                - expected_transitions,
            )
            rates = (_LEARNING_RATE, 5 * _LEARNING_RATE)
            for parameter, gradient, acc, rate in zip(
                parameters, gradients, accumulators, rates
            ):
                acc += gradient**2
                parameter += rate * gradient / np.sqrt(acc)


def forward_backward(
    emissions: np.ndarray,
    transitions: np.ndarray,
    lengths: np.ndarray,
    count_moves: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and, if `count_moves` is set, expected transition counts.

    `emissions` has one row of potentials per word, for concatenated sequences of the given lengths.
    `transitions` holds the transition potentials. Words are packed in time-major order, with the
    longest sequences first, so that each time step operates on one contiguous slice.
    """
    rank = np.argsort(np.argsort(-lengths, kind="stable"))
    sequence, position = expand_counts(lengths)
    step_offsets = counts_to_offsets(np.bincount(position))
    packed_idx = step_offsets[position] + rank[sequence]
    word_idx = np.empty_like(packed_idx)
    word_idx[packed_idx] = np.arange(len(packed_idx))
    potentials = emissions.take(word_idx, axis=0)
    beliefs = potentials.copy()
    ones = np.ones_like(transitions)
    expected = np.zeros_like(transitions)

    step_offsets = step_offsets.tolist()
    slices = list(zip(step_offsets, step_offsets[1:], step_offsets[2:]))
    for prev_start, start, stop in slices:
        current = beliefs[start:stop]
        current *= beliefs[prev_start : prev_start + stop - start].dot(transitions)
        current /= current.dot(ones)
    for prev_start, start, stop in reversed(slices):
        prev = slice(prev_start, prev_start + stop - start)
        next_potentials = potentials[start:stop]
        message = next_potentials.dot(transitions.T)
        if count_moves:
            totals = (beliefs[prev] * message).dot(ones)
            expected += transitions * (beliefs[prev] / totals).T.dot(next_potentials)
        message /= message.dot(ones)
        potentials[prev] *= message
        beliefs[prev] *= message
    beliefs /= beliefs.dot(ones)
    return beliefs.take(packed_idx, axis=0), expected


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, n_labels: int
) -> tuple[np.ndarray, ...]:
    """Return sorted word hashes and codes for each word's most frequent language and its share.

    The maximum hash value is appended as a sentinel to keep every binary search in bounds.
    """
    unique_hashes, vocab_ids = np.unique(hashes, return_inverse=True)
    counts = np.zeros((len(unique_hashes), n_labels), np.int32)
    np.add.at(counts, (vocab_ids, labels), 1)
    totals = counts.sum(axis=1)
    entries = 1 + 5 * counts.argmax(axis=1) + 4 * counts.max(axis=1) // totals
    is_frequent = totals >= _LEXICON_MIN_COUNT
    sentinel = np.uint64(np.iinfo(np.uint64).max)
    return np.append(unique_hashes[is_frequent], sentinel), np.append(
        entries[is_frequent], 0
    ).astype(np.uint64)


def _generate_spliced_batches(
    n_words: int, epochs: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield one batch of word index sequences per training step, spliced from shuffled runs."""
    batch_size = _BATCH_SEQUENCES * _SEQUENCE_WORDS
    pending = np.empty(0, np.int64)
    for _ in range(max(-(-epochs * n_words // batch_size), _MIN_STEPS)):
        if len(pending) < batch_size:
            refill_size = -(-batch_size // n_words) * n_words
            pending = np.append(pending, _shuffle_runs(refill_size, rng) % n_words)
        yield pending[:batch_size].reshape(_BATCH_SEQUENCES, _SEQUENCE_WORDS)
        pending = pending[batch_size:]


def _shuffle_runs(n_words: int, rng: np.random.Generator) -> np.ndarray:
    """Permute the word indices by shuffling contiguous runs of random length."""
    starts = np.union1d(0, np.flatnonzero(rng.random(n_words) < 1 / _MEAN_RUN_WORDS))
    order = rng.permutation(len(starts))
    run_idx, position = expand_counts(np.diff(starts, append=n_words)[order])
    return starts[order][run_idx] + position
