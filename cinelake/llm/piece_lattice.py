"""Segment batches of words into subword pieces with a vectorised Viterbi search.

A unigram model scores a segmentation by summing its piece scores. BPE scores are merge priorities
instead, and the BPE segmentation is the only one in which all adjacent pairs are compatible:
encoding a pair in isolation yields the same two pieces (Berglund and van der Merwe, 2023). The same
search therefore handles BPE by masking transitions between incompatible pieces.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from cinelake.llm.words import ODD_MULTIPLIER, counts_to_offsets

NO_PIECE = -1

_DIRECTORY_BITS = 18
_CACHE_BITS = 20
_WORDS_PER_BATCH = 8192
# Longer words, such as gene sequences, are too rare to benefit from batching.
_MAX_BATCHED_WORD_LENGTH = 256
_CHARACTERS_PER_CHUNK = 1 << 15
# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10


class PieceLattice:
    """Viterbi decoder over a vocabulary of `pieces` and their `scores`, both indexed by id."""

    def __init__(
        self, pieces: Mapping[int, str], scores: np.ndarray, is_bpe: bool
    ) -> None:
        ids = np.fromiter(pieces, np.int64)
        self._scores = scores
        self._unknown_score = scores[ids].min() - _UNKNOWN_PENALTY
        # The length and hash arrays have an extra last entry for NO_PIECE (one character long).
        self._lengths = np.ones(len(scores) + 1, np.int64)
        self._lengths[ids] = [len(piece) for piece in pieces.values()]
        self._longest = int(self._lengths.max())
        self._hashes = np.zeros(len(scores) + 1, np.uint64)
        characters = code_points("".join(pieces.values()))
        offsets = counts_to_offsets(self._lengths[ids])
        for pos in range(self._longest):
            active = np.flatnonzero(self._lengths[ids] > pos)
            prefix_hashes = self._hashes[ids[active]]
            self._hashes[ids[active]] = _extend_hashes(
                prefix_hashes, characters[offsets[active] + pos]
            )

        by_hash = ids[np.argsort(self._hashes[ids])]
        self._keys = np.append(
            self._hashes[by_hash], np.uint64(np.iinfo(np.uint64).max)
        )
        self._key_ids = np.append(by_hash, NO_PIECE)
        bucket_starts = (
            np.arange(1 << _DIRECTORY_BITS, dtype=np.uint64) << 64 - _DIRECTORY_BITS
        )
        self._directory = np.searchsorted(self._keys, bucket_starts).astype(np.int32)
        self._merges = (
            _build_merge_histories(pieces, scores, self._longest) if is_bpe else None
        )
        self._verdicts = None

    def split(
        self, characters: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Segment the words delimited by `offsets` and return piece starts and ids, in order.

        Characters not covered by any piece get NO_PIECE.
        """
        lengths = np.diff(offsets)
        backpointers = np.empty(len(characters), np.int64)
        best_scores = np.empty(len(characters))
        is_piece_end = np.zeros(len(characters), bool)
        by_length = np.argsort(-lengths, kind="stable")
        n_long = np.count_nonzero(lengths > _MAX_BATCHED_WORD_LENGTH)
        for word in by_length[:n_long]:
            span = slice(offsets[word], offsets[word + 1])
            ends, pieces = self._split_alone(characters[span])
            is_piece_end[span][ends], backpointers[span][ends] = True, pieces
        for batch_start in range(n_long, len(lengths), _WORDS_PER_BATCH):
            words = by_length[batch_start : batch_start + _WORDS_PER_BATCH]
            starts = offsets[words]
            ends = offsets[words + 1] - 1
            self._advance(characters, starts, lengths[words], best_scores, backpointers)
            while len(ends):
                is_piece_end[ends] = True
                ends = ends - self._lengths[backpointers[ends]]
                starts, ends = starts[ends >= starts], ends[ends >= starts]
        ends = np.flatnonzero(is_piece_end)
        return ends + 1 - self._lengths[backpointers[ends]], backpointers[ends]

    def _advance(
        self,
        characters: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        best_scores: np.ndarray,
        backpointers: np.ndarray,
    ) -> None:
        """Run the forward pass, storing the best path's score and last piece at each position.

        Words must be sorted by descending length, so equal-length words advance and end together.
        Row k of `hashes` holds the hash of the last k + 1 characters of each word.
        """
        hashes = np.zeros((0, len(starts)), np.uint64)
        n_active = np.searchsorted(-lengths, -np.arange(lengths[0]))
        for pos, n_words in enumerate(n_active.tolist()):
            cursors = starts[:n_words] + pos
            prefix_hashes = np.zeros((min(pos + 1, self._longest), n_words), np.uint64)
            prefix_hashes[1:] = hashes[: self._longest - 1, :n_words]
            hashes = _extend_hashes(prefix_hashes, characters[cursors])
            ids = self._probe(hashes.ravel())

            hits = np.flatnonzero(ids >= 0)
            pieces, lookback = ids[hits], hits // n_words
            prev_ends = cursors[hits - lookback * n_words] - lookback - 1
            has_prev = lookback < pos
            totals = self._scores[pieces] + np.where(
                has_prev, best_scores[prev_ends], 0
            )
            if self._merges:
                prev_pieces = np.where(has_prev, backpointers[prev_ends], NO_PIECE)
                totals[~self._may_follow(prev_pieces, pieces)] = -np.inf
            candidates = np.full(hashes.shape, -np.inf)
            candidates[0] = self._unknown_score + (
                best_scores[cursors - 1] if pos else 0
            )
            candidates.put(hits, totals)
            # Break ties in favour of the longest final piece.
            best_lookback = len(candidates) - 1 - candidates[::-1].argmax(axis=0)
            best_idx = best_lookback * n_words + np.arange(n_words)
            best_scores[cursors], backpointers[cursors] = (
                candidates.take(best_idx),
                ids[best_idx],
            )

    def _split_alone(self, word: np.ndarray) -> tuple[list[int], list[int]]:
        """Return one word's inclusive piece ends and ids; only the max step is not vectorised."""
        best_scores = [0.0] + [-np.inf] * len(word)
        backpointers = [NO_PIECE] * len(best_scores)
        lookbacks = [0] * len(best_scores)
        for start in range(0, len(word), _CHARACTERS_PER_CHUNK):
            for end, lookback, piece, score, masked in zip(*self._steps(word, start)):
                total = best_scores[end - lookback] + score
                if (
                    total >= best_scores[end + 1]
                    and not masked[lookbacks[end - lookback]]
                ):
                    best_scores[end + 1], backpointers[end + 1], lookbacks[end + 1] = (
                        total,
                        piece,
                        lookback,
                    )
        ends, pos = [], len(word)
        while pos:
            ends.append(pos - 1)
            pos -= lookbacks[pos] + 1
        return ends, [backpointers[end + 1] for end in ends]

    def _steps(self, word: np.ndarray, start: int) -> list[list]:
        """Return the candidate pieces ending in one chunk of a word, ordered by end, then length.

        Each has an end, lookback (length - 1), id, score and mask of invalid predecessor lookbacks.
        """
        overlap = min(start, 2 * self._longest)
        characters = word[start - overlap : start + _CHARACTERS_PER_CHUNK]
        ids = np.full((len(characters), self._longest), NO_PIECE)
        hashes = np.zeros(len(characters) + 1, np.uint64)
        for lookback in range(self._longest):
            hashes = _extend_hashes(hashes[:-1], characters[lookback:])
            ids[lookback:, lookback] = self._probe(hashes)
        ends, lookbacks = np.nonzero(
            (ids[overlap:] >= 0) | (np.arange(self._longest) == 0)
        )
        pieces = ids[overlap + ends, lookbacks]
        scores = np.where(pieces >= 0, self._scores[pieces], self._unknown_score)
        masked = np.zeros((len(pieces), self._longest), bool)
        if self._merges:
            prev_ends = overlap + ends - lookbacks - 1
            prev_pieces = np.where(prev_ends[:, None] >= 0, ids[prev_ends], NO_PIECE)
            is_candidate = (prev_pieces >= 0) | (np.arange(self._longest) == 0)
            edge, lookback = np.nonzero(is_candidate & (pieces[:, None] >= 0))
            masked[edge, lookback] = ~self._may_follow(
                prev_pieces[edge, lookback], pieces[edge]
            )
        return [
            part.tolist() for part in (start + ends, lookbacks, pieces, scores, masked)
        ]

    def _probe(self, hashes: np.ndarray) -> np.ndarray:
        """Look up piece ids by hash, scanning the sorted keys from the bucket of the top bits."""
        indices = self._directory.take(
            (hashes >> 64 - _DIRECTORY_BITS).view(np.int64)
        ).astype(int)
        keys = self._keys.take(indices)
        pending = np.flatnonzero(keys < hashes)
        while len(pending):
            indices[pending] += 1
            keys[pending] = self._keys.take(indices[pending])
            pending = pending[keys[pending] < hashes[pending]]
        return (self._key_ids.take(indices) + 1) * (keys == hashes) - 1

    def _may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Call `_stay_apart` through a fixed-size cache, since the same pairs recur often."""
        if self._verdicts is None:
            self._verdicts = np.full(1 << _CACHE_BITS, -1)
        pair_keys = (left + 1) * len(self._scores) + right
        slots = (pair_keys.view(np.uint64) * ODD_MULTIPLIER >> 64 - _CACHE_BITS).view(
            np.int64
        )
        entries = self._verdicts.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = 2 * pair_keys[misses] + self._stay_apart(
                left[misses], right[misses]
            )
            self._verdicts[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the BPE merges of two adjacent pieces and check none crosses their boundary."""
        priorities, heads, tails, is_reachable = self._merges
        powers = ODD_MULTIPLIER ** np.arange(self._longest + 1, dtype=np.uint64)
        is_compatible = is_reachable[right]
        pairs = np.flatnonzero(is_compatible & (left != NO_PIECE))
        left = left[pairs] * self._longest
        right = right[pairs] * self._longest
        while len(pairs):
            tail, head = tails.take(left), heads.take(right)
            merged_hashes = (
                self._hashes[tail] * powers[self._lengths[head]] + self._hashes[head]
            )
            cross_merge = self._probe(merged_hashes)
            cross_merge = np.where(
                cross_merge == NO_PIECE, -np.inf, self._scores[cross_merge]
            )
            left_score = priorities.take(left)
            right_score = priorities.take(right)
            crosses_boundary = (cross_merge > left_score) & (cross_merge >= right_score)
            is_compatible[pairs[crosses_boundary]] = False
            active = ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pairs = pairs[active]
            left = left[active]
            right = right[active]
        return is_compatible


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _extend_hashes(hashes: np.ndarray, characters: np.ndarray) -> np.ndarray:
    return (hashes + (characters + np.uint64(1))) * ODD_MULTIPLIER


def _build_merge_histories(
    pieces: Mapping[int, str], scores: np.ndarray, max_length: int
) -> tuple[np.ndarray, ...]:
    """Run BPE on each piece's characters, recording the merges and whether they yield that piece.

    Each step stores the priority of the next merge and the first and last symbols before it.
    """
    ids = {piece: piece_id for piece_id, piece in pieces.items()}
    priority_by_piece = dict(zip(ids, scores[list(ids.values())].tolist()))
    priorities = np.full((len(scores), max_length), -np.inf, np.float32)
    heads, tails = np.zeros((2, len(scores), max_length), np.int32)
    is_reachable = np.zeros(len(scores), bool)
    for piece_id, piece in pieces.items():
        symbols = list(piece)
        for step in range(len(piece)):
            heads[piece_id, step] = ids.get(symbols[0], NO_PIECE)
            tails[piece_id, step] = ids.get(symbols[-1], NO_PIECE)
            candidates = [
                priority_by_piece.get(a + b, -np.inf) for a, b in pairwise(symbols)
            ]
            if (max_priority := max(candidates, default=-np.inf)) == -np.inf:
                break
            priorities[piece_id, step], pos = max_priority, candidates.index(
                max_priority
            )
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        is_reachable[piece_id] = len(symbols) == 1
    return priorities, heads, tails, is_reachable
