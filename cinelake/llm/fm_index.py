"""A compressed FM-index that each task builds over one shard's words, with vectorized search.

The text is stored only as its Burrows-Wheeler transform in a wavelet tree (Ferragina and Manzini,
2000; Grossi, Gupta and Vitter, 2003). Matching statistics come from backward search that falls back
to the enclosing LCP interval on a mismatch (Ohlebusch, Gog and Kügel, 2010).
"""

from __future__ import annotations

import numpy as np

from cinelake.llm.words import expand_counts, counts_to_offsets

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
_SAMPLE_PERIOD = 16
# A query is split into about this many lanes, each at least `depth` long, searched in lockstep.
_LANES = 4096


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones = counts_to_offsets(np.bitwise_count(self._words)).astype(np.uint32)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        masked_words = self._words.take(word_idx) & _LOW_BITS.take(positions & 63)
        return np.add(
            self._ones.take(word_idx), np.bitwise_count(masked_words), dtype=np.int64
        )

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words.take(positions >> 6).view(np.int64) >> (positions & 63)
        ) & 1 == 1


class WaveletTree:
    """A wavelet tree over a sequence in which every symbol from 0 to n - 1 occurs, with n >= 2.

    Nodes are balanced by symbol frequency, not alphabet size, so frequent symbols have short paths
    and the size in bits is close to the sequence's entropy. All nodes share one bit vector.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        offsets = counts_to_offsets(np.bincount(symbols))
        self.n_symbols = len(offsets) - 1
        low = np.array([0])
        high = np.array([self.n_symbols])
        levels, bits = [], []
        while len(low):
            sizes = offsets[high] - offsets[low]
            split = np.clip(
                np.searchsorted(offsets, offsets[low] + sizes // 2), low + 1, high - 1
            )
            levels.append((low, split, high))
            is_right = symbols >= np.repeat(split.astype(symbols.dtype), sizes)
            bits.append(is_right)
            # The next level lists all left children first and omits leaves.
            low = np.concatenate([low, split])
            high = np.concatenate([split, high])
            is_internal = high - low > 1
            symbols = np.concatenate(
                [symbols.compress(~is_right), symbols.compress(is_right)]
            )
            symbols = symbols[np.repeat(is_internal, offsets[high] - offsets[low])]
            low, high = low[is_internal], high[is_internal]

        self._bits = BitVector(np.concatenate(bits))
        low, self._split, high = (np.concatenate(arrays) for arrays in zip(*levels))
        starts = counts_to_offsets(offsets[high] - offsets[low])
        self.n_bits = int(starts[-1])
        self._child = np.full((len(low), 2), -1)
        level_start = 0
        for level_low, split, level_high in levels:
            side, node = np.nonzero([split - level_low > 1, level_high - split > 1])
            self._child[level_start + node, side] = (
                level_start + len(split) + np.arange(len(node))
            )
            level_start += len(split)
        # Shifts map a rank in the shared bit vector to a position in the child or in sorted order.
        start_ranks = self._bits.rank(starts[:-1])
        leaf_offsets = offsets[np.column_stack([low, self._split])]
        self._shift = np.where(self._child < 0, leaf_offsets, starts[self._child])
        self._shift -= np.column_stack([starts[:-1] - start_ranks, start_ranks])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: count all smaller symbols plus equal ones before each position.

        `positions` has one column per symbol. `symbols` defaults to the symbols at those positions.
        """
        sorted_positions = np.empty_like(positions)
        columns = np.arange(positions.shape[1])
        nodes = np.zeros(len(columns), np.int64)
        while len(columns):
            if symbols is None:
                is_right = self._bits.get(positions[0])
            else:
                is_right = symbols.take(columns) >= self._split.take(nodes)
            branches = 2 * nodes + is_right
            rank0 = positions - self._bits.rank(positions)
            positions = (
                rank0 + is_right * (positions - 2 * rank0) + self._shift.take(branches)
            )
            nodes = self._child.take(branches)
            if len(finished := (nodes < 0).nonzero()[0]):
                sorted_positions[:, columns.take(finished)] = positions.take(
                    finished, axis=1
                )
                active = (nodes >= 0).nonzero()[0]
                columns = columns.take(active)
                nodes = nodes.take(active)
                positions = positions.take(active, axis=1)
        return sorted_positions


class FmIndex:
    """An FM-index of `text` for matches of up to `depth` symbols.

    Symbol 0 terminates each document in the text, and all symbols up to the largest must occur.
    """

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._size, self._depth = len(text), depth
        sa = suffix_array(text)
        bwt = text[sa - 1]
        self._tree = WaveletTree(bwt)
        is_sampled = (sa % _SAMPLE_PERIOD == 0) | (bwt == 0)
        self._sampled = BitVector(is_sampled)
        self._samples = sa[is_sampled]

        # Build the longest common prefix (LCP) array, capped at `depth`, and the LCP intervals.
        self._shared = np.zeros(len(text) + 1, np.min_scalar_type(depth))
        rows = np.arange(1, len(text))
        for length in range(depth):
            prev_symbols = text[sa[rows - 1] + length]
            symbols = text[sa[rows] + length]
            rows = rows[(prev_symbols == symbols) & (symbols != 0)]
            self._shared[rows] = length + 1
        keys, stops, first_positions = [], [], []
        rows = np.flatnonzero(self._shared)
        for length in range(1, depth + 1):
            rows = rows[self._shared[rows] >= length]
            starts = np.flatnonzero(np.diff(rows, prepend=-1) > 1)
            is_branching = np.minimum.reduceat(self._shared[rows], starts) == length
            keys.append((length * len(text) + rows[starts] - 1)[is_branching])
            stops.append(
                (rows[starts] + np.diff(starts, append=len(rows)))[is_branching]
            )
            min_positions = np.minimum(
                np.minimum.reduceat(sa[rows], starts), sa[rows[starts] - 1]
            )
            first_positions.append(min_positions[is_branching])
        self._interval_keys = np.concatenate([[0], *keys])
        self._interval_stops = np.concatenate([[len(text)], *stops]).astype(np.int32)
        self._interval_firsts = np.concatenate([[0], *first_positions]).astype(np.int32)

    def matching_statistics(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the longest match starting at each query position, up to `depth`.

        Also returns the first text position of each full-depth match, or -1 for shorter matches.
        Symbol 0 and symbols absent from the text never match.
        """
        lengths, rows, counts, continued = self._search(query)
        first_pos = np.full(len(query), -1)
        repeated = np.flatnonzero((lengths == self._depth) & (counts > 1))
        first_pos[repeated] = self._interval_firsts[
            self._interval(rows[repeated], self._depth)
        ]
        # A match extending a unique match starts just before it, so locate only the last of a run.
        unique = (lengths == self._depth) & (counts == 1)
        ends = np.flatnonzero(unique & ~(continued & np.append(unique[1:], False)))
        unique = np.flatnonzero(unique)
        first_pos[unique] = (
            unique + (self._locate(rows[ends]) - ends)[np.searchsorted(ends, unique)]
        )
        return lengths, first_pos

    def _search(self, query: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each match's length, first row, row count, and whether it extends a full match."""
        lengths, rows, counts = np.zeros((3, len(query)), np.int64)
        continued = np.zeros(len(query), bool)
        in_vocab = (query > 0) & (query < self._tree.n_symbols)
        lane_length = max(len(query) // _LANES, self._depth)
        start = np.arange(0, len(query), lane_length)
        pos = np.minimum(start + lane_length + self._depth, len(query)) - 1
        low, high, length = (
            np.zeros_like(pos),
            np.full_like(pos, self._size),
            np.zeros_like(pos),
        )
        while len(pos):
            new_low, new_high = self._tree.sorted_place(
                np.stack([low, high]), query[pos]
            )
            extended = in_vocab[pos] & (new_low < new_high)
            fallback_length = (
                np.maximum(self._shared[low], self._shared[high]) * in_vocab[pos]
            )
            was_full_depth = extended & (length == self._depth)
            length = np.where(
                extended, np.minimum(length + 1, self._depth), fallback_length
            )
            low, high = np.where(extended, new_low, low), np.where(
                extended, new_high, high
            )
            # A match truncated at its end may occur in more rows, so widen its interval.
            to_widen = np.flatnonzero(
                np.maximum(self._shared[low], self._shared[high]) >= length
            )
            interval = self._interval(low[to_widen], length[to_widen])
            low[to_widen] = self._interval_keys[interval] % self._size
            high[to_widen] = self._interval_stops[interval]

            hits = np.flatnonzero(extended & (pos < start + lane_length))
            idx = pos[hits]
            lengths[idx], rows[idx], continued[idx] = (
                length[hits],
                low[hits],
                was_full_depth[hits],
            )
            counts[idx] = high[hits] - low[hits]
            pos -= extended | ~in_vocab[pos]
            active = pos >= start
            start, pos, low, high, length = (
                arr[active] for arr in (start, pos, low, high, length)
            )
        return lengths, rows, counts, continued

    def _interval(self, rows: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return the index of the LCP interval around each row that shares `length` symbols."""
        return (
            np.searchsorted(
                self._interval_keys, length * self._size + rows, side="right"
            )
            - 1
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping back to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            hit = self._sampled.get(rows)
            positions[pending[hit]] = (
                self._samples[self._sampled.rank(rows[hit])] + steps
            )
            rows = self._tree.sorted_place(rows[None, ~hit])[0]
            pending, steps = pending[~hit], steps + 1
        return positions


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are tied."""
    ranks = np.append(counts_to_offsets(np.bincount(text))[text] + 1, 0)
    sa = np.arange(len(text))
    tied = np.arange(len(text))
    prefix_length = 1
    while len(tied):
        suffixes = sa[tied]
        keys = ranks[suffixes] * len(ranks) + ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        sort_order = np.argsort(keys)
        sa[tied] = suffixes = suffixes[sort_order]
        group_starts = np.flatnonzero(np.diff(keys[sort_order], prepend=-1))
        sizes = np.diff(group_starts, append=len(tied))
        ranks[suffixes] = np.repeat(tied[group_starts] + 1, sizes)
        group, offset = expand_counts(sizes * (sizes > 1))
        tied = tied[group_starts[group] + offset]
        prefix_length = 2 * prefix_length
    return sa
