"""The numpy code that runs inside tasks, against its definitions."""

from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cinelake.llm.fm_index import FmIndex, WaveletTree, suffix_array
from cinelake.llm.jaccard_join import overlap_if_similar
from cinelake.llm.word_field import forward_backward
from cinelake.llm.words import Words, chunk_batches
from tests.llm.brute_force import split_words

property_test_settings = settings(max_examples=200, deadline=None, derandomize=True)
small_alphabet_lists = st.lists(st.integers(0, 3), max_size=60)


@property_test_settings
@given(st.lists(st.none() | st.text("ab\0é😀\x85\xa0 \t\n\v", max_size=40), max_size=6))
def test_words_are_found_and_only_equal_ones_share_a_hash(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.spellings().to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_chunks_keep_every_row_and_give_a_long_text_no_followers():
    texts = ["a" * 500, None, "b" * 5000, "", "c" * 500]
    parts = [
        part["text"].to_pylist()
        for part in chunk_batches([pa.record_batch({"text": texts})], 1000)
    ]
    assert parts == [texts[:3], texts[3:]]


@property_test_settings
@given(small_alphabet_lists)
def test_suffixes_are_sorted(symbols):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@property_test_settings
@given(
    small_alphabet_lists,
    st.lists(st.integers(0, 4), min_size=1, max_size=40),
    st.integers(1, 6),
)
def test_matching_statistics_and_first_places(symbols, other, depth):
    text = np.unique([1, *symbols, 0], return_inverse=True)[1].tolist()
    query = [*other, *text]

    def match(start, place):
        pairs = zip(query[start : start + depth], text[place:])
        return next((n for n, (a, b) in enumerate([*pairs, (0, 0)]) if a != b or not a))

    matches = [
        [match(start, place) for place in range(len(text))]
        for start in range(len(query))
    ]
    lengths, firsts = FmIndex(np.array(text), depth).matching_statistics(
        np.array(query)
    )
    assert lengths.tolist() == [max(row) for row in matches]
    assert firsts.tolist() == [
        row.index(depth) if depth in row else -1 for row in matches
    ]


def test_the_wavelet_tree_takes_about_the_entropy():
    symbols = np.unique(
        np.random.default_rng(0).zipf(1.3, 50_000), return_inverse=True
    )[1]
    shares = np.bincount(symbols) / len(symbols)
    bits_per_symbol = WaveletTree(symbols).n_bits / len(symbols)
    assert bits_per_symbol < -(shares @ np.log2(shares)) + 1 < np.log2(len(shares)) - 3


@property_test_settings
@given(
    *[st.sets(st.integers(0, 50), min_size=1)] * 2,
    st.sampled_from(["0.2", "0.5", "0.9", "1"]),
)
def test_the_suffix_filter_loses_no_pair(a, b, threshold):
    for x, y in ((a, b), (a, a | b), (a | b, b)):
        expected = (
            len(x & y) if len(x & y) >= Fraction(threshold) * len(x | y) else None
        )
        sets = (np.array(sorted(members), np.uint64) for members in (x, y))
        assert overlap_if_similar(*sets, Fraction(threshold)) == expected


def test_forward_backward_equals_the_sum_over_all_labellings():
    random = np.random.default_rng(0)
    lengths = np.array([2, 0, 5, 1, 5])
    evidence = random.random((lengths.sum(), 3))
    moves = random.random((3, 3))
    marginals = np.zeros_like(evidence)
    expected_moves = np.zeros_like(moves)
    start = 0
    for length in lengths[lengths > 0]:
        words = np.arange(start, start + length)
        paths = np.array(list(product(range(3), repeat=length)))
        weights = evidence[words, paths].prod(1) * moves[
            paths[:, :-1], paths[:, 1:]
        ].prod(1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[words, path] += probability
            np.add.at(expected_moves, (path[:-1], path[1:]), probability)
        start += length
    found = forward_backward(evidence, moves, lengths, count_moves=True)
    assert np.allclose(found[0], marginals) and np.allclose(found[1], expected_moves)
