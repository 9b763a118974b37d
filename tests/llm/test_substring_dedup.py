"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from cinelake.llm import duckdb_sql
from cinelake.llm.queries import repeated_passages
from cinelake.llm.substring_dedup import remove_repeated_passages
from tests.llm.brute_force import find_repeated_word_positions, split_words
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    query_documents,
)
from tests.support import assert_same_rows


def make_texts_with_repeats():
    """Build rows with passages repeated both across and within documents."""
    rng = random.Random(0)
    passages = [generate_text(rng, length) for length in (7, 12, 19, 20, 21, 45, 80)]
    fragments = [
        *passages,
        *[replace_random_words(rng, passage, 1) for passage in passages * 2],
    ]
    texts = [
        "\n".join([generate_text(rng, rng.randrange(4)), *rng.choices(fragments, k=3)])
        for _ in range(60)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=90)) for _ in range(6)]
    texts += [
        "la " * 20,
        "lo " * 21,
        "li lu " * 300,
        passages[-1].upper(),
        LONG_TEXT[-4000:],
    ]
    rng.shuffle(texts)
    return [*enumerate(texts, start=-9), *EDGE_CASE_ROWS, (None, passages[-1])]


def test_sample_matches_reference_query(spark, sample):
    expected = query_documents(sample, duckdb_sql.REPEATED_PASSAGES)
    assert_same_rows(repeated_passages(spark, sample), expected)


@pytest.mark.parametrize("min_words", [20, 4])
def test_finds_all_repeats_with_small_shards(spark, as_if_large, min_words):
    rows = make_texts_with_repeats()
    repeats = find_repeated_word_positions(
        {row[0]: row[1] for row in rows if row[0] is not None}, min_words
    )
    expected = []
    for doc_id, text, *_ in rows:
        retained_words = [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in repeats[doc_id]
        ]
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                len(repeats[doc_id]),
                " ".join(retained_words),
            )
        )

    actual = remove_repeated_passages(
        documents(spark, rows), min_words, shard_words=1500
    ).collect()
    assert_same_rows([(*row[:3], row.text) for row in actual], expected)
    for row in actual:
        removed_positions = [
            pos for start, length in row.removed for pos in range(start, start + length)
        ]
        assert removed_positions == sorted(repeats[row.doc_id])


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
