"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from cinelake.llm.components import find_connected_components
from cinelake.llm.jaccard_join import JaccardJoin
from cinelake.llm.queries import near_copy_components
from cinelake.sources.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_texts,
)
from tests.support import assert_same_rows


def expected_components(texts, gram_words, threshold):
    shingle_sets = {
        doc_id: brute_force.shingles(text, gram_words) for doc_id, text in texts.items()
    }
    component_ids = brute_force.components(
        shingle_sets, brute_force.find_jaccard_pairs(shingle_sets, threshold)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in shingle_sets
    ]


def make_near_duplicate_texts():
    """Build near-duplicates above and below each threshold, an edit chain and very short texts."""
    rng, texts = random.Random(0), []
    for length in (25, 60, 150):
        original = generate_text(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randrange(4)) for _ in range(15)
        ]
        texts += [original.upper(), " ".join(original.split()[length // 10 :])]
    for _ in range(20):
        texts.append(replace_random_words(rng, texts[-1], 2))
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(50)]
    texts += ["É a b", "é a b", f"{LONG_TEXT} and more"]
    rng.shuffle(texts)
    return [*enumerate(texts, start=-5), *EDGE_CASE_ROWS]


def test_sample_components_match_brute_force(spark, sample):
    actual_df = near_copy_components(spark, sample).drop("class_id")
    assert_same_rows(actual_df, expected_components(read_sample_texts(sample), 3, 0.9))


@pytest.mark.parametrize(
    "gram_words, threshold, counter_bits", [(5, 0.8, 12), (3, 0.9, 1)]
)
def test_links_and_components_match_brute_force(
    spark, as_if_large, gram_words, threshold, counter_bits
):
    rows = make_near_duplicate_texts()
    texts = {row[0]: row[1] for row in rows if row[0] is not None}
    join = JaccardJoin(documents(spark, rows), gram_words, threshold, counter_bits)
    expected = expected_components(texts, gram_words, threshold)
    assert_same_rows(join.components().drop("class_id"), expected)

    shingle_sets = {
        doc_id: brute_force.shingles(texts[doc_id], gram_words)
        for doc_id in sorted(texts)
    }
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in reversed(shingle_sets.items())
        if shingles
    }
    classes = [
        (doc_id, canonical_ids.get(shingles, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]
    assert_same_rows(join.members().drop("n_shingles"), classes)
    links = brute_force.find_jaccard_pairs(
        {key: shingle_sets[key] for key in canonical_ids.values()}, threshold
    )
    assert_same_rows(
        join.links().drop("similarity"), [(*pair, n) for pair, n in links.items()]
    )


def test_connects_large_component_without_verifying_all_pairs(spark, monkeypatch):
    rng = random.Random(1)
    verified_pairs = []
    original_verify = JaccardJoin._verified

    def verify_and_record(join, candidates_df):
        verified_df = original_verify(join, candidates_df)
        verified_pairs.extend((row.a, row.b) for row in verified_df.collect())
        return verified_df

    monkeypatch.setattr(JaccardJoin, "_verified", verify_and_record)
    original = generate_text(rng, 200)
    docs_df = documents(
        spark,
        [(doc_id, replace_random_words(rng, original, 1)) for doc_id in range(1000)],
    )
    assert_same_rows(
        JaccardJoin(docs_df).components().groupBy("component_id").count(), [(0, 1000)]
    )
    assert len(verified_pairs) == len(set(verified_pairs)) < 30 * 1000


def test_components_are_merged_across_tasks(spark):
    rng = random.Random(0)
    chain = [(n, n + 1) for n in range(150)]
    star = [(-1, -n) for n in range(2, 100)]
    edges = chain + star + [tuple(rng.sample(range(200, 400), 2)) for _ in range(110)]
    edges_df = create_literal_df(spark, edges, {"a": "bigint", "b": "bigint"})
    component_ids = dict(find_connected_components(edges_df, task_links=60).collect())
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert component_ids.keys() == expected.keys()
    assert all(
        expected[component_id] == expected[node]
        for node, component_id in component_ids.items()
    )
    assert len(set(component_ids.values())) == len(set(expected.values()))


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
