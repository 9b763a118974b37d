"""Tests for the corpus pipeline end to end, and for each stage on edge-case and empty input."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import write_rows

STAGES = dict(corpus_pipeline.STAGES)
EDGE_CASE_IDS = Counter(row[0] for row in EDGE_CASE_ROWS)
RETAINED_EDGE_CASE_IDS = {
    "language_id": EDGE_CASE_IDS - Counter([9001, 9002, 9003, 9004]),
    "exact_dedup": EDGE_CASE_IDS - Counter([9001, 9008]),
    "jaccard_join": EDGE_CASE_IDS,
    "sentencepiece": EDGE_CASE_IDS,
}


def test_pipeline_drops_duplicates_and_noise_then_mixes_and_tokenizes(spark, tmp_path):
    rng = random.Random(0)
    metadata = [("qa", "books"), ("qb", "web")] * 20
    rows = [
        (doc_id, generate_text(rng, 200, meta[0]), *meta)
        for doc_id, meta in enumerate(metadata)
    ]
    rows += [
        (100, rows[0][1], "qa", "books"),
        (101, replace_random_words(rng, rows[2][1], 2), "qa", "books"),
    ]
    rows += [(102, "1 2 3", "qa", "books"), (103, None, None, None)]
    write_rows(
        tmp_path / "documents.parquet",
        [dict(zip(COLUMNS, row)) for row in rows],
        COLUMNS,
    )

    tokenized_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    books_twice_and_web_once = [100, *range(2, 40, 2)] * 2 + list(range(1, 40, 2))
    assert Counter(row.doc_id for row in tokenized_rows) == Counter(
        books_twice_and_web_once
    )
    assert all(
        row.lossless and row.n_tokens == len(row.ids) > 200 for row in tokenized_rows
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path, name):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = STAGES[name](spark, docs_df, str(tmp_path))
    rows = result_df.collect()
    assert len(result_df.collect()) == len(rows)
    if name in RETAINED_EDGE_CASE_IDS:
        assert Counter(row.doc_id for row in rows) == RETAINED_EDGE_CASE_IDS[name]
    if name != "sentencepiece":
        assert result_df.dtypes == docs_df.dtypes
        assert rows and set(rows) <= set(docs_df.collect())


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, tmp_path, name):
    assert STAGES[name](spark, documents(spark, []), str(tmp_path)).isEmpty()
