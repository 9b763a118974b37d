"""Tests for streaming exact deduplication across batches, restarts and hash collisions."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.errors import StreamingQueryException

from cinelake.llm import duckdb_sql
from cinelake.llm.exact_dedup import ExactDeduplicator
from cinelake.llm.queries import exact_copies
from tests.llm.corpus import COLUMNS, LONG_TEXT, EDGE_CASE_ROWS, query_documents
from tests.support import assert_same_rows, write_rows


def expected_decisions(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, sha256(text.encode()).hexdigest()


def write_documents(path, rows):
    write_rows(path, [dict(zip(COLUMNS, row)) for row in rows], COLUMNS)


def test_sample_matches_duckdb_reference(spark, sample):
    assert_same_rows(
        exact_copies(spark, sample),
        query_documents(sample, duckdb_sql.EXACT_DUPLICATES),
    )


def test_recovers_state_after_restart_and_resolves_hash_collisions(
    spark, tmp_path, as_if_large, fail_publishing
):
    rng = random.Random(0)
    source = tmp_path / "100% docs"
    rows = [(doc_id, f"text {rng.randrange(400)}") for doc_id in range(900)]
    rows += [
        *EDGE_CASE_ROWS,
        (-1, LONG_TEXT),
        (-2, "Kota"),
        (-3, "kota "),
        (None, "kota"),
    ]
    rng.shuffle(rows)

    def run_dedup():
        return ExactDeduplicator(
            spark, source, tmp_path / "state", digest_bytes=1
        ).catch_up(1)

    write_documents(source / "first [1].parquet", rows[:300])
    assert_same_rows(
        run_dedup().decisions().drop("locator"), expected_decisions(rows[:300])
    )
    write_documents(source / "a-later-one.parquet", rows[300:600])
    write_documents(source / "nested/last.parquet", rows[600:])
    fail_publishing("ledger/batch-2")
    with pytest.raises(StreamingQueryException):
        run_dedup()
    assert_same_rows(run_dedup().decisions().drop("locator"), expected_decisions(rows))


def test_empty_folder_produces_no_decisions(spark, tmp_path):
    assert ExactDeduplicator(spark, tmp_path).catch_up().decisions().isEmpty()
