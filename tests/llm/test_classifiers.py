"""Tests for the quality classifier and language identifier on held-out documents."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cinelake.llm.language_id import LanguageIdentifier
from cinelake.llm.quality_classifier import Network, QualityClassifier
from cinelake.llm.queries import document_languages, quality_scores
from cinelake.llm.word_field import WordCrf, _generate_spliced_batches
from cinelake.llm.words import Words
from cinelake.sources.frames import create_literal_df
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, to_sorted_rows, write_rows

LABEL_COLUMNS = {"doc_id": "bigint", "label": "int"}


def in_fold(doc_id, fold, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def make_bilingual_rows():
    rng = random.Random(0)
    return [
        (n, generate_text(rng, 60, lang), lang)
        for n, lang in enumerate(["qa", "qb"] * 30)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    return LanguageIdentifier.fit(
        documents(spark, make_bilingual_rows() + EDGE_CASE_ROWS)
    )


def test_predicts_held_out_quality(spark, sample):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample, "labels")
    }
    scored = quality_scores(spark, sample).collect()
    assert len(scored) == len(read_table_rows(sample, "documents"))
    assert all(row.held_out == in_fold(row.doc_id, 0, 5) for row in scored)
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in scored
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.85


def test_held_out_labels_do_not_leak(spark, tmp_path):
    def run_classifiers(folder, label, lang):
        rows = [dict(zip(COLUMNS, row)) for row in make_bilingual_rows()]
        labels = [
            {"doc_id": n, "quality": label if in_fold(n, 0, 5) else n % 2}
            for n in range(60)
        ]
        docs = [
            row | {"lang": lang} if in_fold(row["doc_id"], 2, 4) else row
            for row in rows
        ]
        write_rows(folder / "documents.parquet", docs, COLUMNS)
        write_rows(
            folder / "labels.parquet", labels, {"doc_id": "bigint", "quality": "int"}
        )
        return quality_scores(spark, folder), document_languages(spark, folder).drop(
            "segments"
        )

    for left, right in zip(
        run_classifiers(tmp_path / "a", 0, "qa"),
        run_classifiers(tmp_path / "b", 1, "zz"),
    ):
        assert_same_rows(left, right)


def test_temperature_scaling_calibrates_overfitted_network():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(26_000, 130))
    labels = (rng.random(26_000) < 1 / (1 + np.exp(-2 * features[:, 0]))).astype(float)
    network = Network.fit(features[:6000], labels[:6000], seed=0)
    scores = network.probabilities(features[6000:])
    held_out_labels = labels[6000:]
    assert network.temperature > 1.5
    for mask in (scores < 0.3, scores > 0.7):
        assert abs(scores[mask].mean() - held_out_labels[mask].mean()) < 0.04


def test_edge_case_rows_get_quality_scores(spark):
    docs = documents(spark, make_bilingual_rows() + EDGE_CASE_ROWS)
    labels = [
        *[(n, n % 2) for n in range(60)],
        (1, 1),
        (9001, 0),
        (9008, 1),
        (None, 1),
        (2, None),
    ]
    scored = (
        QualityClassifier.fit(docs, create_literal_df(spark, labels, LABEL_COLUMNS))
        .score(docs)
        .collect()
    )
    scores = dict(scored)
    assert len(scored) == 60 + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[9001] == scores[9002] == scores[9003]


def test_quality_score_defaults_to_half_without_labels(spark):
    classifier = QualityClassifier.fit(
        documents(spark, []), create_literal_df(spark, [], LABEL_COLUMNS)
    )
    assert classifier.score(documents(spark, [])).isEmpty()
    assert to_sorted_rows(classifier.score(documents(spark, [(1, "kota")]))) == [
        (1, 0.5)
    ]


def test_predicts_held_out_languages(spark, sample):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample, "documents")
    }
    predictions = document_languages(spark, sample).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == in_fold(row.doc_id, 2, 4) and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_segments_mixed_text_at_language_boundaries(spark, identifier):
    rng = random.Random(1)
    text = " ".join(
        generate_text(rng, n, lang) for n, lang in [(40, "qa"), (20, "qb"), (20, "qa")]
    )
    prediction = identifier.identify(documents(spark, [(1, text)])).first()
    assert (prediction.lang_pred, prediction.score) == (
        "qa",
        pytest.approx(0.75, abs=0.02),
    )
    assert prediction.segments == [("qa", 0, 40), ("qb", 40, 20), ("qa", 60, 20)]


def test_texts_without_letters_are_undetermined(spark, identifier):
    predictions = identifier.identify(documents(spark, EDGE_CASE_ROWS)).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        if row.doc_id in (9001, 9002, 9003, 9004):
            assert row[1:] == ("und", 0.0, [])
        else:
            assert row.lang_pred in ("qa", "qb") and row.segments


def test_text_in_unseen_script_is_not_recognised(spark, identifier):
    docs = documents(
        spark, [(1, "ломи тара нуко"), (2, "kota ломи tika noma"), (3, "ka ло ми та")]
    )
    assert to_sorted_rows(identifier.keep_recognised(docs).select("doc_id")) == [(2,)]


@pytest.mark.parametrize("n_words_before", [0, 5000])
def test_learns_rare_secondary_script(spark, n_words_before):
    rng = random.Random(0)
    rare_text = "ломи тара нуко мира лота кино " * 5
    rows = [
        (n, generate_text(rng, 20, lang), lang)
        for n, lang in enumerate(["qa", "qb"] * 1000)
    ]
    rows.append((2000, f"{generate_text(rng, n_words_before, 'qb')} {rare_text}", "qb"))
    model = LanguageIdentifier.fit(documents(spark, rows), per_language=20)
    docs = documents(spark, [(1, "тара кино ломи"), (2, "λομι ταρα νυκο")])
    assert to_sorted_rows(model.keep_recognised(docs).select("doc_id")) == [(1,)]
    assert model.identify(docs).filter("doc_id = 1").first().lang_pred == "qb"


def test_crf_trains_on_every_part_of_large_sample():
    rare_words = [chr(0x4E00 + n) for n in range(100)]
    labels = np.tile([0] * 9999 + [1], 100)
    words = Words(pa.array(["a " * 9999 + word for word in rare_words]))
    crf = WordCrf.fit(words, labels, n_labels=2, seed=0)
    _, features, _ = crf._features(Words(pa.array(rare_words)))
    assert np.mean(crf.weights[1, features] != 0) == 1


@pytest.mark.parametrize("n_words", [1, 3999, 250_001])
def test_each_epoch_reads_every_word(n_words):
    indices = np.concatenate(
        list(_generate_spliced_batches(n_words, 3, np.random.default_rng(0))), axis=None
    )
    assert np.bincount(indices, minlength=n_words).min() >= 3


def test_language_is_undetermined_without_training_data(spark):
    untrained_model = LanguageIdentifier.fit(documents(spark, []))
    assert untrained_model.identify(documents(spark, [])).isEmpty()
    docs = documents(spark, [(1, "kota"), (2, None), (3, "7")])
    assert to_sorted_rows(untrained_model.identify(docs)) == [
        (n, "und", 0.0, []) for n in (1, 2, 3)
    ]
    assert to_sorted_rows(untrained_model.keep_recognised(docs).select("doc_id")) == [
        (1,)
    ]
