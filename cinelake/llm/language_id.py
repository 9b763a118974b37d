"""Word-level language identification with support for code-switched text.

A conditional random field (CRF) labels each word. Training documents have one language label each,
so code-switched examples are synthesised by concatenating spans of their words. Prediction does not
require a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cinelake.llm.steps import (
    Batches,
    with_step_session,
    broadcast_model,
    select_and_repartition,
    store,
)
from cinelake.llm.word_field import WordCrf
from cinelake.llm.words import (
    Words,
    chunk_batches,
    expand_counts,
    lists,
    chunk_bounds,
    text_bytes,
)
from cinelake.sources.scratch import temporary_scratch

UNDETERMINED = "und"

_NOT_LETTERS = bytes(byte for byte in range(0x80) if not chr(byte).isalpha())
# Size budget per prediction chunk: bytes of text multiplied by the number of languages.
_CHUNK_BUDGET = 6 << 20

_COLUMNS = (
    "doc_id bigint, lang_pred string, score double, "
    "segments array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model: a CRF and its languages, sorted by name.

    `scripts` is a mask of the scripts seen in any labelled text. A word's script is approximated by
    its first byte, which corresponds to a Unicode range.
    """

    languages: tuple[str, ...]
    scripts: np.ndarray
    field: WordCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        per_language: int = 500,
        max_examples: int = 50_000,
        passage_chars: int = 600,
        seed: int = 0,
        epochs: int = 1,
    ) -> LanguageIdentifier:
        """Train on `docs` (doc_id, text, lang), ignoring rows with a null in any of these columns.

        Training uses a bounded, seeded sample stratified by language and script: one passage of
        `passage_chars` characters from each of about `per_language` documents per stratum, and at
        most `max_examples` passages in total. Scripts are collected from all labelled texts, so
        rare scripts are covered too. Duplicate rows do not change the sampled passages.

        Training makes `epochs` passes over the sample, or more if the sample is small.
        """
        with temporary_scratch():
            doc_scripts = store(_get_document_scripts(docs))
            scripts = np.isin(
                np.arange(256), doc_scripts.select("script").distinct().toArrow()[0]
            )
            passages = _sample_passages(
                docs, doc_scripts, per_language, max_examples, passage_chars, seed
            )
        languages, codes = np.unique(passages["lang"].to_numpy(), return_inverse=True)
        words = _tokenize_letters(passages["text"].combine_chunks())
        labels = np.repeat(codes, words.counts)
        crf = WordCrf.fit(words, labels, max(len(languages), 1), seed, epochs)
        return cls(tuple(languages), scripts, crf)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` with the languages predicted for its full `text`.

        `segments` holds the spans of consecutive words in the same language. `lang_pred` is the
        language with the highest expected word count (ties go to the first by name), and `score` is
        its share of the words. Words in an unseen script do not count towards any language. Texts
        that are null or have no letters get `und`, a score of 0 and no segments, as do all texts if
        the model has no languages. Null and duplicate ids are passed through, and extra columns are
        ignored.
        """
        languages, scripts = self.languages, self.scripts
        broadcast_crf = broadcast_model(docs.sparkSession, self.field)

        def predict_batches(batches: Batches) -> Batches:
            for chunk in _chunk_by_length(batches, len(languages)):
                results = _predict_languages(
                    chunk["text"], broadcast_crf.value, languages, scripts
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], **results})

        texts = select_and_repartition(docs, F.col("doc_id").cast("bigint"), "text")
        return texts.mapInArrow(predict_batches, _COLUMNS)

    def keep_recognised(self, docs: DataFrame, min_score: float = 0.4) -> DataFrame:
        """Keep rows where one language accounts for at least `min_score` of the words.

        All columns are preserved. Texts that are null or have no letters are always dropped. If the
        model has no languages, all other rows are kept.
        """
        languages, scripts = self.languages, self.scripts
        broadcast_crf = broadcast_model(docs.sparkSession, self.field)

        def filter_batches(batches: Batches) -> Batches:
            for chunk in _chunk_by_length(batches, len(languages)):
                scores = _predict_languages(
                    chunk["text"], broadcast_crf.value, languages, scripts
                )["score"]
                yield chunk.filter(pa.array(scores >= min_score))

        docs_with_letters = select_and_repartition(docs, "*").filter(
            F.col("text").rlike(r"\p{L}")
        )
        return (
            docs_with_letters.mapInArrow(filter_batches, docs.schema)
            if languages
            else docs_with_letters
        )


def _chunk_by_length(batches: Batches, n_languages: int) -> Batches:
    """Split each batch into chunks of texts with similar lengths.

    Texts are processed in lockstep, word by word, so the longest determines a chunk's step count.
    """
    n_bytes = _CHUNK_BUDGET // max(n_languages, 4)
    for batch in batches:
        sizes = text_bytes(batch)
        sorted_idx = np.argsort(sizes, kind="stable")
        for start, stop in chunk_bounds(sizes[sorted_idx], n_bytes):
            yield batch.take(sorted_idx[start:stop])


def _predict_languages(
    texts: pa.Array, crf: WordCrf, languages: tuple[str, ...], scripts: np.ndarray
) -> dict:
    words = _tokenize_letters(
        pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    )
    marginals = crf.marginals(words)

    names = pa.array([*languages, UNDETERMINED])
    is_scorable = (words.counts > 0) & bool(languages)
    masked_marginals = marginals * scripts.take(_detect_scripts(words))[:, None]
    expected_counts = np.add.reduceat(
        masked_marginals, words.first[:-1][is_scorable], dtype=np.float64
    )
    predictions = np.full(len(texts), len(names) - 1)
    scores = np.zeros(len(texts))
    predictions[is_scorable] = expected_counts.argmax(axis=1)
    scores[is_scorable] = np.minimum(
        expected_counts.max(axis=1) / words.counts[is_scorable], 1
    )

    labels = marginals.argmax(axis=1)
    starts = np.union1d(
        words.first[:-1][is_scorable], np.flatnonzero(np.diff(labels)) + 1
    )
    text_idx = np.searchsorted(words.first, starts, side="right") - 1
    fields = [names.take(labels[starts]), starts - words.first[text_idx]]
    fields.append(np.diff(starts, append=len(words)))
    segments = pa.StructArray.from_arrays(fields, ["lang", "first_word", "n_words"])
    segments = lists(segments, np.bincount(text_idx, minlength=len(texts)))
    return {"lang_pred": names.take(predictions), "score": scores, "segments": segments}


def _tokenize_letters(texts: pa.Array) -> Words:
    return Words(pc.utf8_lower(texts), _NOT_LETTERS)


def _detect_scripts(words: Words) -> np.ndarray:
    """Return each word's script id: its first byte, with all ASCII bytes mapped to one value."""
    return np.maximum(words.data.take(words.starts), 0x7F)


def _get_document_scripts(docs: DataFrame) -> DataFrame:
    """Return a (doc_id, lang, script) row per script in each labelled text that has a letter."""

    def extract_scripts(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            words = _tokenize_letters(chunk["text"])
            has_script = np.zeros((len(chunk), 256), bool)
            has_script[expand_counts(words.counts)[0], _detect_scripts(words)] = True
            rows, scripts = np.nonzero(has_script)
            yield chunk.drop_columns("text").take(rows).append_column(
                "script", pa.array(scripts)
            )

    labelled = select_and_repartition(docs, "doc_id", "lang", "text").dropna()
    schema = StructType(
        [*labelled.drop("text").schema, StructField("script", LongType())]
    )
    return labelled.filter(F.col("text").rlike(r"\p{L}")).mapInArrow(
        extract_scripts, schema
    )


def _sample_passages(
    docs: DataFrame,
    doc_scripts: DataFrame,
    per_script: int,
    max_examples: int,
    n_chars: int,
    seed: int,
) -> pa.Table:
    sample_hash = F.xxhash64("doc_id", F.lit(seed))
    strata = (
        doc_scripts.groupBy("lang", "script")
        .agg(F.count("*").alias("count"), F.min(sample_hash).alias("least"))
        .orderBy(F.desc("count"), "lang", "script")
        .limit(max_examples)
    )
    # Estimate each document's rank in a random ordering of its (lang, script) stratum without
    # sorting. The lowest hash gets rank 0, so every stratum is sampled.
    expected_rank = (sample_hash / 2.0**64 - F.col("least") / 2.0**64) * F.col("count")
    sampled_ids = (
        doc_scripts.join(F.broadcast(strata), ["lang", "script"])
        .filter(expected_rank <= per_script)
        .orderBy(expected_rank, "lang", "script")
        .limit(max_examples)
        .groupBy("doc_id", "lang")
        .agg(F.collect_set("script").alias("scripts"))
    )

    def extract_passages(batches: Batches) -> Batches:
        for chunk in chunk_batches(batches):
            rows = chunk.select(["text", "start", "script"]).to_pylist()
            passages = pa.array(
                [_extract_passage(**row, n_chars=n_chars) for row in rows], pa.string()
            )
            yield chunk.drop_columns("text").append_column("text", passages)

    start = F.pmod(
        sample_hash, F.greatest(F.length("text") - n_chars + 1, F.lit(1))
    ).alias("start")
    sampled_docs = (
        docs.select("doc_id", "lang", "text")
        .join(F.broadcast(sampled_ids), ["doc_id", "lang"])
        .select("doc_id", "lang", start, F.explode("scripts").alias("script"), "text")
        .dropna()
    )
    passages = (
        sampled_docs.mapInArrow(extract_passages, sampled_docs.schema)
        .filter(F.col("text").rlike(r"\p{L}"))
        .groupBy("doc_id", "lang", "script")
        .agg(F.min("text").alias("text"))
        .drop("script")
        .distinct()
    )
    return (
        with_step_session(passages)
        .toArrow()
        .sort_by([(name, "ascending") for name in passages.columns])
    )


def _extract_passage(text: str, start: int, script: int, n_chars: int) -> str | None:
    """Return the passage at `start`, or at the first word in `script` if it lacks that script."""
    passage = text[start : start + n_chars]
    if script in _detect_scripts(_tokenize_letters(pa.array([passage]))):
        return passage
    words = _tokenize_letters(pa.array([text]))
    starts = words.starts[_detect_scripts(words) == script]
    return words.data[starts[0] :].tobytes().decode()[:n_chars] if len(starts) else None
