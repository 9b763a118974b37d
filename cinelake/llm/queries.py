"""Corpus queries over a folder containing the `documents`, `labels` and `pages` Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm.exact_dedup import ExactDeduplicator
from cinelake.llm.html_extraction import extract_main_text
from cinelake.llm.jaccard_join import JaccardJoin
from cinelake.llm.language_id import LanguageIdentifier
from cinelake.llm.license_scan import scan_licenses
from cinelake.llm.license_templates import BASE_PHRASES
from cinelake.llm.mixing import SourceMix, round_robin_weights
from cinelake.llm.quality_classifier import QualityClassifier
from cinelake.llm.quality_rules import apply_quality_rules
from cinelake.llm.sentence_pieces import encode, load_model
from cinelake.llm.substring_dedup import remove_repeated_passages


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for testing.

    Documents scoring at least 0.3 are predicted to be good, since dropping good text costs more
    than keeping some bad text.
    """
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(0, of=5)
    classifier = QualityClassifier.fit(
        docs, _read_quality_labels(spark, folder).filter(~held_out)
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near-duplicates (word trigram Jaccard similarity >= 0.9)."""
    docs = read_table(spark, folder, "documents")
    return JaccardJoin(docs, gram_words=3, threshold=0.9).components()


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify each document's language, holding out 25% of the documents for testing."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(2, of=4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "segments"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return build_training_mix(read_table(spark, folder, "documents")).allocation()


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each document with the licence terms it mentions.

    The base columns hold the count and positions of generic phrase matches, while `labels` also
    includes specific licences. `score` is the similarity of the best match, or 0 if there is none.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["first_word"]).alias("first_word"),
        F.array_max(base_matches["first_word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("score"),
    )


def piece_tokens(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Encode each document into SentencePiece ids and check whether the round trip is lossless."""
    return encode(read_table(spark, folder, "documents"), load_model(model_file))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 20 or more words that occurred earlier, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=20
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules, with cutoffs calibrated per language on the labelled documents."""
    docs = read_table(spark, folder, "documents")
    return apply_quality_rules(docs, holdout=_read_quality_labels(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the row retained for its text by exact deduplication."""
    deduplicator = ExactDeduplicator(spark, f"{folder}/documents.parquet")
    return deduplicator.catch_up().decisions().drop("locator")


def build_training_mix(docs: DataFrame) -> SourceMix:
    """Build a mix of 150% of the words, with round-robin source weights 5:2:1 and max 2 epochs."""
    return SourceMix(docs, round_robin_weights([5, 2, 1]), volume=1.5, max_epochs=2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _read_quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
