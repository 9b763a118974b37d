"""Licence text detection using k-gram matching and diagonal voting.

Each word k-gram in a text is hashed and joined to an index of template k-grams. A match votes for
an alignment diagonal, defined as text position minus template position. Inserted or deleted words
shift the diagonal slightly, so neighbouring diagonals are merged. Candidate spans with enough votes
are then verified against their templates by word-level edit distance.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.license_templates import TEMPLATES, Template
from cinelake.llm.steps import select_and_repartition, split_words
from cinelake.operators.sizing import split_by_candidate_keys
from cinelake.schema import to_ddl
from cinelake.sources.scratch import materialize

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEMPLATE_COLUMNS = {
    "template": "int",
    "label": "string",
    "wording": "array<string>",
    "width": "int",
    "max_edits": "int",
    "alphabet": "array<string>",
}


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, gram_words: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, the `n_words` of its full `text`, and its sorted `matches`.

    Each match has a zero-based `first_word`, `n_words`, the `template` index and `label`, and a
    `similarity` of 1 - word edit distance / template length. Words are runs of letters and digits,
    compared ignoring ASCII case. All occurrences of an exact template are found, including
    overlapping ones. A fuzzy match must share `gram_words` consecutive words with its template.

    Null text is treated as empty. Rows with null or duplicate ids are scanned like any other, and
    extra columns are ignored.
    """
    templates_df, widths = _build_template_table(
        docs.sparkSession, templates, gram_words
    )
    # The text hash distinguishes rows that have null or duplicate ids but different texts.
    key = F.struct("doc_id", F.xxhash64("text").alias("content")).alias("key")
    texts = select_and_repartition(docs, "doc_id", "text").select(key, "text")

    votes = materialize(_generate_votes(texts, templates_df, widths))
    spans = materialize(
        _select_candidate_spans(votes.filter("template IS NOT NULL"), templates_df)
    )
    matches = _verified(spans, texts, templates_df)
    word_counts = votes.filter("template IS NULL").select("key", "n_words")
    return word_counts.join(matches, "key", "left").select(
        "key.doc_id",
        F.col("n_words").cast("bigint"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _words() -> Column:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return split_words(lowercased, _SEPARATORS).alias("words")


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], gram_words: int
) -> tuple[DataFrame, list[int]]:
    """Return the templates as a DataFrame, along with the distinct k-gram widths.

    A template shorter than `gram_words` forms a single k-gram.
    """
    rows, widths = [], set()
    for template_id, (label, text, min_similarity) in enumerate(templates):
        words = [
            word
            for word in re.split(_SEPARATORS, text.encode().lower().decode())
            if word
        ]
        if not words:
            raise ValueError(f"the template for {label} has no words")
        width = min(gram_words, len(words))
        max_edits = math.floor(round((1 - min_similarity) * len(words), 6))
        alphabet = [chr(0x10000 + i) for i in range(len(words) + 1)]
        rows.append((template_id, label, words, width, max_edits, alphabet))
        widths.add(width)
    templates_json = F.lit(
        json.dumps([dict(zip(_TEMPLATE_COLUMNS, row)) for row in rows])
    )
    parsed = F.from_json(templates_json, f"array<struct<{to_ddl(_TEMPLATE_COLUMNS)}>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed)), sorted(widths)


def _gram_hash(words_col: str, start: Column, width: int) -> Column:
    """Hash the k-gram at `start`, or return null if it is out of bounds."""
    in_bounds = (start >= 0) & (start + width <= F.size(words_col))
    return F.when(
        in_bounds, F.xxhash64(*[F.get(words_col, start + i) for i in range(width)])
    )


def _generate_votes(
    texts: DataFrame, templates_df: DataFrame, widths: list[int]
) -> DataFrame:
    """Return one vote per k-gram match, plus a sentinel row with a null template for each text.

    The sentinel row carries the word count, which avoids a second scan of the texts.
    """
    offset = F.col("offset")
    position = F.col("position")
    offsets = F.explode(F.sequence(F.lit(0), F.size("wording") - F.col("width")))
    gram = F.xxhash64(F.slice("wording", offset + 1, "width")).alias("gram")
    template_grams = templates_df.withColumn("offset", offsets).select(
        "template", "offset", gram
    )
    hashes = F.array(*[_gram_hash("words", position, width) for width in widths])
    return (
        texts.select("key", _words())
        .withColumn(
            "position", F.explode_outer(F.sequence(F.lit(-1), F.size("words") - 1))
        )
        .select("*", F.posexplode_outer(hashes).alias("nth", "gram"))
        .select("key", F.size("words").alias("n_words"), "position", "nth", "gram")
        .join(F.broadcast(template_grams), "gram", "left")
        .filter("template IS NOT NULL OR (position < 0 AND nth = 0)")
        .select(
            "key",
            "n_words",
            "template",
            "offset",
            (position - offset).alias("diagonal"),
        )
    )


def _select_candidate_spans(votes: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return, per text, the spans whose merged diagonals have enough votes to be a match."""
    diagonal = F.col("diagonal")
    length = F.col("length")
    max_edits = F.col("max_edits")
    sizes = templates_df.select(
        "template", "width", "max_edits", F.size("wording").alias("length")
    )
    window = Window.partitionBy("key", "template").orderBy("diagonal")
    bands = (
        votes.groupBy("key", "template", "diagonal")
        .agg(F.sort_array(F.collect_set("offset")).alias("offsets"))
        .repartition("key")
        .join(F.broadcast(sizes), "template")
        .withColumn("apart", diagonal - F.lag("diagonal").over(window) > max_edits)
        .withColumn("band", F.count_if("apart").over(window))
        .groupBy("key", "band", *sizes.columns)
        .agg(
            F.sum(F.size("offsets")).alias("votes"),
            F.min(F.struct(F.array_min("offsets"), diagonal))["diagonal"].alias("head"),
            F.max(F.struct(F.array_max("offsets"), diagonal))["diagonal"].alias("tail"),
        )
    )
    # Each edit invalidates at most `width` of a template's k-grams.
    min_votes = length - F.col("width") + 1 - F.col("width") * max_edits
    start = F.greatest("head", F.lit(0))
    span = F.struct(
        "template", start.alias("first_word"), (F.col("tail") + length).alias("stop")
    )
    candidates = bands.filter(F.col("votes") >= min_votes)
    return candidates.groupBy("key").agg(F.collect_list(span).alias("spans"))


def _verified(spans: DataFrame, texts: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Return, per text, the spans within their template's maximum word-level edit distance."""

    def encode_words(words_col: str) -> Column:
        """Map each distinct word to a character; words not in the template share one character."""
        word_ids = F.transform(
            words_col, lambda word: F.array_position("wording", word).cast("int")
        )
        return F.concat_ws(
            "", F.transform(word_ids, lambda word_id: F.get("alphabet", word_id))
        )

    candidate_texts, _ = split_by_candidate_keys(texts, spans.select("key"))
    start = F.col("first_word")
    edit_distance = F.levenshtein(encode_words("found"), encode_words("wording"))
    span_words = F.slice(
        "words", start + 1, F.greatest(F.col("stop") - start, F.lit(0))
    )
    match = F.struct(
        start.cast("bigint").alias("first_word"),
        F.size("found").alias("n_words"),
        "template",
        "label",
        (1 - edit_distance / F.size("wording")).alias("similarity"),
    )
    return (
        spans.join(candidate_texts, "key")
        .select("key", "spans", _words())
        .select("key", "words", F.inline("spans"))
        .select("key", "template", "first_word", span_words.alias("found"))
        .join(F.broadcast(templates_df), "template")
        .filter(edit_distance <= F.col("max_edits"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(match)).alias("matches"))
    )
