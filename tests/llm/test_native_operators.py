"""Tests for source mixing, license scanning and quality rules, which use only Spark built-ins."""

import random
import re
from collections import Counter, defaultdict
from itertools import accumulate
from math import comb

import pytest
from pyspark.sql import functions as F

from cinelake.llm.license_scan import scan_licenses
from cinelake.llm.license_templates import BASE_PHRASES, LICENSE_NOTICES
from cinelake.llm.mixing import SourceMix, weights_by_name
from cinelake.llm.quality_rules import (
    apply_quality_rules,
    calibrate_cutoffs,
    compute_quality_metrics,
    max_allowed_failures,
)
from cinelake.llm.queries import (
    license_labels,
    rule_verdicts,
    source_mix,
    build_training_mix,
)
from cinelake.sources.frames import create_literal_df
from tests.llm.brute_force import ascii_lower, text_counts, water_filling, split_words
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_texts,
    read_table_rows,
)
from tests.support import assert_same_rows, to_sorted_rows, write_rows

LABEL_COLUMNS = {"doc_id": "bigint", "label": "int"}


def assert_mixture_matches_reference(allocation, rows):
    sizes = Counter()
    rows_by_source = defaultdict(list)
    for row in rows:
        sizes[row[3]] += len(split_words(row[1]))
    for row in allocation:
        rows_by_source[row.source].append(row)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = water_filling(
        sizes, dict(zip(sorted_sources, [5, 2, 1] * len(sizes))), 1.5, 2
    )
    assert len(allocation) == len(rows)
    for source, source_rows in rows_by_source.items():
        epochs = targets[source] / (sizes[source] or 1)
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(targets[source]) for row in source_rows)
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert all(abs(row.copies - epochs) < 1 for row in source_rows)
        allocation_error = abs(sum(row.taken for row in source_rows) - targets[source])
        assert allocation_error <= max(row.size for row in source_rows) / 2


def test_sample_mix_meets_targets_and_is_deterministic(spark, sample):
    rows = [
        [row[name] for name in COLUMNS] for row in read_table_rows(sample, "documents")
    ]
    allocation = source_mix(spark, sample).collect()
    assert_mixture_matches_reference(allocation, rows)
    assert_same_rows(
        build_training_mix(documents(spark, rows[::-1])).allocation(), allocation
    )


def test_mix_handles_edge_case_rows_and_sources(spark, as_if_large):
    rng = random.Random(0)
    sources = ["web"] * 300 + ["Zeta"] * 40 + ["😀", "ｚ", "", None] * 9
    rows = [
        (n, generate_text(rng, rng.randrange(900)), "qa", name)
        for n, name in enumerate(sources)
    ]
    rows += [*EDGE_CASE_ROWS, (-1, None, None, "wordless")]
    mix = build_training_mix(documents(spark, rows))
    allocation = mix.allocation().collect()
    assert_mixture_matches_reference(allocation, rows)
    expected_ids = [(row.doc_id,) for row in allocation for _ in range(row.copies)]
    assert_same_rows(mix.documents().select("doc_id"), expected_ids)


def test_unreachable_volume_caps_weighted_sources_at_max_epochs(spark):
    rows = [(1, "a b", "qa", "books"), (2, "c", "qa", None), (3, "d", "qa", "spam")]
    docs_df = documents(spark, rows)
    mix = SourceMix(
        docs_df, weights_by_name({"books": 1, None: 9}), volume=100, max_epochs=3
    )
    assert to_sorted_rows(mix.allocation().select("doc_id", "taken")) == [
        (1, 6),
        (2, 3),
        (3, 0),
    ]


def base_matches(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for label, phrase, _ in BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = [agg(starts, default=None) for agg in (min, max)]
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_finds_every_base_phrase_occurrence(spark, sample, tmp_path, as_if_large):
    rng = random.Random(0)
    tokens = (
        "cc by CC-BY all rights reserved. general public License licensé _ É İ".split()
    )
    rows = [(-n, " ".join(rng.choices(tokens, k=n % 60))) for n in range(1, 200)]
    rows += [
        (-500, "cc by " * 500),
        (-501, "All\nrights--RESERVED"),
        (None, "cc by"),
        (None, "by"),
    ]
    rows += [*read_sample_texts(sample).items(), *EDGE_CASE_ROWS, rows[-3]]
    write_rows(
        tmp_path / "documents.parquet",
        [dict(zip(COLUMNS, row)) for row in rows],
        COLUMNS,
    )
    actual = license_labels(spark, tmp_path).collect()
    assert_same_rows(
        [row[:6] for row in actual], [(row[0], *base_matches(row[1])) for row in rows]
    )
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels)


def test_reworded_notice_matches_once_and_scrambled_notice_does_not_match(spark):
    notice = next(
        template.text for template in LICENSE_NOTICES if template.label == "mit"
    )
    reworded = notice.replace("any person", "any and every person").replace(
        "associated ", ""
    )
    reversed_chunks = [
        " ".join(notice.split()[start : start + 10]) for start in (20, 10, 0)
    ]
    rows = [
        (1, f"Some words first. {reworded} And more."),
        (2, " ".join(reversed_chunks)),
        (3, notice[:70]),
    ]
    matches_by_doc = {
        row.doc_id: row.matches
        for row in scan_licenses(documents(spark, rows)).collect()
    }
    (match,) = matches_by_doc[1]
    assert (match.label, match.first_word, match.n_words) == ("mit", 3, 30)
    assert match.similarity == pytest.approx(1 - 3 / 29)
    assert matches_by_doc[2] == matches_by_doc[3] == []


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    tokens = ["a", "a", "a", "b", "É😀", "#<|", "\n", "\r\n", "\xa0"]
    rows = [
        (n, " ".join(rng.choices(tokens[: 4 + n % 6], k=n))) for n in range(120)
    ] + EDGE_CASE_ROWS
    actual_df = compute_quality_metrics(documents(spark, rows)).select(
        "doc_id", *text_counts("")
    )
    assert_same_rows(
        actual_df, [(row[0], *text_counts(row[1]).values()) for row in rows]
    )


def test_quality_rules_keep_good_sample_documents(spark, sample):
    texts = read_sample_texts(sample)
    results = rule_verdicts(spark, sample).collect()
    good_ids = {
        row["doc_id"]
        for row in read_table_rows(sample, "labels")
        if row["quality"] == 1
    }
    assert len(results) == len(texts)
    assert all(
        text_counts(texts[row.doc_id]).items() <= row.asDict().items()
        for row in results
    )
    assert not any(row.kept for row in results if row.base_failed)
    kept_flags = [
        row.kept for row in results if row.doc_id in good_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.95 * len(kept_flags)


def test_binomial_bound_is_exact(spark):
    def reference_bound(n):
        tails = accumulate(comb(n, k) * 19 ** (n - k) for k in range(n + 1))
        return sum(100 * tail <= 20**n for tail in tails) - 1

    trials_df = create_literal_df(
        spark, [(n,) for n in (0, 1, 89, 90, 500, 3000)], {"n": "bigint"}
    )
    bounds = trials_df.select(
        "n", max_allowed_failures(F.col("n"), rate=0.05, error=0.01)
    ).collect()
    assert all(bound == reference_bound(n) for n, bound in bounds)
    large_n_bound = (
        spark.range(1).select(max_allowed_failures(F.lit(10**6), 0.05, 0.01)).first()[0]
    )
    assert large_n_bound == pytest.approx(50_000 - 2.326 * 218, abs=3)


def test_cutoffs_apply_only_to_strata_validated_on_holdout(spark):
    # The low-quality documents are synthetic. Code is symbol-heavy even when it is high quality.
    text = generate_text(random.Random(0), 25)
    rows = []
    labels = []
    cases = [
        (None, 1, "", 700),
        (None, 0, "###", 30),
        ("rare", 1, "", 20),
        ("rare", 0, "###", 30),
    ]
    cases += [("code", 1, "", 680), ("code", 1, "###", 20), ("code", 0, "###", 90)]
    for stratum, label, noise, n_rows in cases:
        for _ in range(n_rows):
            labels.append((len(rows), label))
            rows.append((len(rows), text.replace(" ", f"{noise} "), stratum))
    docs_df = documents(spark, rows + EDGE_CASE_ROWS)
    holdout_df = create_literal_df(
        spark, [*labels, *labels[:9], (None, 1), (9006, None)], LABEL_COLUMNS
    )

    cutoffs_df = calibrate_cutoffs(compute_quality_metrics(docs_df), holdout_df).drop(
        "cutoff"
    )
    assert to_sorted_rows(cutoffs_df.filter("rule = 'symbols'")) == [
        (None, "symbols", 700, 0, 30)
    ]
    rejected_df = apply_quality_rules(docs_df, holdout_df).filter(
        "NOT kept AND NOT base_failed"
    )
    noise = [(doc_id, ["symbols", "long_words"]) for doc_id in range(700, 730)]
    assert_same_rows(
        rejected_df.select("doc_id", "failed_rules"), [*noise, (9006, ["long_words"])]
    )


def test_false_rejection_rate_stays_within_risk_limit_per_stratum(spark):
    # Good documents are uniform on each metric; bad ones are concentrated in the top quintile.
    def sample_metric(seed):
        uniform = F.pmod(F.xxhash64("id", F.lit(seed)), 10**6) / 10**6
        return F.when(F.col("id") % 2 == 1, uniform).otherwise(0.8 + uniform / 5)

    docs_df = spark.range(40 * 2000).withColumn("doc_id", F.col("id"))
    metric_cols = {
        "n_symbols": sample_metric(1),
        "n_capitals": sample_metric(2),
        "n_dup_lines": sample_metric(3),
    }
    metric_cols |= {
        "n_words": 1 - sample_metric(4),
        "word_chars": F.lit(1),
        "n_lines": F.lit(1),
    }
    metrics_df = docs_df.withColumns(metric_cols).selectExpr(
        "*", "id div 2000 stratum", "false base_failed"
    )
    cutoffs_df = calibrate_cutoffs(
        metrics_df, docs_df.withColumn("label", F.col("id") % 2), risk=0.1
    )
    rejection_rates = [
        row[1]
        for row in cutoffs_df.groupBy("stratum").agg(1 - F.product("cutoff")).collect()
    ]
    assert (
        len(rejection_rates) == 40
        and 0.03 < min(rejection_rates) < max(rejection_rates) <= 0.1
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    assert build_training_mix(empty_df).allocation().isEmpty()
    assert scan_licenses(empty_df).isEmpty()
    assert apply_quality_rules(
        empty_df, create_literal_df(spark, [], LABEL_COLUMNS)
    ).isEmpty()
