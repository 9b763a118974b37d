"""Rule-based quality filtering with a statistical guarantee on the false rejection rate.

Each rule computes a ratio for which high values indicate low quality. Its cutoff is calibrated per
stratum on a labelled holdout set. An exact binomial bound gives each stratum a false rejection
budget, with the significance level Bonferroni-corrected across strata. The budget is split evenly
among the rules, which bounds their combined false rejection rate (Wald, 1943). Any looser cutoff
also satisfies the bound, so the best-performing one can be selected without a further test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.steps import select_and_repartition, let, split_words
from cinelake.operators.skew import salted_lookup_join
from cinelake.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# SQL expression for each rule's signal (0 to 1), over the output of `compute_quality_metrics`.
RULES = {
    "symbols": "n_symbols / word_chars",
    "capitals": "n_capitals / word_chars",
    "long_words": "1 - n_words / word_chars",
    "duplicate_lines": "n_dup_lines / n_lines",
}
# Cutoffs are quantized to multiples of 1 / _STEPS.
_STEPS = 500


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute the metrics used by the quality rules over each row's full `text`.

    Returns `doc_id`, `stratum`, `n_words`, `word_chars`, `n_symbols`, `n_capitals`, `n_lines`
    (non-blank lines), `n_dup_lines` (non-blank lines that duplicate an earlier one),
    `n_repeat_words` (words in 8-word windows that occur more than once) and `base_failed` (the text
    is too short or too repetitive, regardless of stratum). Null text is treated as empty and fails.
    Null and duplicate ids are passed through, and extra columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    tokenized = select_and_repartition(
        docs, "doc_id", F.col(stratum).alias("stratum"), "text"
    ).select(
        "*",
        split_words(text).alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
        "n_capitals": F.length(F.regexp_replace(text, r"\P{Lu}+", "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
    }
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return tokenized.select(
        "doc_id",
        "stratum",
        *[count.cast("bigint").alias(name) for name, count in counts.items()],
    ).withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)


def calibrate_cutoffs(
    metrics: DataFrame, holdout: DataFrame, risk: float = 0.05, confidence: float = 0.95
) -> DataFrame:
    """Calibrate cutoffs on the documents labelled in `holdout` (doc_id, label: 1 good, 0 bad).

    With probability `confidence`, simultaneously for all strata, the combined cutoffs reject at
    most a fraction `risk` of a stratum's good documents that pass the base rules. Among a rule's
    cutoffs that satisfy this bound, the one with the fewest holdout errors is selected, with ties
    going to the loosest.

    Returns `stratum`, `rule`, `cutoff`, `n_good`, `good_rejected` and `bad_rejected`. A rule is
    omitted for a stratum if it does not reduce errors or there are too few labels for the bound.
    Null labels and ids are ignored, duplicate rows count once, and a document with conflicting
    labels is treated as good.
    """
    labels = (
        holdout.groupBy("doc_id")
        .agg(F.bool_or(F.col("label") == 1).alias("good"))
        .dropna()
    )
    signals = F.create_map(
        *[expr for rule in RULES for expr in (F.lit(rule), _quantize_signal(rule))]
    )
    histograms = materialize(
        metrics.filter(~F.col("base_failed"))
        .join(labels, "doc_id")
        .distinct()
        .select("stratum", "good", F.explode(signals).alias("rule", "step"))
        .groupBy("stratum", "rule", "step")
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    )
    n_strata = max(histograms.select("stratum").distinct().count(), 1)
    stratum_budget = (
        max_allowed_failures(F.col("n_good"), risk, (1 - confidence) / n_strata) + 1
    )
    # A rule's budget must cover the good documents its cutoff rejects, plus the first one it keeps.
    max_good_rejected = F.floor(stratum_budget / len(RULES)) - 1

    rule_window = Window.partitionBy("stratum", "rule")
    step_desc_window = rule_window.orderBy(F.desc("step"))
    # Cutoffs between two adjacent observed values are equivalent on the holdout; use the midpoint.
    midpoint = F.floor((F.col("step") + F.lag("step").over(step_desc_window)) / 2)
    candidates = histograms.select(
        "stratum",
        "rule",
        (midpoint / _STEPS).alias("cutoff"),
        F.sum("good").over(rule_window).alias("n_good"),
        (F.sum("good").over(step_desc_window) - F.col("good")).alias("good_rejected"),
        (F.sum("bad").over(step_desc_window) - F.col("bad")).alias("bad_rejected"),
    )
    # Only the highest step has a null cutoff, so the bound is evaluated once per (stratum, rule).
    rejection_limit = F.max(F.when(F.col("cutoff").isNull(), max_good_rejected)).over(
        rule_window
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    cutoff_stats = F.struct("cutoff", "n_good", "good_rejected", "bad_rejected")
    return materialize(
        candidates.withColumn("allowed", rejection_limit)
        .filter((F.col("good_rejected") <= F.col("allowed")) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max_by(cutoff_stats, F.struct(gain, "cutoff")).alias("best"))
        .select("stratum", "rule", "best.*")
    )


def apply_cutoffs(metrics: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `failed_rules` and a `kept` flag for rows that pass every cutoff and the base rules.

    Null is treated as its own stratum. Only the base rules apply to strata without cutoffs.
    """
    join_key = F.struct("stratum").alias("key")
    entry = F.struct("rule", F.round(F.col("cutoff") * _STEPS))
    limits = cutoffs.groupBy(join_key).agg(
        F.map_from_entries(F.collect_list(entry)).alias("limits")
    )
    violations = [
        F.when(_quantize_signal(rule) > F.col("limits")[rule], rule) for rule in RULES
    ]
    failed_rules = F.array_compact(F.array(*violations))
    return salted_lookup_join(
        metrics.select("*", join_key), limits, "key", how="left"
    ).select(
        *metrics.columns,
        failed_rules.alias("failed_rules"),
        (~F.col("base_failed") & (F.size(failed_rules) == 0)).alias("kept"),
    )


def apply_quality_rules(
    docs: DataFrame,
    holdout: DataFrame,
    stratum: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute metrics once, calibrate cutoffs on the holdout, and apply them to all documents."""
    metrics = materialize(compute_quality_metrics(docs, stratum))
    return apply_cutoffs(metrics, calibrate_cutoffs(metrics, holdout, risk, confidence))


def max_allowed_failures(trials: Column, rate: float, error: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= error, or -1 if none exists.

    With at most k failures, the exact upper confidence bound on the failure rate is at most `rate`.
    """

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["tail"] + F.exp(acc["log_term"])
        pmf_ratio = (trials - k) / (k + 1) * (rate / (1 - rate))
        return F.struct(
            (acc["log_term"] + F.log(pmf_ratio)).alias("log_term"),
            cdf.alias("tail"),
            F.when(cdf <= error, k).otherwise(acc["most"]).alias("most"),
        )

    initial = F.struct(
        (trials * F.log1p(F.lit(-rate))).alias("log_term"),
        F.lit(0.0).alias("tail"),
        F.lit(-1).cast("bigint").alias("most"),
    )
    return F.aggregate(F.sequence(F.lit(0), F.floor(trials * rate)), initial, add_term)[
        "most"
    ]


def _quantize_signal(rule: str) -> Column:
    """Return the rule's signal in quantization steps, rounded up, or null if there are no words."""
    return F.when(F.col("n_words") > 0, F.ceil(F.expr(RULES[rule]) * _STEPS))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    A cheap hash check rules out duplicates for most texts. The rest are compared exactly.
    """
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            neighbours = (
                F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1)
            )
            return entry["window"].isin(*neighbours)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        def clip_length(start: Column, i: Column) -> Column:
            return F.least(F.get(dup_starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(dup_starts, clip_length), F.lit(0), lambda acc, x: acc + x
        )

    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    entries = F.transform(
        starts, lambda i: F.struct(get_ngram(i).alias("window"), i.alias("start"))
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(starts), 0)
        .otherwise(
            let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)
        )
    )
