"""Exact Jaccard similarity self-join of documents over their word n-grams.

Uses prefix filtering: with n-grams globally ordered by ascending frequency, two similar sets must
share an n-gram in their prefixes, so only prefixes are joined. The join applies length, positional
and bitmap filters. Each remaining pair goes through a suffix filter and is verified once (Xiao,
Wang, Lin and Yu, 2008; Sandes, Teodoro and Melo, 2020). Documents with identical sets are
deduplicated to one representative before the join.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.components import find_connected_components
from cinelake.llm.steps import (
    Batches,
    select_and_repartition,
    count_over_texts,
    store,
    with_texts,
    exclude_documents,
)
from cinelake.llm.words import (
    Words,
    chunk_batches,
    array_from_offsets,
    expand_counts,
    gram_hashes,
    lists,
    mix64,
    counts_to_offsets,
)
from cinelake.operators.skew import (
    HotKeys,
    salted_lookup_join,
    salted_many_to_many_join,
)
from cinelake.sources.scratch import ScratchFolder, temporary_scratch

_BITMAP_WORDS = 8
_SUFFIX_PARTS = 16
_SUMMARY_COLUMNS = (
    "doc_id bigint, size bigint, sum_a bigint, sum_b bigint, "
    "prefix array<bigint>, bitmap array<bigint>"
)
_PAIR_COLUMNS = "a bigint, b bigint, overlap bigint, similarity double"


class JaccardJoin:
    """Finds pairs of `docs` (doc_id, text) with a Jaccard similarity of at least `threshold`.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each document is represented by its
    set of `gram_words`-word n-grams; a shorter text forms a single n-gram. A text that is null or
    has no words has an empty set and matches nothing. Duplicate rows count once. Different texts
    with the same id are treated as one document with the union of their matches. Rows with a null
    id and extra columns are ignored. N-grams are compared by 56-bit hashes.

    The n-gram order is based on corpus frequencies estimated with `2 ** counter_bits` counters,
    which are broadcast at one byte each. On larger corpora, more counters distinguish rare n-grams
    better and produce fewer candidate pairs. The number of counters does not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        gram_words: int = 5,
        threshold: float = 0.8,
        counter_bits: int = 22,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._gram_words = gram_words
        self._docs = docs.select(F.col("doc_id").cast("bigint"), "text").dropna(
            subset="doc_id"
        )
        texts = select_and_repartition(self._docs, "doc_id", "text")
        self._rarity = docs.sparkSession.sparkContext.broadcast(
            _compute_frequency_levels(texts, gram_words, counter_bits)
        )
        members_dir, postings_dir = (
            ScratchFolder(docs.sparkSession, "step") for _ in range(2)
        )
        with temporary_scratch():
            summaries = store(self._summaries(texts))
            self._members = store(_group_identical_sets(summaries), members_dir)
            self._postings = store(self._shared_postings(summaries), postings_dir)

    def members(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `class_id`, the lowest id with that set."""
        return self._members

    def links(self) -> DataFrame:
        """Return similar class pairs (`class_a` < `class_b`) with `overlap` and `similarity`."""
        verified = self._verified(self._candidates(self._postings, self._postings))
        return verified.dropna().toDF("class_a", "class_b", "overlap", "similarity")

    def components(self) -> DataFrame:
        """Return `members` with `component_id`, the lowest id in each connected component.

        A cluster of near-duplicates has a quadratic number of edges, most of them redundant for
        connectivity. Documents that share a prefix n-gram are therefore first compared with one
        central document. A second pass joins and verifies only candidates not yet connected.
        """
        centres = self._postings.filter("doc_id = centre")
        centre_pairs = self._verified(self._candidates(centres, self._postings))
        groups = find_connected_components(centre_pairs.dropna().select("a", "b")).toDF(
            "doc_id", "group"
        )

        grouped = self._postings.drop("group").join(groups, "doc_id", "left")
        grouped = grouped.withColumn("group", F.coalesce("group", "doc_id"))
        unresolved = store(_with_majority_group(grouped))
        cross_group_pairs = self._candidates(
            unresolved.filter("group != majority"), unresolved
        )
        new_edges = self._verified(
            cross_group_pairs.join(centre_pairs, ["a", "b"], "left_anti")
        ).dropna()
        if not new_edges.isEmpty():
            groups = find_connected_components(groups.union(new_edges.select("a", "b")))

        groups = groups.toDF("class_id", "group")
        component_ids = store(
            groups.groupBy("group").agg(F.min("class_id").alias("component_id"))
        )
        labelled = salted_lookup_join(
            self.members(),
            salted_lookup_join(groups, component_ids, "group"),
            "class_id",
            how="left",
        )
        component = F.coalesce("component_id", "class_id").alias("component_id")
        return labelled.select("doc_id", "n_shingles", component, "class_id")

    def _summaries(self, texts: DataFrame) -> DataFrame:
        """Compute each set's size, two identifying checksums, prefix and parity bitmap."""
        gram_words = self._gram_words
        frequency_levels = self._rarity
        p, q = self._threshold.as_integer_ratio()

        def summarise_batches(batches: Batches) -> Batches:
            for chunk in chunk_batches(batches):
                grams, sizes = _build_ordered_sets(
                    chunk["text"], gram_words, frequency_levels.value
                )
                offsets = counts_to_offsets(sizes)
                mixed_hashes = mix64(grams)
                prefix_sizes = np.minimum(sizes, sizes * (q - p) // q + 1)
                row_idx, position = expand_counts(prefix_sizes)
                n_bits = 64 * _BITMAP_WORDS
                bit_idx = np.repeat(np.arange(len(chunk)) * n_bits, sizes)
                bit_idx += mixed_hashes.view(np.int64) & (n_bits - 1)
                parities = (
                    np.bincount(bit_idx, minlength=len(chunk) * n_bits).astype(np.uint8)
                    & 1
                )
                bitmaps = np.packbits(parities).view(np.int64)
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "size": sizes,
                        "sum_a": np.diff(
                            counts_to_offsets(grams.view(np.int64))[offsets]
                        ),
                        "sum_b": np.diff(
                            counts_to_offsets(mixed_hashes.view(np.int64))[offsets]
                        ),
                        "prefix": lists(
                            grams[offsets[row_idx] + position].view("i8"), prefix_sizes
                        ),
                        "bitmap": lists(bitmaps, np.full(len(chunk), _BITMAP_WORDS)),
                    }
                )

        return texts.mapInArrow(summarise_batches, _SUMMARY_COLUMNS)

    def _shared_postings(self, summaries: DataFrame) -> DataFrame:
        """Build postings for the representatives' prefix n-grams that can yield a candidate pair.

        An n-gram's `centre` is the document in whose prefix it appears earliest.
        """
        p, q = self._threshold.as_integer_ratio()
        classes = self._members.groupBy("doc_id").agg(
            F.max("class_id").alias("class_id")
        )
        sets = exclude_documents(summaries, classes.filter("class_id < doc_id"))
        postings = sets.select(
            "doc_id", "size", F.posexplode("prefix").alias("position", "gram")
        )
        centre_sort_key = F.shiftleft(F.col("position").cast("bigint"), 33) + F.hash(
            "doc_id"
        )
        # The smaller set of a pair must contain the shared n-gram in an even shorter prefix.
        in_short_prefix = (p + q) * (
            F.col("size") - F.col("position")
        ) >= 2 * p * F.col("size")
        # Most shared n-grams are chance matches between just two sets, so prune those by length.
        length_filter = q * F.min("size") >= p * F.max("size")
        shared_grams = store(
            postings.groupBy("gram")
            .agg(
                F.count("*").alias("count"),
                (
                    F.bool_or(in_short_prefix) & (length_filter | (F.count("*") > 2))
                ).alias("promising"),
                F.min_by("doc_id", centre_sort_key).alias("centre"),
            )
            .filter("count > 1 AND promising")
        )
        centres = shared_grams.select("gram", "centre").hint("shuffle_hash")
        return (
            HotKeys.counted(shared_grams, "gram")
            .join(postings, centres)
            .join(
                sets.select("doc_id", "size", "bitmap").distinct(), ["doc_id", "size"]
            )
            .withColumn("group", F.col("doc_id"))
        )

    def _candidates(self, probe_postings: DataFrame, postings: DataFrame) -> DataFrame:
        """Return distinct cross-group pairs (a, b) that share an n-gram and pass the filters."""
        p, q = self._threshold.as_integer_ratio()
        a, b = F.col("a"), F.col("b")
        total_size = a["size"] + b["size"]

        def meets_threshold(overlap: Column) -> Column:
            return (p + q) * overlap >= p * total_size

        hamming_distance = reduce(
            add,
            (
                F.bit_count(a["bitmap"][i].bitwiseXOR(b["bitmap"][i]))
                for i in range(_BITMAP_WORDS)
            ),
        )
        length_filter = meets_threshold(F.least(a["size"], b["size"]))
        positional_filter = meets_threshold(
            F.least(a["size"] - a["position"], b["size"] - b["position"])
        )
        bitmap_filter = meets_threshold(F.shiftright(total_size - hamming_distance, 1))
        ids = (a["doc_id"], b["doc_id"])
        return (
            salted_many_to_many_join(probe_postings, postings, "gram")
            .filter(
                (a["group"] != b["group"])
                & length_filter
                & positional_filter
                & bitmap_filter
            )
            .select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b"))
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Add `overlap` and `similarity` to each pair; both are null if below the threshold."""
        gram_words = self._gram_words
        frequency_levels = self._rarity
        threshold = self._threshold

        def build_sets(batches: Batches) -> Batches:
            for chunk in chunk_batches(batches):
                grams, sizes = _build_ordered_sets(
                    chunk["text"], gram_words, frequency_levels.value
                )
                sets = array_from_offsets(
                    grams, 8 * counts_to_offsets(sizes), pa.binary()
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "grams": sets})

        def verify_pairs(batches: Batches) -> Batches:
            for batch in batches:
                overlaps, similarities = [], []
                for pair in zip(batch["grams_a"], batch["grams_b"]):
                    x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in pair)
                    overlap = overlap_if_similar(x, y, threshold)
                    overlaps.append(overlap)
                    similarities.append(
                        overlap and overlap / (len(x) + len(y) - overlap)
                    )
                results = [
                    pa.array(overlaps, pa.int64()),
                    pa.array(similarities, pa.float64()),
                ]
                names = ["a", "b", "overlap", "similarity"]
                yield pa.record_batch([batch["a"], batch["b"], *results], names)

        output_dir = ScratchFolder(candidates.sparkSession, "step")
        with temporary_scratch():
            pairs = joined = store(candidates)
            candidate_ids = pairs.select(
                F.explode(F.array("a", "b")).alias("doc_id")
            ).distinct()
            texts = with_texts(candidate_ids, self._docs)
            sets = store(texts.mapInArrow(build_sets, "doc_id bigint, grams binary"))
            for side in ("a", "b"):
                side_sets = sets.toDF(side, f"grams_{side}")
                joined = HotKeys.find(pairs, side).join(
                    joined, side_sets, by=["a", "b"]
                )
            return store(joined.mapInArrow(verify_pairs, _PAIR_COLUMNS), output_dir)


def overlap_if_similar(x: np.ndarray, y: np.ndarray, threshold: Fraction) -> int | None:
    """Return the overlap of two sorted, non-empty sets, or None if similarity is below `threshold`.

    A suffix filter runs first: pivots from one suffix split both sets into aligned partitions, and
    the overlap of each pair of partitions is bounded by the size of the smaller one.
    """
    p, q = threshold.numerator, threshold.denominator
    min_overlap = -(-p * (len(x) + len(y)) // (p + q))
    prefix_size = min(len(x), len(x) * (q - p) // q + 1)
    pivot_idx = np.arange(prefix_size, len(x), len(x) // _SUFFIX_PARTS + 1)
    bounds = np.array(
        [[0, *pivot_idx, len(x)], [0, *y.searchsorted(x[pivot_idx]), len(y)]]
    )
    if (bounds[:, 1:] - bounds[:, :-1]).min(axis=0).sum() < min_overlap:
        return None
    overlap = int(np.count_nonzero(y.take(y.searchsorted(x), mode="clip") == x))
    return overlap if overlap >= min_overlap else None


def _hash_shingles(texts: pa.Array, gram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of all texts, including duplicates, and the count per text."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    grams = gram_hashes(hashes, gram_words)
    for width in np.intersect1d(words.counts, np.arange(1, gram_words)).tolist():
        starts = words.first[:-1][words.counts == width]
        short_text_hashes = hashes[starts[:, None] + np.arange(width)].ravel()
        grams[starts] = gram_hashes(short_text_hashes, width)[::width]
    counts = np.maximum(words.counts - gram_words + 1, np.minimum(words.counts, 1))
    text_idx, offset_from_end = expand_counts(words.counts - counts)
    return np.delete(grams, words.first[text_idx + 1] - 1 - offset_from_end), counts


def _compute_frequency_levels(
    texts: DataFrame, gram_words: int, counter_bits: int
) -> np.ndarray:
    """Return each counter's n-gram count above the minimum, log-scaled to one byte."""
    n_counters = 1 << counter_bits

    def update_counters(counters: np.ndarray, chunk: pa.Array) -> None:
        grams, _ = _hash_shingles(chunk, gram_words)
        np.add.at(
            counters, grams.view(np.int64) & (n_counters - 1), counters.dtype.type(1)
        )

    counts = count_over_texts(texts, n_counters, update_counters)
    counts -= counts.min() - 1
    return np.minimum(6 * np.log2(counts, dtype=np.float32), 255).astype(np.uint8)


def _build_ordered_sets(
    texts: pa.Array, gram_words: int, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted n-gram sets of all texts, concatenated, and the size of each set.

    The top byte of each n-gram holds its frequency level, so rare n-grams sort first.
    """
    hashes, counts = _hash_shingles(texts, gram_words)
    grams = (
        levels.take(hashes.view(np.int64) & (len(levels) - 1)).astype(np.uint64) << 56
    )
    grams |= hashes >> 8
    offsets = counts_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        grams[start:stop].sort()
    is_new = np.ones(len(grams) + 1, bool)
    is_new[1:-1] = grams[1:] != grams[:-1]
    is_new[offsets] = True
    duplicate_counts = np.diff(np.searchsorted(np.flatnonzero(~is_new), offsets))
    return grams[is_new[:-1]], counts - duplicate_counts


def _group_identical_sets(summaries: DataFrame) -> DataFrame:
    """Map each document to the lowest id with the same set, or to itself if its set is empty."""
    fingerprint_cols = ["size", "sum_a", "sum_b"]
    sets = summaries.select("doc_id", *fingerprint_cols)
    classes = store(
        sets.groupBy(*fingerprint_cols)
        .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("count"))
        .filter("size > 0 AND count > 1")
    )
    members = HotKeys.counted(classes, *fingerprint_cols).join(sets, classes, "left")
    columns = ["doc_id", "size AS n_shingles", "coalesce(smallest, doc_id) AS class_id"]
    return members.selectExpr(*columns).distinct()


def _with_majority_group(postings: DataFrame) -> DataFrame:
    """Keep postings whose n-gram spans several groups, adding its most common one as `majority`."""
    majorities = store(
        postings.groupBy("gram", "group")
        .count()
        .groupBy("gram")
        .agg(
            F.max_by("group", "count").alias("majority"),
            F.sum("count").alias("count"),
            F.count("*").alias("n_groups"),
        )
        .filter("n_groups > 1")
    )
    return HotKeys.counted(majorities, "gram").join(
        postings, majorities.select("gram", "majority")
    )
