"""Exact Jaccard set similarity self-join.

With items sorted by ascending frequency, two similar sets must share two items in their prefixes
(Wang, Li and Feng, 2012). Sets are joined on prefix items only, so an item that appears in most
sets generates no candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.figures import jaccard
from cinelake.operators.combinations import pairs_from_array
from cinelake.operators.overlaps import find_shared_items
from cinelake.operators.skew import (
    HotKeys,
    salted_lookup_join,
    salted_many_to_many_join,
)
from cinelake.sources.scratch import materialize

# Sets up to this size are joined on item pairs. Larger sets would generate too many pairs,
# and their single items are selective enough.
_SMALL_SET = 16
# Sets up to this size are packed into a single array. Larger sets are compared row by row.
_PACKED_SET = 2048


def find_similar_sets(
    owner_items: DataFrame, min_jaccard: float, min_shared: int = 2, min_size: int = 2
) -> DataFrame:
    """Return (a, b, n_shared, jaccard), with a < b, for all owner pairs with similar item sets.

    `owner_items` must contain distinct (owner, item) rows.
    """
    if min_shared < 2 or not 0 < min_jaccard <= 1:
        raise ValueError(
            "min_shared must be at least 2 and min_jaccard above 0 and at most 1"
        )
    owner_items = materialize(owner_items.toDF("owner", "item"))
    hot_owners = HotKeys.find(owner_items, "owner")
    size = F.col("size")
    set_sizes = (
        owner_items.groupBy("owner")
        .agg(F.count("*").alias("size"))
        .filter(size >= min_size)
    )

    shared_items = salted_lookup_join(
        owner_items, owner_items.groupBy("item").count().filter("count > 1"), "item"
    )
    packed_sets = materialize(
        hot_owners.join(shared_items, set_sizes.filter(size <= _PACKED_SET))
        .groupBy("owner", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "item")))["item"].alias(
                "items"
            )
        )
    )
    pairs = _compute_packed_overlaps(packed_sets, min_jaccard, min_shared)
    if not set_sizes.filter(size > _PACKED_SET).isEmpty():
        large_sets = set_sizes.filter(size > _PACKED_SET * min_jaccard)
        pairs = pairs.unionByName(
            _compute_large_set_overlaps(
                hot_owners.join(owner_items, large_sets), min_shared
            )
        )
    return pairs.select(
        F.least("a.owner", "b.owner").alias("a"),
        F.greatest("a.owner", "b.owner").alias("b"),
        "n_shared",
        jaccard("n_shared", "a.size", "b.size").alias("jaccard"),
    ).filter((F.col("n_shared") >= min_shared) & (F.col("jaccard") >= min_jaccard))


def _compute_packed_overlaps(
    packed_sets: DataFrame, min_jaccard: float, min_shared: int
) -> DataFrame:
    """Return candidate pairs with their overlap. The smaller set, `a`, needs the higher overlap ratio."""
    signatures_a = _generate_signatures(
        packed_sets, 2 * min_jaccard / (1 + min_jaccard), min_shared, _SMALL_SET
    )
    signatures_b = _generate_signatures(
        packed_sets, min_jaccard, min_shared, _SMALL_SET / min_jaccard
    )
    # A pair can match on several signatures. Deduplicate by keeping the match on its first shared items.
    is_first_match = (
        "first = get(shared, 0) AND (second = first OR second = get(shared, 1))"
    )
    return (
        salted_many_to_many_join(signatures_a, signatures_b, "first", "second")
        .filter("(a.size, a.owner) < (b.size, b.owner)")
        .filter(F.col("a.size") / F.col("b.size") >= min_jaccard)
        .withColumn(
            "shared", F.explode(F.array(F.array_intersect("a.items", "b.items")))
        )
        .filter(is_first_match)
        .select(
            F.col("a").dropFields("items").alias("a"),
            F.col("b").dropFields("items").alias("b"),
            F.size("shared").cast("bigint").alias("n_shared"),
        )
    )


def _generate_signatures(
    packed_sets: DataFrame,
    min_overlap_ratio: float,
    min_shared: int,
    max_size_for_pairs: float,
) -> DataFrame:
    """Generate (first, second) join keys matching a set to any that has `min_overlap_ratio` of its items."""
    size = F.col("size")
    min_overlap = F.greatest(F.ceil(size * min_overlap_ratio - 1e-9), F.lit(min_shared))
    max_unmatched = (F.size("items") - min_overlap).cast("int")
    eligible_sets = packed_sets.filter(max_unmatched >= 0)
    small_sets = eligible_sets.filter(size <= max_size_for_pairs).withColumn(
        "prefix", F.slice("items", 1, max_unmatched + 2)
    )
    pair_signatures = pairs_from_array(small_sets, "prefix", "first", "second").drop(
        "prefix"
    )
    single_signatures = (
        eligible_sets.filter(size > _SMALL_SET)
        .withColumn("first", F.explode(F.slice("items", 1, max_unmatched + 1)))
        .withColumn("second", F.col("first"))
    )
    return pair_signatures.unionByName(single_signatures)


def _compute_large_set_overlaps(owner_items: DataFrame, min_shared: int) -> DataFrame:
    return (
        find_shared_items(owner_items.select("owner", "item"), min_shared)
        .filter(F.greatest("a.size", "b.size") > _PACKED_SET)
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_shared"))
    )
