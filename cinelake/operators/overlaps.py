"""Find owners that share several items, avoiding a join explosion on frequent items.

The input is a DataFrame of distinct (owner, item) rows. An owner's suffix (the `tail` column) is
its k - 1 most frequent items, and its prefix is the rest. Two owners that share k items must share
one that is in neither suffix, so owners are joined on prefix items only, and suffix items are then
looked up for the candidate pairs. An item that almost every owner has is in every suffix and
generates no pairs. Infrequent items are cheap to join on and are never put in a suffix.

This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) with a bitmap filter (Sandes, Teodoro
and Melo, 2020). Neither produces false negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake.operators.skew import (
    pack_join_side,
    salted_lookup_join,
    salted_many_to_many_join,
)
from cinelake.settings import FREQUENT_ITEM_THRESHOLD
from cinelake.sources.scratch import materialize

# Approximate cost of a pair passed downstream, relative to one rejected by the bitmap filter.
_UNFILTERED_PAIR_COST = 16


def find_shared_items(owner_items: DataFrame, min_shared: int) -> DataFrame:
    """Return (a, b, item) for each shared item of owner pairs with at least `min_shared` in common.

    `a` and `b` are structs of `owner` and `size` (its item count), with a.owner < b.owner. Some
    pairs with fewer shared items are also returned, so callers must count the rows per pair.
    """
    owner_items = materialize(owner_items.toDF("owner", "item"))
    # Hash each item to one of 64 bits. `clashes` counts the hash collisions.
    bitmaps = (
        owner_items.groupBy("owner")
        .agg(
            F.count("*").alias("size"),
            F.expr("bit_or(shiftleft(1L, hash(item)))").alias("bits"),
        )
        .filter(F.col("size") >= min_shared)
        .withColumn("clashes", F.col("size") - F.bit_count("bits"))
    )
    eligible = materialize(salted_lookup_join(owner_items, bitmaps, "owner"))
    overlap_upper_bound = F.expr(
        "bit_count(a.bits & b.bits) + least(a.clashes, b.clashes)"
    )
    is_candidate = F.expr("a.owner < b.owner") & (overlap_upper_bound >= min_shared)

    frequent_items = _find_frequent_items(eligible)
    if frequent_items.isEmpty():
        joined = pack_join_side(eligible, "a", "item").join(
            pack_join_side(eligible, "b", "item"), "item"
        )
        pairs = joined.filter(is_candidate)
    else:
        pairs = _prefix_filter_join(
            eligible, eligible, frequent_items, min_shared, is_candidate
        )
    return pairs.selectExpr(
        "struct(a.owner, a.size) AS a", "struct(b.owner, b.size) AS b", "item"
    )


def find_shared_items_between(
    left: DataFrame, right: DataFrame, min_shared: int
) -> DataFrame:
    """Like `find_shared_items`, but `a` and `b` are plain owners from `left` and `right`.

    `left` should be the side that has fewer owners per item.
    """
    left = left.toDF("owner", "item")
    right = right.toDF("owner", "item")
    frequent_items = _find_frequent_items(left, _UNFILTERED_PAIR_COST)
    if frequent_items.isEmpty():
        pairs = salted_lookup_join(
            pack_join_side(right, "b", "item"),
            pack_join_side(left, "a", "item"),
            "item",
        )
    else:
        left = materialize(left)
        right = materialize(right)
        pairs = _prefix_filter_join(
            left, right, frequent_items, min_shared, F.lit(True)
        )
    return pairs.selectExpr("a.owner AS a", "b.owner AS b", "item")


def _find_frequent_items(owner_items: DataFrame, pair_cost: int = 1) -> DataFrame:
    item_counts = owner_items.groupBy("item").agg(F.count("*").alias("crowd"))
    return item_counts.filter(
        F.col("crowd") * pair_cost
        > FREQUENT_ITEM_THRESHOLD.get(owner_items.sparkSession)
    )


def _prefix_filter_join(
    left: DataFrame,
    right: DataFrame,
    frequent_items: DataFrame,
    min_shared: int,
    is_candidate: Column,
) -> DataFrame:
    """Return the candidate pairs that share a prefix item, with one row for every shared item."""
    frequent_items = materialize(frequent_items)
    frequent_rows_a, prefixes_a = _split_prefix_suffix(
        left, frequent_items, min_shared - 1
    )
    frequent_rows_b = frequent_rows_a
    prefixes_b = prefixes_a
    if right is not left:
        frequent_rows_b, prefixes_b = _split_prefix_suffix(
            right, frequent_items, min_shared - 1
        )
    prefix_matches = materialize(
        salted_many_to_many_join(prefixes_a, prefixes_b, "item")
        .filter(is_candidate)
        .select(
            F.col("a").dropFields("tail").alias("a"),
            F.col("b").dropFields("tail").alias("b"),
            "item",
            F.array_union("a.tail", "b.tail").alias("tails"),
        )
    )
    suffix_matches = materialize(
        prefix_matches.select("a", "b", F.explode("tails").alias("item")).distinct()
    )
    for side, frequent_rows in (("a", frequent_rows_a), ("b", frequent_rows_b)):
        with_owner = suffix_matches.withColumn("owner", F.col(f"{side}.owner"))
        suffix_matches = salted_lookup_join(
            with_owner, frequent_rows, "owner", "item", how="left_semi"
        ).drop("owner")
    return prefix_matches.drop("tails").unionByName(suffix_matches)


def _split_prefix_suffix(
    owner_items: DataFrame, frequent_items: DataFrame, suffix_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent-item rows, and the prefix rows with their owner's suffix in `tail`."""
    frequent_rows = materialize(
        salted_lookup_join(owner_items.select("owner", "item"), frequent_items, "item")
    )
    # Spark pushes the row number filter down into each task before shuffling by owner.
    frequency_window = Window.partitionBy("owner").orderBy(F.desc("crowd"), "item")
    suffixes = (
        frequent_rows.withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= suffix_length)
        .groupBy("owner")
        .agg(F.collect_list("item").alias("tail"))
    )
    prefixes = (
        salted_lookup_join(owner_items, suffixes, "owner", how="left")
        .withColumn("tail", F.coalesce("tail", F.array()))
        .filter(~F.array_contains("tail", F.col("item")))
    )
    return frequent_rows, materialize(prefixes)
