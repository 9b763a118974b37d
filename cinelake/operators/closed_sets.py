"""Closed frequent itemset mining, applied to groups of owners that share several items.

A group is closed if adding any owner would reduce its support. Enumerating all frequent groups
first, as FP-growth does, would give 2^n subgroups for every group of n. Here groups are closed as
they grow, and each is reached from exactly one parent (prefix-preserving closure extension; Uno,
Kiyomi and Arimura, 2004). The search is breadth-first, with a few joins per level.

A search branch is a struct: its current `members`, the rank of the most recently added `pivot`,
and its `support`, the number of items shared by all members. Owners are ranked by ascending item
count, so the most frequent owners are added last and create almost no branches.

Owners with identical item sets belong to the same groups, so they are pooled before the search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.loop import IterationCheckpointer
from cinelake.operators.overlaps import find_shared_items
from cinelake.operators.skew import (
    HotKeys,
    salted_lookup_join,
    salted_many_to_many_join,
)
from cinelake.sources.frames import union_all
from cinelake.sources.scratch import materialize


def find_closed_groups(
    owner_items: DataFrame, min_support: int, min_members: int
) -> DataFrame:
    """Return each closed group's sorted `members` and `support`. Both minimums must be at least 2.

    `owner_items` must contain distinct rows with two columns: an owner and an item.
    """
    with IterationCheckpointer(owner_items.sparkSession) as checkpointer:
        owner_items, _ = checkpointer.advance(owner_items.toDF("owner", "item"))
        frequent_owner_items = materialize(
            _filter_by_min_count(owner_items, "owner", min_support)
        )
        owner_items = materialize(
            _filter_by_min_count(frequent_owner_items, "item", min_members)
        )
        pools = materialize(_group_identical_owners(owner_items))
        # Keep two representatives per pool, so that a pool forming a group on its own is found.
        representatives = pools.filter("owner IN (pool, last_owner)")
        groups = _search(
            checkpointer,
            salted_lookup_join(owner_items, representatives, "owner", how="left_semi"),
            min_support,
        )
        memberships = groups.select(
            "members", "support", F.explode("members").alias("pool")
        )
        return checkpointer.result(
            salted_lookup_join(pools, memberships, "pool")
            .groupBy("members", "support")
            .agg(F.sort_array(F.collect_list("owner")).alias("owners"))
            .filter(F.size("owners") >= min_members)
            .select(F.col("owners").alias("members"), "support")
        )


def _filter_by_min_count(owner_items: DataFrame, key: str, min_count: int) -> DataFrame:
    counts = owner_items.groupBy(key).count().filter(F.col("count") >= min_count)
    return salted_lookup_join(owner_items, counts, key, how="left_semi").select(
        "owner", "item"
    )


def _group_identical_owners(owner_items: DataFrame) -> DataFrame:
    """Map each `owner` to the first (`pool`) and `last_owner` sharing its 128-bit item set hash."""
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (0, 1)]
    signatures = materialize(
        owner_items.groupBy("owner").agg(F.array(*hash_parts).alias("items"))
    )
    representatives = signatures.groupBy("items").agg(
        F.min("owner").alias("pool"), F.max("owner").alias("last_owner")
    )
    return salted_lookup_join(signatures, representatives, "items").drop("items")


def _search(
    checkpointer: IterationCheckpointer, owner_items: DataFrame, min_support: int
) -> DataFrame:
    """Return `members` and `support` for all closed groups of two or more, and some singletons."""
    pairs, _ = checkpointer.advance(find_shared_items(owner_items, min_support))
    occurrences = _build_initial_branches(pairs)
    results = []
    while True:
        support_counts = materialize(
            occurrences.groupBy("branch", "rank")
            .count()
            .filter(F.col("count") >= min_support)
        )
        groups = _compute_closure(support_counts)
        results.append(groups.select("members", "branch.support"))
        candidates = _find_extension_candidates(occurrences, support_counts, groups)
        frontier, n_remaining = checkpointer.advance(candidates, replacing=True)
        if not n_remaining:
            checkpointer.finish()
            return union_all(results)
        occurrences = _extend_branches(frontier)


def _build_initial_branches(pairs: DataFrame) -> DataFrame:
    """Create one branch per owner, with a (branch, item, rank) row per co-owner of each item."""
    a, b = (F.struct(f"{side}.size", f"{side}.owner") for side in "ab")
    symmetric_pairs = F.stack(F.lit(2), a, b, b, a).alias("pivot", "rank")
    branch = (
        "struct(array(pivot.owner) AS members, pivot, pivot.size AS support) AS branch"
    )
    return pairs.select("item", symmetric_pairs).selectExpr(branch, "item", "rank")


def _compute_closure(support_counts: DataFrame) -> DataFrame:
    """Add owners with all of a branch's items; prune the branch if any ranks before its pivot."""
    in_closure = F.col("count") == F.col("branch.support")
    return (
        support_counts.groupBy("branch")
        .agg(
            F.collect_list(F.when(in_closure, F.col("rank"))).alias("joining"),
            F.bool_or(~in_closure & F.expr("rank > branch.pivot")).alias("can_grow"),
        )
        .filter("NOT exists(joining, rank -> rank < branch.pivot)")
        .withColumn(
            "members", F.sort_array(F.array_union("branch.members", "joining.owner"))
        )
        .drop("joining")
    )


def _find_extension_candidates(
    occurrences: DataFrame, support_counts: DataFrame, groups: DataFrame
) -> DataFrame:
    """For each extendable group, return the occurrences of frequent owners outside its closure."""
    candidates = salted_lookup_join(
        support_counts.filter("count < branch.support"),
        groups.filter("can_grow"),
        "branch",
    )
    joined = HotKeys.counted(support_counts, "branch", "rank").join(
        occurrences, candidates
    )
    return joined.selectExpr(
        "members", "item", "rank", "count", "rank > branch.pivot AS is_next"
    )


def _extend_branches(frontier: DataFrame) -> DataFrame:
    """Create a branch per candidate ranked after the pivot, limited to that candidate's items."""
    pivots = frontier.filter("is_next").drop("is_next")
    return salted_many_to_many_join(
        pivots, frontier.select("members", "item", "rank"), "members", "item"
    ).selectExpr(
        "struct(members, a.rank AS pivot, a.count AS support) AS branch",
        "item",
        "b.rank",
    )
