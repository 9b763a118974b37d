"""Connected components and community detection for owner-item data, using graph contraction.

The input is a DataFrame of distinct (owner, item) links. Each owner's items are connected to one
of them, the anchor, which yields an item graph with no more edges than input links. Each iteration
merges all nodes into a neighbour in parallel and combines their edges. The graph shrinks by a
constant factor, so the number of iterations is logarithmic even for a single long chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.operators.graph import compact_links
from cinelake.operators.loop import IterationCheckpointer
from cinelake.operators.sizing import is_small_input
from cinelake.operators.skew import HotKeys, salted_lookup_join
from cinelake.sources.frames import union_all
from cinelake.sources.scratch import materialize, materialize_and_count

# On a large enough graph, modularity alone lets any random edge merge two communities. The edge
# weight must therefore exceed its expected value by this fraction of the merging community's volume.
_MIN_TIE_STRENGTH = 0.01


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `owner` with its `component` (the minimum owner), `n_owners` and `n_items`."""
    with IterationCheckpointer(links.sparkSession) as checkpointer:
        links, _ = compact_links(checkpointer, links)
        roots = _contract_components(checkpointer, _build_item_edges(links))

        # Item rows have a null owner.
        nodes = union_all(
            [_assign_anchor_nodes(links), links.selectExpr("item AS node").distinct()]
        )
        members = checkpointer.result(_map_to_parents(nodes, "node", roots))
        components = members.groupBy("node").agg(
            F.min("owner").alias("component"),
            F.count("owner").alias("n_owners"),
            F.count_if(F.col("owner").isNull()).alias("n_items"),
        )
        return salted_lookup_join(
            members.filter("owner IS NOT NULL"), components, "node"
        ).drop("node")


def communities(links: DataFrame) -> DataFrame:
    """Label each `owner` with the `community` that contains most of its items.

    Each node merges into the neighbour with the highest modularity gain (Clauset, Newman and Moore,
    2004). Only edge weight above the expected value counts, so an owner linked to every item does
    not cause any merges.
    """
    with IterationCheckpointer(links.sparkSession) as checkpointer:
        links, n_links = compact_links(checkpointer, links)
        edges, parent_mappings, n_moves = _build_item_edges(links), [], None
        while n_moves != 0:
            edges, _ = checkpointer.advance(
                _merge_parallel_edges(edges), replacing=bool(parent_mappings)
            )
            hot_nodes = _find_hot_nodes(edges)
            parents = _find_best_neighbours(edges, hot_nodes, total_volume=2 * n_links)
            parents, n_moves = materialize_and_count(
                parents, where=F.expr("node != parent")
            )
            parent_mappings.append(_compress_paths(parents))
            edges = _relabel_edges(edges, hot_nodes, parent_mappings[-1])
        checkpointer.finish()

        votes = (
            _map_to_parents(links, "item", _compose_parent_mappings(parent_mappings))
            .groupBy("owner", "item")
            .count()
        )
        top_community = F.max(F.struct("count", "item"))["item"]
        return checkpointer.result(
            votes.groupBy("owner").agg(top_community.alias("community"))
        )


def _contract_components(
    checkpointer: IterationCheckpointer, edges: DataFrame
) -> DataFrame:
    """Return a (node, parent) mapping from every edge endpoint to its component's root.

    Each node merges into the neighbour with the smallest hash (Bögeholz, Brand and Todor, 2020).
    """
    edges, n_edges = checkpointer.advance(_merge_parallel_edges(edges.filter("u != v")))
    parent_mappings = []
    while n_edges or not parent_mappings:
        candidates = edges.selectExpr(
            "stack(4, u, u, u, v, v, u, v, v) AS (node, option)"
        )
        parents = candidates.groupBy("node").agg(
            _min_by_hash("option", len(parent_mappings)).alias("parent")
        )
        # `parents` is reused, but for small inputs recomputing is cheaper than materializing.
        is_large = not is_small_input(edges)
        parent_mappings.append(
            _compress_paths(materialize(parents) if is_large else parents)
        )
        contracted = _merge_parallel_edges(
            _relabel_edges(edges, _find_hot_nodes(edges), parent_mappings[-1]).filter(
                "u != v"
            )
        )
        edges, n_edges = checkpointer.advance(contracted, replacing=is_large)
    checkpointer.finish()
    return _compose_parent_mappings(parent_mappings)


def _min_by_hash(column: str, seed: int) -> Column:
    return F.min_by(column, F.xxhash64(F.lit(seed), column))


def _assign_anchor_nodes(links: DataFrame) -> DataFrame:
    """Return (owner, node) anchors chosen by MinHash, so similar owners tend to share an anchor."""
    return links.groupBy("owner").agg(_min_by_hash("item", seed=0).alias("node"))


def _build_item_edges(links: DataFrame) -> DataFrame:
    anchored = salted_lookup_join(links, _assign_anchor_nodes(links), "owner")
    return anchored.selectExpr("item AS u", "node AS v", "1L AS weight")


def _merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Return one undirected edge per node pair, summing the weights."""
    endpoints = [F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")]
    return edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def _find_hot_nodes(edges: DataFrame) -> HotKeys:
    return HotKeys.find(edges.selectExpr("stack(2, u, v) AS node"), "node")


def _relabel_edges(
    edges: DataFrame, hot_nodes: HotKeys, parents: DataFrame
) -> DataFrame:
    """Replace both endpoints of each edge with their parents."""
    relabelled = edges
    for endpoint in ("u", "v"):
        relabelled = hot_nodes.named(endpoint).join(
            relabelled, parents.toDF(endpoint, f"new_{endpoint}")
        )
    return relabelled.selectExpr("new_u AS u", "new_v AS v", "weight")


def _find_best_neighbours(
    edges: DataFrame, hot_nodes: HotKeys, total_volume: int
) -> DataFrame:
    """Return a (node, parent) mapping based on each node's highest modularity gain.

    A node only merges if its best neighbour is larger, which prevents two nodes from swapping.
    """
    adjacency = edges.selectExpr("stack(2, u, v, v, u) AS (node, other)", "weight")
    volumes = adjacency.groupBy("node").agg(F.sum("weight").alias("volume"))
    adjacency = hot_nodes.named("other").join(
        adjacency, volumes.toDF("other", "other_volume")
    )
    expected_fraction = F.col("other_volume") / total_volume
    gain = F.when(
        F.expr("node != other"), F.col("weight") / F.col("volume") - expected_fraction
    )
    is_larger = F.expr("(best.other_volume, best.other) > (volume, node)")
    should_merge = (F.col("best.excess") > _MIN_TIE_STRENGTH) & is_larger
    return (
        hot_nodes.join(adjacency, volumes)
        .groupBy("node", "volume")
        .agg(
            F.max(F.struct(gain.alias("excess"), "other_volume", "other")).alias("best")
        )
        .select(
            "node",
            F.when(should_merge, F.col("best.other"))
            .otherwise(F.col("node"))
            .alias("parent"),
        )
    )


def _map_to_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in `column` with its parent, leaving unmapped nodes unchanged."""
    joined = salted_lookup_join(df, parents.toDF(column, "_parent"), column, how="left")
    return joined.withColumn(column, F.coalesce("_parent", column)).select(*df.columns)


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point each node at its grandparent, since its parent may merge in the same iteration."""
    return _map_to_parents(parents, "parent", parents)


def _compose_parent_mappings(parent_mappings: list[DataFrame]) -> DataFrame:
    """Map each original node to its final root, joining the smaller, later mappings first."""
    *earlier_mappings, parents = parent_mappings
    for mapping in reversed(earlier_mappings):
        parents = _map_to_parents(mapping, "parent", parents)
    return parents
