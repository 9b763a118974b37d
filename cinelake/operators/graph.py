"""Algorithms on bipartite graphs of owners and items, such as people and films.

The input is a DataFrame of distinct (owner, item) links. Messages are passed from owners to items
and back, so an item with n owners costs n links instead of n squared pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.loop import IterationCheckpointer
from cinelake.operators.sizing import is_small_input
from cinelake.operators.skew import SALT_COLUMN, HotKeys, salted_lookup_join
from cinelake.settings import SHUFFLE_PARTITIONS
from cinelake.sources.frames import union_all
from cinelake.sources.scratch import materialize, materialize_and_count

_CHECKPOINT_INTERVAL = 5


def compact_links(
    checkpointer: IterationCheckpointer, links: DataFrame
) -> tuple[DataFrame, int]:
    """Checkpoint and count the links, casting items to bigint if every cast is lossless."""
    links, n_links = checkpointer.advance(links.toDF("owner", "item"))
    numeric_item = F.col("item").try_cast("bigint")
    is_lossless = numeric_item.cast("string").eqNullSafe(F.col("item").cast("string"))
    if links.agg(F.bool_and(is_lossless)).first()[0]:
        links = links.withColumn("item", numeric_item)
    return links, n_links


class BipartiteGraph:
    """Caches the links partitioned by owner and by item, so only messages are shuffled."""

    def __init__(self, links: DataFrame) -> None:
        n_partitions = SHUFFLE_PARTITIONS.get(links.sparkSession)
        self._hot = {side: HotKeys.find(links, side) for side in ("owner", "item")}
        self._cached = {
            side: hot_keys.scatter(links)
            .repartition(n_partitions, *hot_keys.join_columns)
            .persist()
            for side, hot_keys in self._hot.items()
        }

    def __enter__(self) -> BipartiteGraph:
        return self

    def __exit__(self, *_: object) -> None:
        for cached in self._cached.values():
            cached.unpersist()

    def degrees(self) -> DataFrame:
        """Return each `owner` with its `degree` (item count)."""
        return self._cached["owner"].groupBy("owner").agg(F.count("*").alias("degree"))

    def send(self, messages: DataFrame, side: str) -> DataFrame:
        """Join `messages` to the links on `side`, which is either "owner" or "item"."""
        hot_keys = self._hot[side]
        replicated = hot_keys.replicate(messages).hint("shuffle_hash")
        return (
            self._cached[side].join(replicated, hot_keys.join_columns).drop(SALT_COLUMN)
        )


def page_rank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each `owner` with its `degree` and PageRank `score`, normalized to sum to 1.

    Each owner splits its score among its items, and each item splits its total among its owners.
    """
    with IterationCheckpointer(links.sparkSession) as checkpointer:
        links, _ = compact_links(checkpointer, links)

        def compute_owner_scores(messages: DataFrame) -> DataFrame:
            score = 1 - damping + damping * F.sum("share")
            return messages.groupBy("owner").agg(
                F.count("*").alias("degree"), score.alias("score")
            )

        with BipartiteGraph(materialize(_collapse_leaf_owners(links))) as graph:
            contributions = _compute_item_contributions(
                graph, graph.degrees().withColumn("score", F.lit(1.0))
            )
            for iteration in range(1, iterations):
                if iteration % _CHECKPOINT_INTERVAL == 0:
                    contributions = materialize(contributions)
                contributions = _compute_item_contributions(
                    graph, compute_owner_scores(graph.send(contributions, "item"))
                )
            scores = checkpointer.result(
                compute_owner_scores(salted_lookup_join(links, contributions, "item"))
            )
        return scores.withColumn(
            "score", F.col("score") / scores.agg(F.count("*")).scalar()
        )


def bfs_from_max_degree(links: DataFrame) -> DataFrame:
    """Return each `owner`'s `distance` from the highest-degree owner, or null if unreachable.

    `via` is the owner's smallest predecessor on a shortest path.
    """
    with IterationCheckpointer(links.sparkSession) as checkpointer:
        links, _ = compact_links(checkpointer, links)
        degrees, n_owners = materialize_and_count(links.groupBy("owner").count())
        null_owner = F.lit(None).cast(links.schema["owner"].dataType)
        source = degrees.orderBy(F.desc("count"), "owner").limit(1)
        initial_frontier = source.select(
            "owner", F.lit(0).alias("distance"), null_owner.alias("via")
        )
        frontier, frontier_size = materialize_and_count(initial_frontier)
        levels, n_unvisited = [frontier], n_owners - frontier_size
        while frontier_size:
            with BipartiteGraph(links) as graph:
                # Once half of the remaining owners are visited, pruning their links is worth the cost.
                prune_threshold = -1 if is_small_input(links) else n_unvisited // 2
                while True:
                    frontier, frontier_size = materialize_and_count(
                        _expand_frontier(graph, levels)
                    )
                    levels.append(frontier)
                    n_unvisited -= frontier_size
                    if not frontier_size or n_unvisited <= prune_threshold:
                        break
            if frontier_size:
                remaining_links = salted_lookup_join(
                    links, union_all(levels[:-1]), "owner", how="left_anti"
                )
                links, _ = checkpointer.advance(remaining_links, replacing=True)
        checkpointer.finish()
        return checkpointer.result(
            _aggregate_min_distance(
                union_all([*levels, degrees.select("owner")]), "owner"
            )
        )


def _expand_frontier(graph: BipartiteGraph, levels: list[DataFrame]) -> DataFrame:
    messages = levels[-1].selectExpr(
        "owner", "distance + 1 AS distance", "owner AS via"
    )
    items = _aggregate_min_distance(graph.send(messages, "owner"), "item")
    neighbours = _aggregate_min_distance(graph.send(items, "item"), "owner")
    # Any already visited neighbour of the frontier must be in one of the last two levels.
    return neighbours.join(union_all(levels[-2:]).hint("shuffle_hash"), "owner", "anti")


def _aggregate_min_distance(paths: DataFrame, node_col: str) -> DataFrame:
    return paths.groupBy(node_col).agg(
        F.min("distance").alias("distance"), F.min("via").alias("via")
    )


def _compute_item_contributions(graph: BipartiteGraph, scores: DataFrame) -> DataFrame:
    """Compute each item's per-owner contribution: the weighted mean of its incoming contributions."""
    incoming = graph.send(
        scores.selectExpr("owner", "score / degree AS share"), "owner"
    )
    return incoming.groupBy("item").agg(
        F.expr("sum(weight * share) / sum(weight) AS share")
    )


def _collapse_leaf_owners(links: DataFrame) -> DataFrame:
    """Collapse each item's degree-1 owners into one row, with their count as `weight`.

    These owners all have the same score, so a single representative is enough.
    """
    with_degrees = salted_lookup_join(links, links.groupBy("owner").count(), "owner")
    group_key = F.when(F.col("count") > 1, F.col("owner")).alias("pool")
    grouped = with_degrees.groupBy("item", group_key)
    return grouped.agg(
        F.min("owner").alias("owner"), F.count("*").alias("weight")
    ).drop("pool")
