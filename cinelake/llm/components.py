"""Connected components by iterative graph contraction, first within and then across partitions.

Each task finds the local components of its partition's edges and labels each with one of its nodes.
A node with several labels creates edges between those labels, and only these edges are passed to
the next iteration. Labels are chosen at random, so even a path graph shrinks by a constant factor,
and a high-degree node immediately reduces to one label per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.steps import Batches
from cinelake.llm.words import mix64
from cinelake.operators.skew import salted_lookup_join
from cinelake.sources.scratch import materialize

# Processing this many edges takes about 100 MB of memory per task.
MAX_EDGES_PER_TASK = 1_000_000


def find_connected_components(
    pairs: DataFrame, task_links: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` in the materialized id pairs to `group`, its component's representative."""
    edges, levels = pairs.toDF("u", "v"), []
    while (n_edges := edges.count()) or not levels:
        partitioned_edges = edges.repartition(n_edges // task_links + 1)
        labels = _find_local_components(partitioned_edges, seed=len(levels)).groupBy(
            "node"
        )
        levels.append(
            materialize(labels.agg(F.sort_array(F.collect_set("group")).alias("names")))
        )
        edges = (
            levels[-1]
            .selectExpr("names[0] AS u", "explode(names) AS v")
            .filter("u != v")
        )

    *earlier_levels, components = (
        level.selectExpr("node", "names[0] AS group") for level in levels
    )
    for level in reversed(earlier_levels):
        joined = salted_lookup_join(
            level, components.toDF("group", "later"), "group", how="left"
        )
        components = materialize(
            joined.select("node", F.coalesce("later", "group").alias("group"))
        )
    return components


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    def label_partition(batches: Batches) -> Batches:
        if edge_arrays := [
            np.column_stack([batch["u"], batch["v"]]) for batch in batches
        ]:
            endpoints = np.concatenate(edge_arrays).ravel()
            hashes = mix64(endpoints.view(np.uint64) + np.uint64(seed))
            _, first_idx, inverse = np.unique(
                hashes, return_index=True, return_inverse=True
            )
            nodes = endpoints[first_idx]
            roots = _find_roots(inverse[0::2], inverse[1::2], len(first_idx))
            yield pa.record_batch({"node": nodes, "group": nodes[roots]})

    return edges.mapInArrow(label_partition, "node bigint, group bigint")


def _find_roots(u: np.ndarray, v: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest index in each node's component, using union-find with path compression."""
    parents = np.arange(n_nodes)
    while len(u):
        np.minimum.at(parents, np.maximum(u, v), np.minimum(u, v))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[u] != parents[v]
        u = parents[u[roots_differ]]
        v = parents[v[roots_differ]]
    return parents
