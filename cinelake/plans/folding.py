"""Merge new rows into a table that holds one row per key."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.dedupe import deduplicate_by_max
from cinelake.operators.skew import HotKeys, salted_lookup_join
from cinelake.plans.rewriting import rewrite_rows
from cinelake.schema import RECENCY
from cinelake.sources.scratch import materialize_and_count, temporary_scratch
from cinelake.sources.table import Table


def reduce_into_table(
    table: Table, source_df: DataFrame, reducer: Callable[[DataFrame], DataFrame]
) -> None:
    """For each table key in `source_df`, upsert the result of reducing its new and existing rows.

    `reducer` must return one row per key. If it is insensitive to input order and duplicates, like
    a minimum, the merge is idempotent and handles late-arriving rows. The table is created if it
    does not exist.
    """

    def merge_reduced(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        hot_keys = HotKeys.find(target_df, *table.keys)
        update_keys_df = updates_df.select(*table.keys)
        matched_df, unmatched_df = (
            hot_keys.join(target_df, update_keys_df, how)
            for how in ("left_semi", "left_anti")
        )
        return reducer(updates_df.unionByName(matched_df)).unionByName(unmatched_df)

    _apply_update(table, reducer(source_df), merge_reduced)


def upsert_latest(table: Table, source_df: DataFrame, mark: Any = None) -> None:
    """Upsert the latest row for each key, unless the existing row is at least as recent.

    Matched rows with no recency value are always replaced. The table is created if it does not exist.
    """
    keys = table.keys

    def merge_latest(target_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        max_recency_df = target_df.groupBy(*keys).agg(F.max(RECENCY).alias("_latest"))
        is_newer = F.coalesce(F.col(RECENCY) > F.col("_latest"), F.lit(True))
        newer_df = (
            updates_df.join(max_recency_df, keys, "left")
            .filter(is_newer)
            .drop("_latest")
        )
        return salted_lookup_join(
            target_df, newer_df.select(*keys), *keys, how="left_anti"
        ).unionByName(newer_df)

    _apply_update(
        table, deduplicate_by_max(source_df, keys, RECENCY), merge_latest, mark
    )


def _apply_update(
    table: Table,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    mark: Any = None,
) -> None:
    with temporary_scratch():
        # Materialize the updates so Spark plans the joins with accurate size statistics.
        updates_df, n_rows = materialize_and_count(updates_df, table.spark)
        if not table.exists():
            table.replace(updates_df, mark)
        elif n_rows or mark:
            rewrite_rows(
                table,
                updates_df,
                lambda target_df: merge_fn(target_df, updates_df),
                mark,
            )
