"""Pruning of list rows that were removed at the source, which merges never delete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.json_lists import parse_list
from cinelake.operators.dedupe import deduplicate_by_max
from cinelake.operators.sizing import split_by_candidate_keys
from cinelake.operators.skew import salted_lookup_join
from cinelake.plans.creation import shallow_clone_tables
from cinelake.plans.normalise import build_merge_source, recency_key
from cinelake.plans.rewriting import rewrite_rows
from cinelake.schema import FEEDS, LISTS, RECENCY, Feed, TableSpec
from cinelake.session import run_concurrently
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import create_literal_df
from cinelake.sources.lake import Lake
from cinelake.sources.scratch import materialize, temporary_scratch
from cinelake.sources.table import Table

_REPORT = {
    "table_name": "string",
    **dict.fromkeys(
        ["rows_before", "rows_deleted", "rows_added", "rows_after"], "bigint"
    ),
}


def prune_stale_rows(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Delete entries missing from a movie's latest record, and report row counts per table.

    A list is used only if every element has a valid key, since an element without one could match
    any existing entry. When a movie loses rows, the same commit inserts any missing entries from
    its latest list, or the placeholder if that list is empty, so no movie disappears from a table.

    Operates on the lake at `output`, cloning missing tables from the catalogue. The job is
    idempotent. A load that reads older records reinserts their entries, so pruning must run after
    every load.
    """
    lake = Lake(spark, output)
    catalogue = Catalogue(spark, folder)
    bronze_dfs = {feed: catalogue.bronze(feed, feed.lists) for feed in FEEDS}
    shallow_clone_tables(lake, catalogue, LISTS)

    def prune(spec: TableSpec) -> tuple:
        table = lake.silver(spec)
        n_before = table.read().count()
        with temporary_scratch():
            n_deleted = _prune_table(table, spec, latest_dfs[spec.feed])
        n_after = table.read().count()
        return spec.name, n_before, n_deleted, n_after - n_before + n_deleted, n_after

    with temporary_scratch():
        latest_dfs = {
            feed: materialize(_get_latest_records(df, feed))
            for feed, df in bronze_dfs.items()
        }
        return create_literal_df(spark, run_concurrently(spark, prune, LISTS), _REPORT)


def _get_latest_records(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    required_columns = dict.fromkeys(
        name for spec in feed.lists for name in spec.bronze_columns
    )
    records_df = bronze_df.select(*required_columns, recency_key()).dropna(
        subset=feed.film_id
    )
    return deduplicate_by_max(records_df, [feed.film_id], RECENCY).drop(RECENCY)


def _is_valid_list(spec: TableSpec) -> Column:
    keys = parse_list(spec.name, spec.element_columns)[spec.entry_key]
    return F.forall(keys, lambda key: key != spec.placeholder)


def _prune_table(table: Table, spec: TableSpec, latest_df: DataFrame) -> int:
    """Prune one table, and return the number of rows deleted."""
    source_df = materialize(
        build_merge_source(latest_df.filter(_is_valid_list(spec)), spec)
    )
    source_ids_df = source_df.select("movie_id")
    candidates_df, _ = split_by_candidate_keys(
        table.read_around(source_ids_df), source_ids_df
    )
    stale_counts_df = materialize(
        candidates_df.groupBy(*spec.merge_key)
        .count()
        .join(source_df, spec.merge_key, "left_anti")
        .groupBy("movie_id")
        .agg(F.sum("count").alias("stale_rows"))
        .join(source_ids_df.distinct(), "movie_id", "left_semi")
    )

    def sync_entries(target_df: DataFrame) -> DataFrame:
        current_df = salted_lookup_join(
            source_df, stale_counts_df, "movie_id", how="left_semi"
        )
        unaffected_df = salted_lookup_join(
            target_df, stale_counts_df, "movie_id", how="left_anti"
        )
        retained_df = salted_lookup_join(
            target_df, current_df, *spec.merge_key, how="left_semi"
        )
        inserts_df = current_df.join(
            target_df.select(*spec.merge_key).distinct(), spec.merge_key, "anti"
        )
        return unaffected_df.unionByName(retained_df).unionByName(inserts_df)

    n_deleted = stale_counts_df.agg(F.sum("stale_rows")).first()[0] or 0
    if n_deleted:
        # Preserve the state that the table's regular writer stores in the version's `mark`.
        rewrite_rows(table, stale_counts_df, sync_entries, table.version().mark)
    return n_deleted
