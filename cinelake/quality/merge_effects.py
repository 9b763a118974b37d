"""Merge impact checks: key conflicts, column changes and stale rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions.json_lists import with_parsed
from cinelake.operators.dedupe import deduplicate_by_max
from cinelake.operators.merge import find_duplicate_source_keys
from cinelake.operators.sizing import split_by_candidate_keys
from cinelake.operators.skew import salted_lookup_join
from cinelake.plans.normalise import (
    movie_id,
    recency_key,
    build_silver_rows,
    explode_records,
)
from cinelake.quality.entries import ENTRY_KEY_COLUMNS, select_entry_keys
from cinelake.schema import FEEDS, LISTS, MOVIES, MOVIES_FEED, RECENCY, Feed, TableSpec
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import union_all


def merge_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """List duplicate merge keys in the source, and whether each would fail a strict merge."""
    catalogue = Catalogue(spark, folder)
    bronze_dfs = {feed: catalogue.bronze(feed) for feed in FEEDS}
    silver_dfs = {spec: catalogue.table(spec) for spec in LISTS if spec.can_conflict}
    source_df = union_all(
        select_entry_keys(
            explode_records(bronze_dfs[spec.feed], spec)
            .select(*spec.identity)
            .distinct(),
            spec,
        )
        for spec in silver_dfs
    )
    conflicts_df = find_duplicate_source_keys(
        _read_stored_entries(silver_dfs, bronze_dfs), source_df, ENTRY_KEY_COLUMNS
    )
    return conflicts_df.withColumn("blocks_merge", F.col("target_rows") > 0)


def merge_column_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each `movies` column that a merge would keep, change, fill or null out.

    Source nulls overwrite target values, so `n_erased` reveals a source column that has become
    unparseable before any data is lost. The result is empty if no source movie is in the target.
    """
    catalogue = Catalogue(spark, folder)
    bronze_df = catalogue.bronze(MOVIES_FEED)
    target_df, _ = split_by_candidate_keys(
        catalogue.table(MOVIES), bronze_df.select(movie_id(MOVIES_FEED))
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.equal_null(f"old.{name}", f"new.{name}").alias("is_same"),
            F.isnull(f"old.{name}").alias("was_null"),
            F.isnull(f"new.{name}").alias("is_null"),
        )
        for name in MOVIES.film_columns
    ]
    return (
        target_df.alias("old")
        .join(
            build_silver_rows(bronze_df, MOVIES).alias("new"),
            F.expr("old.movie_id = new.movie_id"),
        )
        .select(F.inline(F.array(*comparisons)))
        .groupBy("column_name")
        .agg(
            F.expr("count_if(is_same) AS n_kept"),
            F.expr("count_if(NOT (is_same OR was_null OR is_null)) AS n_changed"),
            F.expr("count_if(was_null AND NOT is_null) AS n_filled"),
            F.expr("count_if(is_null AND NOT was_null) AS n_erased"),
        )
    )


def stale_list_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Find silver entries missing from a movie's latest record; merges never delete them.

    A missing or malformed list in that record is inconclusive and is skipped.
    """
    catalogue = Catalogue(spark, folder)
    silver_dfs = {spec: catalogue.table(spec) for spec in LISTS}
    bronze_dfs = {feed: catalogue.bronze(feed) for feed in FEEDS}
    latest_lists_df = union_all(
        _get_latest_lists(df, feed) for feed, df in bronze_dfs.items()
    )
    return (
        salted_lookup_join(
            _read_stored_entries(silver_dfs, bronze_dfs),
            latest_lists_df,
            "table_name",
            "movie_id",
        )
        .filter(~F.array_contains("listed_keys", F.col("entry_key")))
        .groupBy(*ENTRY_KEY_COLUMNS, "is_placeholder")
        .agg(F.count("*").alias("stored_rows"))
        .select(*ENTRY_KEY_COLUMNS, "stored_rows", "is_placeholder")
    )


def _read_stored_entries(
    silver_dfs: Mapping[TableSpec, DataFrame], bronze_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Return the silver entries for all movies in bronze; other movies may be included too."""
    entries_df = union_all(
        select_entry_keys(df, spec) for spec, df in silver_dfs.items()
    )
    movie_ids_df = union_all(
        df.select(movie_id(feed)) for feed, df in bronze_dfs.items()
    )
    candidates_df, _ = split_by_candidate_keys(entries_df, movie_ids_df)
    return candidates_df


def _get_latest_lists(bronze_df: DataFrame, feed: Feed) -> DataFrame:
    lists_df = bronze_df.select(
        movie_id(feed), recency_key(), *[spec.name for spec in feed.lists]
    )
    latest_df = deduplicate_by_max(
        lists_df.filter("movie_id IS NOT NULL"), ["movie_id"], RECENCY
    )
    return latest_df.select(
        "movie_id", F.inline(F.array(*map(_extract_list_keys, feed.lists)))
    )


def _extract_list_keys(spec: TableSpec) -> Column:
    """Extract a cell's entry keys as strings; `listed_keys` is null if it is not a valid list."""
    placeholder = F.lit(str(spec.placeholder))

    def extract_key(element: Column) -> Column:
        return F.coalesce(element[spec.entry_key].cast("string"), placeholder)

    def extract_keys(parsed: Column) -> Column:
        return F.when(F.size(parsed) == 0, F.array(placeholder)).otherwise(
            F.transform(parsed, extract_key)
        )

    listed_keys = with_parsed(spec.name, spec.element_columns, extract_keys).alias(
        "listed_keys"
    )
    return F.struct(F.lit(spec.name).alias("table_name"), listed_keys)
