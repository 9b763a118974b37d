"""Rollback of one landing day's bad records from bronze and silver."""

from __future__ import annotations

from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.skew import salted_lookup_join
from cinelake.plans.daily import bootstrap_bronze
from cinelake.plans.normalise import build_merge_source, movie_id
from cinelake.plans.rewriting import rewrite_rows
from cinelake.schema import FEEDS, TABLES, Feed, TableSpec
from cinelake.session import run_concurrently
from cinelake.sources.batch_folder import BatchFolder
from cinelake.sources.catalogue import Catalogue, read_bronze
from cinelake.sources.frames import union_all
from cinelake.sources.lake import Lake
from cinelake.sources.location import literal_pattern, strip_scheme
from cinelake.sources.scratch import materialize

WITHDRAWN = "withdrawn"
# Default landing day for dry runs.
EXAMPLE_DAY = date(2025, 3, 7)


def retract_day(lake: Lake, day: date) -> DataFrame:
    """Retract the rows that landed on `day`, and rebuild their movies from the remaining records.

    Retracted rows are stored as an attachment of the replacement bronze batch, which loads ignore.
    Silver must have been built from this bronze: data from any other source is lost for the
    affected movies. An interrupted run can be completed by rerunning it.

    Returns the changed movies per table, with `rows_removed`, `rows_restored` and `rows_after`.
    """
    for spec in TABLES:
        lake.silver(spec).existing_version()

    def retract_feed(feed: Feed) -> list[DataFrame]:
        folder = lake.bronze(feed)
        _retract_bronze_rows(folder, day)
        retracted_df = folder.attached(WITHDRAWN, feed.columns).filter(
            F.col("landed_on") == day
        )
        movie_ids_df = materialize(
            _add_film_join_key(retracted_df.select(movie_id(feed)).distinct())
        )
        bronze_df = _read_bronze_records(folder, feed).withColumn(
            "film", F.struct(movie_id(feed))
        )
        remaining_df = materialize(
            salted_lookup_join(bronze_df, movie_ids_df, "film", how="left_semi")
        )
        return run_concurrently(
            lake.spark,
            lambda s: _rebuild_film_rows(lake, s, movie_ids_df, remaining_df),
            feed.tables,
        )

    return union_all(
        df
        for reports in run_concurrently(lake.spark, retract_feed, FEEDS)
        for df in reports
    )


def retract_landing_day(
    spark: SparkSession, folder: str, output: str | None = None, day: date | None = None
) -> DataFrame:
    """Roll back one landing day from bronze and silver, and report the movies that changed.

    Data missing from the lake at `output` is first bootstrapped from the catalogue's bronze.
    `day` is required except in a dry run, where it defaults to 7 March 2025.
    """
    if output and not day:
        raise ValueError("name the day to retract")
    lake = Lake(spark, output)
    bootstrap_bronze(lake, Catalogue(spark, folder))

    def build_table(spec: TableSpec) -> None:
        lake.silver(spec).replace(
            build_merge_source(lake.bronze(spec.feed).read(), spec)
        )

    run_concurrently(
        spark, build_table, [spec for spec in TABLES if not lake.silver(spec).exists()]
    )
    return retract_day(lake, day or EXAMPLE_DAY)


def _read_bronze_records(folder: BatchFolder, feed: Feed) -> DataFrame:
    return (
        read_bronze(folder.location, feed.tables)
        if folder.location.names()
        else folder.read()
    )


def _retract_bronze_rows(folder: BatchFolder, day: date) -> None:
    """Remove the rows that landed on `day`, rewriting only the affected batches and files."""
    folder.settle()
    if not folder.location.names():
        return
    is_retracted = F.col("landed_on") == day
    root = strip_scheme(folder.location.uri)
    file_uris = (
        folder.read()
        .filter(is_retracted)
        .select("_metadata.file_path")
        .distinct()
        .toArrow()[0]
    )
    relative_paths = (
        strip_scheme(unquote(uri)).removeprefix(root) for uri in file_uris.to_pylist()
    )
    if entries := {path.split("/")[1] for path in relative_paths}:
        paths = [literal_pattern((folder.location / name).path) for name in entries]
        df = folder.spark.read.parquet(
            *paths, recursiveFileLookup=True, mergeSchema=True
        )
        folder.replace(
            entries, df.filter(~is_retracted), {WITHDRAWN: df.filter(is_retracted)}
        )


def _add_film_join_key(rows: DataFrame) -> DataFrame:
    """Add a null-safe join key by wrapping `movie_id` in a struct."""
    return rows.withColumn("film", F.struct("movie_id"))


def _rebuild_film_rows(
    lake: Lake, spec: TableSpec, movie_ids_df: DataFrame, remaining_df: DataFrame
) -> DataFrame:
    """Rebuild the given movies' rows from their remaining records, and report the differences."""
    table = lake.silver(spec)
    rebuilt_df = materialize(build_merge_source(remaining_df, spec))
    existing_df = salted_lookup_join(
        _add_film_join_key(table.read_around(movie_ids_df)),
        movie_ids_df,
        "film",
        how="left_semi",
    )
    tagged_dfs = [
        df.select(*spec.columns, F.lit(df is rebuilt_df).alias("is_after"))
        for df in (existing_df, rebuilt_df)
    ]
    report_df = materialize(
        union_all(tagged_dfs)
        .groupBy(*spec.columns)
        .agg(
            F.count_if(~F.col("is_after")).alias("before"),
            F.count_if("is_after").alias("after"),
        )
        .groupBy(F.lit(spec.name).alias("table_name"), "movie_id")
        .agg(
            F.expr("sum(greatest(before - after, 0)) AS rows_removed"),
            F.expr("sum(greatest(after - before, 0)) AS rows_restored"),
            F.expr("sum(after) AS rows_after"),
        )
        .filter("rows_removed + rows_restored > 0")
    )

    def replace_affected_rows(target_df: DataFrame) -> DataFrame:
        unaffected_df = salted_lookup_join(
            _add_film_join_key(target_df), movie_ids_df, "film", how="left_anti"
        )
        return unaffected_df.drop("film").unionByName(rebuilt_df)

    # Rewrite even rows with unchanged values if their recency metadata is from a retracted record.
    if (
        not existing_df.select(*rebuilt_df.columns).exceptAll(rebuilt_df).isEmpty()
        or not report_df.isEmpty()
    ):
        rewrite_rows(table, movie_ids_df, replace_affected_rows, table.version().mark)
    return report_df
