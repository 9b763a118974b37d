"""Compaction of the bronze folders, which accumulate small files and duplicate records daily."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.daily import bootstrap_bronze
from cinelake.plans.normalise import movie_id
from cinelake.schema import FEEDS, LANDING_COLUMNS, Feed
from cinelake.session import run_concurrently
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import union_all
from cinelake.sources.lake import Lake
from cinelake.sources.scratch import materialize_and_count

COMPACT_FILE_ROWS = 200_000


def compact_feed(
    lake: Lake, feed: Feed, rows_per_file: int = COMPACT_FILE_ROWS
) -> DataFrame:
    """Deduplicate a feed by content, keeping the latest row, and report the retained rows.

    Silver tables also keep the latest row, so they are unaffected. Old batches are retired rather
    than deleted, and the list of ingested files stays valid. A running stream treats the compacted
    files as new input, which affects only the hourly counts.
    """
    folder = lake.bronze(feed)
    folder.settle()
    entries = folder.location.names()
    reader = lake.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
    bronze_df = reader.parquet(folder.location.path) if entries else folder.read()

    content_columns = [
        name for name in bronze_df.columns if name not in {*LANDING_COLUMNS, "file_id"}
    ]
    # Grouping normalises -0.0 to 0.0, so take only strings from the grouping key and all other
    # columns from the latest row.
    latest_columns = [
        name
        for name, dtype in bronze_df.dtypes
        if name not in content_columns or dtype != "string"
    ]
    # Put the hash first so that most key comparisons can skip the long string columns.
    grouped_df = bronze_df.groupBy(F.xxhash64(*content_columns), *content_columns).agg(
        F.max_by(F.struct(*latest_columns), F.struct("exported_at", "record_no")).alias(
            "newest"
        ),
        F.count("*").alias("n_rows"),
        F.min("exported_at").alias("first_exported_at"),
    )
    columns = [
        f"newest.{name}" if name in latest_columns else name
        for name in bronze_df.columns
    ]
    deduped_df, n_deduped = materialize_and_count(
        grouped_df.select(*columns, "n_rows", "first_exported_at")
    )

    if n_files := math.ceil(n_deduped / rows_per_file):
        folder.replace(
            entries,
            deduped_df.select(*bronze_df.columns).repartition(n_files),
            {},
            rows_per_file,
        )
    feed_name = F.lit(feed.name).alias("feed")
    return deduped_df.select(
        feed_name, *LANDING_COLUMNS, movie_id(feed), "n_rows", "first_exported_at"
    )


def compact_bronze(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    rows_per_file: int = COMPACT_FILE_ROWS,
) -> DataFrame:
    """Compact both bronze folders into large files, deduplicating rows by content.

    Each retained row is reported with its duplicate group's `n_rows` and `first_exported_at`.
    An empty bronze folder in the lake at `output` is bootstrapped from the catalogue.
    """
    lake = Lake(spark, output)
    bootstrap_bronze(lake, Catalogue(spark, folder))
    reports = run_concurrently(
        spark, lambda feed: compact_feed(lake, feed, rows_per_file), FEEDS
    )
    return union_all(reports)
