"""Streaming upserts from bronze files into the silver tables.

Each stored row tracks its source delivery in a hidden column. A row is only replaced by a more
recent one, so there is no watermark or lateness limit. Each job streams from the catalogue in
`folder`, writes to the lake at `output` and returns the table contents when it stops.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.creation import shallow_clone_tables
from cinelake.plans.folding import upsert_latest
from cinelake.plans.normalise import explode_records
from cinelake.schema import CREDITS_FEED, MOVIES, MOVIES_FEED, TableSpec
from cinelake.session import run_concurrently
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import union_all
from cinelake.sources.lake import Lake
from cinelake.streaming.arrivals import (
    AVAILABLE_NOW,
    Pace,
    read_bronze_stream,
    run_stream,
)


def stream_feed_to_silver(
    catalogue: Catalogue,
    lake: Lake,
    job: str,
    specs: Sequence[TableSpec],
    pace: Pace = AVAILABLE_NOW,
) -> None:
    """Upsert one feed's new files into its silver tables and quarantine rows with a null film id."""
    feed = specs[0].feed
    has_film_id = F.col(feed.film_id).isNotNull()

    def quarantine_null_keys(batch: DataFrame) -> None:
        lake.quarantine(job, feed).append_new_records(batch.filter(~has_film_id))

    def upsert_batch(spec: TableSpec, batch: DataFrame) -> None:
        updates = explode_records(batch.filter(has_film_id), spec)
        upsert_latest(lake.silver(spec), updates)

    def write_batch(batch: DataFrame) -> None:
        writers = [
            quarantine_null_keys,
            *[partial(upsert_batch, spec) for spec in specs],
        ]
        run_concurrently(lake.spark, lambda write: write(batch), writers)

    run_stream(
        read_bronze_stream(catalogue, feed, pace),
        write_batch,
        lake.checkpoint(job),
        pace,
    )


def stream_upsert_movies(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming movies into a shallow clone of the catalogue's movies table."""
    catalogue = Catalogue(spark, folder)
    lake = Lake(spark, output)
    shallow_clone_tables(lake, catalogue, [MOVIES])
    stream_feed_to_silver(catalogue, lake, "stream_movies", [MOVIES], pace)
    return lake.silver(MOVIES).read()


def stream_upsert_movie_lists(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the five film list tables, keeping the latest name per film and entry key."""
    lake = Lake(spark, output)
    stream_feed_to_silver(
        Catalogue(spark, folder), lake, "stream_movie_lists", MOVIES_FEED.lists, pace
    )
    return union_all(
        _read_labelled_rows(lake, spec).select(
            "table_name",
            "movie_id",
            F.col(spec.entry_key).cast("string").alias("entry_key"),
            "name",
        )
        for spec in MOVIES_FEED.lists
    )


def stream_upsert_credits(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the cast and crew tables, keeping the latest row per film and credit id."""
    lake = Lake(spark, output)
    stream_feed_to_silver(
        Catalogue(spark, folder), lake, "stream_credits", CREDITS_FEED.lists, pace
    )
    common_columns = [
        "table_name",
        "movie_id",
        "credit_id",
        "title",
        "id",
        "name",
        "gender",
    ]
    credits = union_all(_read_labelled_rows(lake, spec) for spec in CREDITS_FEED.lists)
    return credits.select(*common_columns, "cast_id", "character", "department", "job")


def _read_labelled_rows(lake: Lake, spec: TableSpec) -> DataFrame:
    return lake.silver(spec).read_or_empty().withColumn("table_name", F.lit(spec.name))
