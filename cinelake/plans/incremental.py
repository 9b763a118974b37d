"""Incrementally load the movies table with the bronze rows landed since the last run."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.operators.sizing import split_by_candidate_keys
from cinelake.plans.folding import upsert_latest
from cinelake.plans.normalise import build_merge_source, movie_id, explode_records
from cinelake.schema import MOVIES, MOVIES_FEED, RECENCY
from cinelake.sources.batch_folder import BATCH_PREFIX
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import create_empty_df, union_all
from cinelake.sources.lake import Lake
from cinelake.sources.location import Location
from cinelake.sources.parquet_files import read_with_required_columns

JOB = "incremental_movies"

# The table's commit marker groups bronze inputs by watermark: the last landing day loaded from them.
_PROGRESS = "loaded_through"
_NOTHING = date.min.isoformat()
_EVERYTHING = date.max.isoformat()


def load_new_deliveries(
    lake: Lake, bronze: Location, through: date | None = None
) -> DataFrame:
    """Load pending rows landed on or before `through` and return a per-movie change report.

    The table checkpoints the batches and files it has loaded, so they are not read again and new
    ones are loaded even if backdated. The checkpoint is committed atomically with the rows, so an
    interrupted run is safe to retry. Rows with a null movie id are quarantined.
    """
    table = lake.silver(MOVIES)
    progress = _get_load_progress(lake, bronze)
    end_date = through.isoformat() if through else _EVERYTHING
    pending_df = _read_pending_rows(bronze, progress, end_date)
    valid_df = pending_df.filter(F.col("id").isNotNull())
    movie_ids_df = valid_df.select(movie_id(MOVIES_FEED))
    existing_df = table.read_around(movie_ids_df)
    if table.exists():
        existing_df, _ = split_by_candidate_keys(existing_df, movie_ids_df)

    if min(progress, default=_EVERYTHING) < end_date:
        new_progress = defaultdict(list)
        for watermark, inputs in progress.items():
            new_progress[max(watermark, end_date)] += inputs
        lake.quarantine(JOB, MOVIES_FEED).append_new_records(
            pending_df.filter(F.col("id").isNull())
        )
        upsert_latest(
            table, explode_records(valid_df, MOVIES), {_PROGRESS: new_progress}
        )
    return _build_change_report(existing_df, build_merge_source(valid_df, MOVIES))


def incremental_daily_load(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Backfill earlier landing days, then load the latest pending day and report its changes.

    Each movie is `inserted`, `updated` (with the changed columns), `unchanged`, or `late` if the
    table already holds a newer row.
    """
    lake = Lake(spark, output)
    bronze = Catalogue(spark, folder).bronze_location(MOVIES_FEED)
    pending_df = _read_pending_rows(
        bronze, _get_load_progress(lake, bronze), _EVERYTHING
    )
    if latest_day := pending_df.agg(F.max("landed_on")).first()[0]:
        load_new_deliveries(lake, bronze, through=latest_day - timedelta(days=1))
    return load_new_deliveries(lake, bronze)


def _get_load_progress(
    lake: Lake, bronze: Location
) -> dict[str, list[tuple[str, int | None]]]:
    """Return the bronze inputs as (relative path, size) pairs, grouped by watermark.

    Batches are immutable, so each is one input and its files are never listed. Any other file is a
    separate input, and is treated as new if it is rewritten with a different size.
    """
    commit_marker = lake.silver(MOVIES).version().mark
    checkpoint = (
        commit_marker.get(_PROGRESS, {}) if isinstance(commit_marker, dict) else {}
    )
    watermarks = {
        tuple(entry): watermark
        for watermark, inputs in checkpoint.items()
        for entry in inputs
    }
    names, root_uri = bronze.names(), bronze.uri
    non_batch_locations = [
        bronze / name for name in names if not name.startswith(BATCH_PREFIX)
    ]
    inputs = [(f"/{name}", None) for name in names if name.startswith(BATCH_PREFIX)]
    for location in non_batch_locations if inputs else [bronze]:
        inputs += [
            (uri.removeprefix(root_uri), size)
            for uri, size in location.file_sizes().items()
        ]
    progress = defaultdict(list)
    for entry in inputs:
        progress[watermarks.get(entry, _NOTHING)].append(entry)
    return progress


def _read_pending_rows(
    bronze: Location, progress: dict[str, list[tuple]], end_date: str
) -> DataFrame:
    """Read the rows landed after each input's watermark, up to and including `end_date`."""
    required_columns = [*MOVIES.bronze_columns, "landed_on"]
    landed_on = F.col("landed_on")
    pending_dfs = [
        read_with_required_columns(
            bronze.spark, [bronze.path + path for path, _ in inputs], required_columns
        ).filter(
            (landed_on > F.lit(watermark).cast("date"))
            & (landed_on <= F.lit(end_date).cast("date"))
        )
        for watermark, inputs in progress.items()
        if watermark < end_date
    ]
    return (
        union_all(pending_dfs)
        if pending_dfs
        else create_empty_df(bronze.spark, MOVIES_FEED.columns)
    )


def _build_change_report(existing_df: DataFrame, source_df: DataFrame) -> DataFrame:
    changed_columns = F.array_compact(
        F.array(
            *[
                F.when(~F.equal_null(f"old.{name}", f"new.{name}"), name)
                for name in sorted(MOVIES.film_columns)
            ]
        )
    )
    action = (
        F.when(F.col("old.movie_id").isNull(), "inserted")
        .when(F.col(f"old.{RECENCY}") > F.col(f"new.{RECENCY}"), "late")
        .when(F.size("differing") > 0, "updated")
        .otherwise("unchanged")
    )
    join_condition = F.col("old.movie_id") == F.col("new.movie_id")
    return (
        source_df.alias("new")
        .join(existing_df.alias("old"), join_condition, "left")
        .withColumn("differing", changed_columns)
        .select(
            "new.movie_id",
            f"new.{RECENCY}.record_no",
            action.alias("action"),
            F.filter("differing", lambda _: action == "updated").alias(
                "changed_columns"
            ),
        )
    )
