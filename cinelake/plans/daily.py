"""Daily pipeline: for each feed, land the exports, recreate the tables and reload all of bronze."""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.plans.creation import create_tables
from cinelake.plans.landing import ROWS_PER_FILE, land_exports, current_landing_day
from cinelake.plans.loading import load_feed
from cinelake.plans.normalise import movie_id
from cinelake.schema import CREDITS_FEED, FEEDS, MOVIES_FEED, TABLES, Feed, TableSpec
from cinelake.session import run_concurrently
from cinelake.sources.catalogue import Catalogue, read_bronze
from cinelake.sources.frames import union_all
from cinelake.sources.lake import Lake

RETRY_PAUSE_SECONDS = 5.0

log = logging.getLogger(__name__)


class DailyRunError(RuntimeError):
    """Raised when any feed's task chain fails. `failures` maps feed names to their last error."""

    def __init__(self, failures: dict[str, Exception]) -> None:
        super().__init__(
            "; ".join(f"{feed} failed: {error}" for feed, error in failures.items())
        )
        self.failures = failures


def run_daily(
    lake: Lake,
    exports_df: DataFrame,
    feeds: Sequence[Feed] = FEEDS,
    day: date | None = None,
    pause: float = RETRY_PAUSE_SECONDS,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Run each feed's task chain: land, create, load.

    A failed task is retried once after `pause` seconds. If it fails again, its chain stops, other
    feeds continue, and the run ends with a `DailyRunError`. Each run processes all pending exports,
    so missed days need no backfill. Each table's commit marker records the last task to write it
    and the state of bronze at the time, so a rerun skips completed work.
    """
    day = day or current_landing_day()

    def land(feed: Feed) -> None:
        lake.bronze(feed).settle()
        land_exports(lake, exports_df, feed, day, rows_per_file)

    def create(feed: Feed) -> None:
        created_marker, loaded_marker = _build_commit_markers(lake, feed, day)
        pending_specs = [
            s
            for s in feed.tables
            if lake.silver(s).version().mark not in (created_marker, loaded_marker)
        ]
        folder = lake.bronze(feed).location
        if pending_specs and folder.names():
            # Validate bronze first to avoid truncating tables for a load that cannot succeed.
            read_bronze(folder, pending_specs)
        create_tables(lake, pending_specs, created_marker)

    def load(feed: Feed) -> None:
        _, loaded_marker = _build_commit_markers(lake, feed, day)
        folder = lake.bronze(feed).location
        if folder.names():
            load_feed(lake, read_bronze(folder), feed, mark=loaded_marker)

    def run_feed_tasks(feed: Feed) -> Exception | None:
        try:
            for task in (land, create, load):
                _run_with_retry(task, feed, pause)
        except Exception as error:
            log.exception("The %s chain stopped", feed.name)
            return error
        return None

    results = zip(feeds, run_concurrently(lake.spark, run_feed_tasks, feeds))
    failures = {feed.name: error for feed, error in results if error}
    if failures:
        raise DailyRunError(failures)


def bootstrap_bronze(
    lake: Lake, catalogue: Catalogue, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Seed the lake's empty bronze folders with the catalogue's bronze rows."""

    def seed_feed(feed: Feed) -> None:
        if (
            not lake.bronze(feed).location.names()
            and catalogue.bronze_location(feed).names()
        ):
            null_file_id = F.lit(None).cast("bigint")
            lake.bronze(feed).append(
                catalogue.bronze(feed).withColumn("file_id", null_file_id)
            )

    run_concurrently(lake.spark, seed_feed, feeds)


def compute_lake_totals(lake: Lake) -> DataFrame:
    """Count the rows, distinct movies and null movie ids in each bronze folder and silver table."""
    dfs_by_table = {
        f"bronze_{f.name}": lake.bronze(f).read().select(movie_id(f)) for f in FEEDS
    }
    dfs_by_table.update({spec.name: lake.silver(spec).read() for spec in TABLES})
    combined_df = union_all(
        df.select(F.lit(name).alias("table_name"), "movie_id")
        for name, df in dfs_by_table.items()
    )
    null_key_count = F.when(F.col("movie_id").isNull(), F.col("count")).otherwise(0)
    return (
        combined_df.groupBy("table_name", "movie_id")
        .count()
        .groupBy("table_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("movie_id").alias("n_films"),
            F.sum(null_key_count).alias("n_keyless"),
        )
    )


def daily_movies_chain(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the movies chain and count rows and placeholders per movie in its six tables."""
    silver_df = _run_chain(spark, folder, output, MOVIES_FEED)
    return silver_df.groupBy("table_name", "movie_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_placeholder").alias("n_placeholders"),
    )


def daily_credits_chain(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the credits chain and count rows, placeholders and people per movie in both tables."""
    silver_df = _run_chain(spark, folder, output, CREDITS_FEED)
    return silver_df.groupBy("table_name", "movie_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if("is_placeholder").alias("n_placeholders"),
        F.count_distinct("id").alias("n_people"),
    )


def _run_chain(
    spark: SparkSession, folder: str, output: str | None, feed: Feed
) -> DataFrame:
    lake = Lake(spark, output)
    catalogue = Catalogue(spark, folder)
    bootstrap_bronze(lake, catalogue, [feed])
    run_daily(lake, catalogue.exports(), [feed])
    return union_all(_read_labelled_rows(lake, spec) for spec in feed.tables)


def _read_labelled_rows(lake: Lake, spec: TableSpec) -> DataFrame:
    is_placeholder = (
        F.col(spec.entry_key) == spec.placeholder if spec.entry_key else F.lit(False)
    )
    labels = {"table_name": F.lit(spec.name), "is_placeholder": is_placeholder}
    return lake.silver(spec).read().withColumns(labels)


def _build_commit_markers(lake: Lake, feed: Feed, day: date) -> tuple[str, str]:
    """Return the commit markers for this run's create and load tasks."""
    listing = "/".join(lake.bronze(feed).location.names())
    run_id = f"on {day} from {hashlib.sha256(listing.encode()).hexdigest()}"
    return f"created {run_id}", f"loaded {run_id}"


def _run_with_retry(task: Callable[[Feed], None], feed: Feed, pause: float) -> None:
    label = f"{task.__name__} {feed.name}"
    try:
        task(feed)
    except Exception as error:
        log.warning("%s failed, trying again in %s s: %s", label, pause, error)
        time.sleep(pause)
        task(feed)
    log.info("%s is done", label)
