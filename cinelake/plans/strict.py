"""Load a feed table by table, stopping at the first ambiguous merge."""

from __future__ import annotations

import logging
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from cinelake.operators.merge import find_duplicate_source_keys
from cinelake.plans.creation import shallow_clone_tables
from cinelake.plans.loading import merge_table
from cinelake.plans.normalise import movie_id, build_silver_rows
from cinelake.schema import Feed, TableSpec, select_feeds
from cinelake.session import run_concurrently
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import create_literal_df
from cinelake.sources.lake import Lake

MERGED = "merged"
FAILED = "failed"
SKIPPED = "skipped"

log = logging.getLogger(__name__)

_REPORT = {
    "table_name": "string",
    "status": "string",
    **dict.fromkeys(
        ["ambiguous_keys", "rows_before", "rows_changed", "rows_after"], "bigint"
    ),
}


def strict_feed_load(
    spark: SparkSession, folder: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Merge one or both feeds, each up to its first ambiguous table, and report per-table status.

    A key is ambiguous if it matches a target row and multiple source rows. A feed's first table
    with such a key is reported as `failed` and its later tables as `skipped`; none of these are
    modified. Bronze is read from `folder`, and the target tables are in the lake at `output`.
    """
    lake = Lake(spark, output)
    catalogue = Catalogue(spark, folder)
    bronze = {
        feed_spec: catalogue.bronze(feed_spec, feed_spec.tables)
        for feed_spec in select_feeds(feed)
    }
    shallow_clone_tables(
        lake, catalogue, [spec for feed_spec in bronze for spec in feed_spec.tables]
    )
    reports = run_concurrently(
        spark,
        lambda feed_spec: _load_feed_strict(lake, bronze[feed_spec], feed_spec),
        bronze,
    )
    return create_literal_df(
        spark, [row for report in reports for row in report], _REPORT
    )


def _load_feed_strict(lake: Lake, bronze: DataFrame, feed: Feed) -> list[tuple]:
    """Validate all tables, then merge those before the first ambiguous one.

    The merges are independent, so they run concurrently.
    """

    def count_ambiguous_keys(spec: TableSpec) -> int:
        if not spec.can_conflict:
            return 0
        target = lake.silver(spec).read_around(bronze.select(movie_id(feed)))
        duplicates = find_duplicate_source_keys(
            target, build_silver_rows(bronze, spec), spec.merge_key
        )
        return duplicates.filter("target_rows > 0").count()

    ambiguous_counts = dict(
        zip(
            feed.tables, run_concurrently(lake.spark, count_ambiguous_keys, feed.tables)
        )
    )
    mergeable_specs = list(
        takewhile(lambda spec: not ambiguous_counts[spec], feed.tables)
    )

    def load_table(spec: TableSpec) -> tuple:
        rows_before = lake.silver(spec).read().count()
        if spec in mergeable_specs:
            rows_changed = merge_table(lake, bronze, spec).rows_changed
            return (
                spec.name,
                MERGED,
                0,
                rows_before,
                rows_changed,
                lake.silver(spec).read().count(),
            )
        status = FAILED if spec is feed.tables[len(mergeable_specs)] else SKIPPED
        if status == FAILED:
            log.error(
                "%s stopped at %s: %d ambiguous keys",
                feed.name,
                spec.name,
                ambiguous_counts[spec],
            )
        return spec.name, status, ambiguous_counts[spec], rows_before, 0, rows_before

    return run_concurrently(lake.spark, load_table, feed.tables)
