"""Merge bronze records into existing silver tables."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cinelake.operators import merge
from cinelake.plans.creation import shallow_clone_tables
from cinelake.plans.normalise import build_merge_source, movie_id, build_silver_rows
from cinelake.plans.rewriting import rewrite_rows
from cinelake.schema import (
    CREDITS_FEED,
    MOVIES_FEED,
    RECENCY,
    Feed,
    SchemaError,
    TableSpec,
)
from cinelake.session import run_concurrently
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import create_literal_df
from cinelake.sources.lake import Lake
from cinelake.sources.scratch import materialize_and_count, temporary_scratch
from cinelake.sources.table import Table


class MergeCounts(NamedTuple):
    """Row counts for a merge. A target row counts as changed only if a value differs afterwards."""

    source_rows: int
    rows_matched: int
    rows_changed: int
    rows_inserted: int


_LOAD_REPORT = {
    "table_name": "string",
    **dict.fromkeys(["rows_before", *MergeCounts._fields, "rows_after"], "bigint"),
}


def merge_table(
    lake: Lake,
    bronze: DataFrame,
    spec: TableSpec,
    strict: bool = False,
    mark: Any = None,
) -> MergeCounts:
    """Upsert bronze records into one silver table.

    If multiple source rows match one target row, the latest is used. With `strict`, the merge
    fails instead and leaves the table unchanged.
    """
    table = lake.silver(spec)
    if table.version().blank:
        return _load_empty_table(table, build_merge_source(bronze, spec), mark)

    observation = Observation()
    action = F.col(merge.ACTION)
    metrics = [
        F.count_if(action.isin(merge.UNCHANGED, merge.UPDATED)).alias("rows_matched"),
        F.count_if(action == merge.UPDATED).alias("rows_changed"),
        F.count_if(action == merge.INSERTED).alias("rows_inserted"),
    ]
    with temporary_scratch():
        source, source_count = materialize_and_count(build_merge_source(bronze, spec))
        if not source_count:
            table.exchange(table.existing_version(), set(), None, mark=mark)
            return MergeCounts(0, 0, 0, 0)
        if strict:
            merge.validate_unambiguous_merge(
                table.read_around(source), source, spec.merge_key
            )

        def apply_upsert(target: DataFrame) -> DataFrame:
            tiebreaker = RECENCY if spec.can_conflict else None
            rows = merge.upsert(
                target, source, spec.merge_key, tiebreaker, bookkeeping=[RECENCY]
            )
            return rows.observe(observation, *metrics).drop(merge.ACTION)

        rewrite_rows(table, source.select("movie_id").dropna(), apply_upsert, mark)
    return MergeCounts(source_count, **observation.get)


def load_feed(
    lake: Lake, bronze: DataFrame, feed: Feed, strict: bool = False, mark: Any = None
) -> dict[str, MergeCounts]:
    """Merge a feed's records into all of its tables and return the counts by table.

    Nothing is written unless bronze has the required columns and every table exists with its
    declared schema. Tables already committed with `mark` are skipped, so an interrupted load can
    resume without duplicating rows that have a null movie id.
    """
    missing = {name for spec in feed.tables for name in spec.bronze_columns} - set(
        bronze.columns
    )
    if missing:
        raise SchemaError(
            f"bronze {feed.name} lacks the columns {', '.join(sorted(missing))}"
        )

    def validate_table(spec: TableSpec) -> None:
        table = lake.silver(spec)
        if not table.version().blank:
            table.check_schema()
        if strict and spec.can_conflict:
            target = table.read_around(bronze.select(movie_id(feed)))
            merge.validate_unambiguous_merge(
                target, build_silver_rows(bronze, spec), spec.merge_key
            )

    def load_table(spec: TableSpec) -> tuple[str, MergeCounts]:
        counts = merge_table(lake, bronze, spec, mark=mark)
        lake.silver(spec).check_schema()
        return spec.name, counts

    pending = [
        spec
        for spec in feed.tables
        if not mark or lake.silver(spec).version().mark != mark
    ]
    run_concurrently(lake.spark, validate_table, pending)
    return dict(run_concurrently(lake.spark, load_table, pending))


def load_movie_tables(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge the movies feed into the six movie tables and report row counts per table.

    With `strict`, no table is merged if a target row in any of them matches multiple source rows.
    """
    return _load_and_report(spark, folder, output, MOVIES_FEED, strict)


def load_credit_tables(
    spark: SparkSession, folder: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Merge the credits feed into cast and crew and report row counts per table.

    With `strict`, neither table is merged if a target row in either matches multiple source rows.
    """
    return _load_and_report(spark, folder, output, CREDITS_FEED, strict)


def _load_empty_table(table: Table, rows: DataFrame, mark: Any) -> MergeCounts:
    """Load an empty table without a join, since every row is an insert."""
    table.replace(rows, mark)
    row_count = table.read().count()
    return MergeCounts(row_count, 0, 0, row_count)


def _load_and_report(
    spark: SparkSession, folder: str, output: str | None, feed: Feed, strict: bool
) -> DataFrame:
    lake = Lake(spark, output)
    catalogue = Catalogue(spark, folder)
    bronze = catalogue.bronze(feed, feed.tables)
    shallow_clone_tables(lake, catalogue, feed.tables)
    before_dfs = {spec: lake.silver(spec).read() for spec in feed.tables}
    counts = load_feed(lake, bronze, feed, strict)

    def build_report_row(spec: TableSpec) -> tuple:
        after_df = lake.silver(spec).read()
        return (
            spec.name,
            before_dfs[spec].count(),
            *counts[spec.name],
            after_df.count(),
        )

    return create_literal_df(
        spark, run_concurrently(spark, build_report_row, feed.tables), _LOAD_REPORT
    )
