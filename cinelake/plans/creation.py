"""Create the silver tables, either empty or cloned from an existing catalogue."""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from cinelake.schema import TABLES, TableSpec, select_feeds
from cinelake.session import run_concurrently
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import create_literal_df
from cinelake.sources.lake import Lake
from cinelake.sources.table import MissingTableError

_SCHEMA_REPORT = {
    "table_name": "string",
    "position": "int",
    "column_name": "string",
    "data_type": "string",
    "is_nullable": "boolean",
    "matches_stored": "boolean",
    "n_rows": "bigint",
}


def create_tables(
    lake: Lake, specs: Iterable[TableSpec] = TABLES, mark: Any = None
) -> None:
    """Create empty tables, replacing any existing data."""
    run_concurrently(lake.spark, lambda spec: lake.silver(spec).create(mark), specs)


def shallow_clone_tables(
    lake: Lake, catalogue: Catalogue, specs: Iterable[TableSpec]
) -> None:
    """Shallow clone the catalogue tables that are missing from the lake. No data is copied."""
    specs_to_clone = [spec for spec in specs if not lake.silver(spec).exists()]
    versions = {spec: catalogue.table_version(spec) for spec in specs_to_clone}
    missing_tables = [spec.name for spec in specs_to_clone if not versions[spec].files]
    if missing_tables:
        raise MissingTableError(
            f"the catalogue has no table {', '.join(missing_tables)}"
        )
    for spec in specs_to_clone:
        lake.silver(spec).start_from(versions[spec])


def create_silver_tables(
    spark: SparkSession, folder: str, output: str | None = None, feed: str | None = None
) -> DataFrame:
    """Create empty tables for `feed` (both feeds by default) and report their written schemas.

    `matches_stored` is true if the catalogue table has the same column name and type at a position.
    """
    lake = Lake(spark, output)
    catalogue = Catalogue(spark, folder)

    def create_and_report(spec: TableSpec) -> list[tuple]:
        files = catalogue.table_version(spec).files
        stored_columns = (
            dict(enumerate(spark.read.parquet(*files).dtypes, start=1)) if files else {}
        )
        lake.silver(spec).create()
        reopened_table = lake.silver(spec)
        n_rows = reopened_table.read().count()
        report = []
        for position, field in enumerate(reopened_table.written_schema(), start=1):
            column = (field.name, field.dataType.simpleString())
            matches_stored = stored_columns.get(position) == column
            report.append(
                (spec.name, position, *column, field.nullable, matches_stored, n_rows)
            )
        return report

    specs = [
        spec for selected_feed in select_feeds(feed) for spec in selected_feed.tables
    ]
    reports = run_concurrently(spark, create_and_report, specs)
    return create_literal_df(
        spark, [row for report in reports for row in report], _SCHEMA_REPORT
    )
