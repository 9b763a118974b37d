"""Read-only access to catalogue data stored as either a lake or a flat extract.

A flat extract is a directory containing `csv_exports.parquet`, `bronze_<feed>.parquet` and
`stored_<table>.parquet`, each a single file or a directory. All jobs support both layouts.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from cinelake.schema import EXPORT_COLUMNS, Feed, TableSpec, to_ddl
from cinelake.sources.export_files import list_export_files
from cinelake.sources.lake import Lake
from cinelake.sources.location import Location
from cinelake.sources.parquet_files import read_with_required_columns
from cinelake.sources.table import TableVersion


class Catalogue:
    """Reader for the CSV exports, bronze feeds and silver tables under `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.lake = Lake(spark, folder)

    def exports(self) -> DataFrame:
        """Return one row per source CSV export."""
        extract = self.lake.root / "csv_exports.parquet"
        if extract.exists():
            return self.spark.read.schema(to_ddl(EXPORT_COLUMNS)).parquet(extract.path)
        return list_export_files(self.spark, self.lake.inbox.path)

    def uploads(self) -> DataFrame:
        """Read an extract's manually uploaded CSV files using the export schema."""
        extract = self.lake.root / "csv_uploads.parquet"
        return self.spark.read.schema(to_ddl(EXPORT_COLUMNS)).parquet(extract.path)

    def bronze_location(self, feed: Feed) -> Location:
        """Return the location of the feed's bronze data."""
        extract = self.lake.root / f"bronze_{feed.name}.parquet"
        return extract if extract.exists() else self.lake.bronze(feed).location

    def bronze(self, feed: Feed, target_specs: Iterable[TableSpec] = ()) -> DataFrame:
        """Read the feed's bronze data, validating required columns with `read_bronze`."""
        return read_bronze(self.bronze_location(feed), target_specs)

    def table(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a silver table."""
        extract = self._extract(spec)
        if extract.exists():
            return self.spark.read.schema(to_ddl(spec.columns)).parquet(extract.path)
        return self.lake.silver(spec).read()

    def table_version(self, spec: TableSpec) -> TableVersion:
        """Return a silver table's current version, which has no files if the table is missing."""
        files = self._extract(spec).file_sizes()
        return TableVersion(files=files) if files else self.lake.silver(spec).version()

    def _extract(self, spec: TableSpec) -> Location:
        return self.lake.root / f"stored_{spec.name}.parquet"


def read_bronze(
    location: Location, target_specs: Iterable[TableSpec] = ()
) -> DataFrame:
    """Read bronze data with its stored types. Fail if a file lacks a column the targets require."""
    required_columns = [name for spec in target_specs for name in spec.bronze_columns]
    return read_with_required_columns(location.spark, [location.path], required_columns)
