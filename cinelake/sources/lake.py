"""Directory layout of the data lake.

inbox/<feed>/        raw CSV exports from the source
bronze/<feed>/       ingested records
silver/<table>/      the eight silver tables
derived/<name>/      tables maintained by monitors and checks
quarantine/<job>/    rows rejected by a job
clean/<feed>/        deduplicated feeds for downstream consumers
checkpoints/<job>/   streaming checkpoints
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from cinelake.schema import RECENCY_COLUMN, Columns, Feed, TableSpec
from cinelake.sources.batch_folder import BatchFolder
from cinelake.sources.location import Location
from cinelake.sources.scratch import ScratchFolder
from cinelake.sources.table import Table


class Lake:
    """A data lake rooted at `folder`, or at a new scratch directory if none is given.

    If `silver_lake` is set, silver tables resolve to that lake, which may be on different storage.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        silver_lake: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, folder) if folder else ScratchFolder(spark, "lake")
        self.inbox = self.root / "inbox"
        self._silver = (
            Location(spark, silver_lake) if silver_lake else self.root
        ) / "silver"

    def bronze(self, feed: Feed) -> BatchFolder:
        """Return the feed's bronze dataset, where `file_id` identifies the export if known."""
        return BatchFolder(
            self.root / "bronze" / feed.name, {**feed.columns, "file_id": "bigint"}
        )

    def silver(self, spec: TableSpec) -> Table:
        """Return the silver table for `spec`."""
        return Table(
            self._silver / spec.name, spec.columns, RECENCY_COLUMN, spec.merge_key
        )

    def derived(
        self,
        name: str,
        columns: Columns,
        keys: Sequence[str] = (),
        metadata_columns: Columns | None = None,
    ) -> Table:
        """Return a derived table maintained by a monitor or check."""
        return Table(self.root / "derived" / name, columns, metadata_columns, keys)

    def quarantine(self, job_name: str, feed: Feed) -> BatchFolder:
        """Return the dataset of bronze rows rejected by a job."""
        return BatchFolder(self.root / "quarantine" / job_name, feed.columns)

    def clean(self, feed: Feed) -> BatchFolder:
        """Return the feed's deduplicated dataset."""
        return BatchFolder(self.root / "clean" / feed.name, feed.columns)

    def checkpoint(self, job_name: str) -> Location:
        """Return the checkpoint location of a streaming job."""
        return self.root / "checkpoints" / job_name
