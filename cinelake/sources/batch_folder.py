"""An append-only directory of plain Parquet files, readable by any batch or streaming reader.

    <folder>/batch-<number>/part-*.parquet          data files
    <folder>/batch-<number>/_attached/<name>/       sidecar datasets committed with the batch
    <folder>/batch-<number>/_replaces.json          manifest of the entries it supersedes, if any
    <folder>/_retired/                              superseded entries, hidden from readers

Each batch is written to a hidden staging directory and then renamed, so the commit is atomic.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.schema import Columns, to_ddl
from cinelake.session import run_concurrently
from cinelake.sources.frames import create_empty_df
from cinelake.sources.location import Location

BATCH_PREFIX = "batch-"

_REPLACES_MANIFEST = "_replaces.json"
_RETIRED = "_retired"


class BatchFolder:
    """A Parquet directory updated in atomic batches. Concurrent writers are not supported."""

    def __init__(self, location: Location, columns: Columns) -> None:
        self.spark = location.spark
        self.location = location
        self.columns = columns

    def batches(self) -> list[str]:
        """Return the batch names, oldest first."""
        return [name for name in self.location.names() if name.startswith(BATCH_PREFIX)]

    def read(self) -> DataFrame:
        """Read all rows in the directory, including files added by external writers."""
        if not self.location.names():
            return create_empty_df(self.spark, self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns))
        return reader.parquet(self.location.path, recursiveFileLookup=True)

    def attached(self, name: str, columns: Columns) -> DataFrame:
        """Read the sidecar dataset `name` across all batches, including retired ones."""
        pattern = f"{BATCH_PREFIX}*/_attached/{name}"
        paths = self.location.matching(pattern) + self.location.matching(
            f"{_RETIRED}/{pattern}"
        )
        if not paths:
            return create_empty_df(self.spark, columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(*paths)

    def append(
        self,
        df: DataFrame,
        sidecars: Mapping[str, DataFrame] | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Append a batch with at most `rows_per_file` rows per file (0 means unlimited)."""
        self._publish(
            df.select(*self.columns), sidecars or {}, rows_per_file, replaces=[]
        )

    def append_new_records(self, df: DataFrame) -> None:
        """Deduplicate by `record_no` and append the records not yet stored. This is idempotent.

        The lookup is limited to the incoming `record_no` range, so Parquet statistics let the scan
        skip most of the existing data.
        """
        min_id, max_id = df.agg(F.min("record_no"), F.max("record_no")).first()
        if min_id is None:
            return
        stored_ids = (
            self.read()
            .select("record_no")
            .filter(F.col("record_no").between(min_id, max_id))
        )
        incoming_ids = df.select("record_no").distinct()
        if (
            self.location.names()
            and incoming_ids.join(stored_ids, "record_no", "left_anti").isEmpty()
        ):
            return
        self.append(
            df.dropDuplicates(["record_no"]).join(stored_ids, "record_no", "left_anti")
        )

    def replace(
        self,
        entries: Iterable[str],
        df: DataFrame,
        sidecars: Mapping[str, DataFrame] | None = None,
        rows_per_file: int = 0,
    ) -> None:
        """Commit a batch that supersedes `entries`, then retire them. Nothing is deleted.

        A failure between the two steps leaves duplicates but loses no data; `settle` recovers.
        """
        self._publish(df, sidecars or {}, rows_per_file, replaces=sorted(entries))
        self.settle()

    def settle(self) -> None:
        """Move superseded entries that are still visible to readers into `_retired`."""
        manifests = self.location.matching(f"{BATCH_PREFIX}*/{_REPLACES_MANIFEST}")
        visible = set(self.location.names()) if manifests else set()
        for uri in manifests:
            batch_name = uri.split("/")[-2]
            for name in visible.intersection(
                json.loads(Location(self.spark, uri).read_text())
            ):
                # External writers may reuse a retired name, and their new data must stay visible.
                target = (
                    name
                    if name.startswith(BATCH_PREFIX)
                    else f"before-{batch_name}-{name}"
                )
                if not (self.location / _RETIRED / target).exists():
                    (self.location / name).publish_as(self.location / _RETIRED / target)

    def _publish(
        self,
        df: DataFrame,
        sidecars: Mapping[str, DataFrame],
        rows_per_file: int,
        replaces: list[str],
    ) -> None:
        batches = self.batches()
        batch_number = int(batches[-1].removeprefix(BATCH_PREFIX)) + 1 if batches else 1
        staging_dir = self.location / f"_draft-{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(staging_dir.path)
        run_concurrently(
            self.spark,
            lambda name: sidecars[name].write.parquet(
                (staging_dir / "_attached" / name).path
            ),
            sidecars,
        )
        if replaces:
            (staging_dir / _REPLACES_MANIFEST).write_text(json.dumps(replaces))
        staging_dir.publish_as(self.location / f"{BATCH_PREFIX}{batch_number:012d}")
