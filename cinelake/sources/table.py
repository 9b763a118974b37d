"""A versioned Parquet table with atomic commits.

    <table>/data/<random name>/        immutable data files
    <table>/_versions/<number>.json    manifest of the version's files and their key ranges

A commit writes new data files and then the next manifest. Until then readers see the previous
snapshot, and a failed job leaves only orphan files. Concurrent writers are not supported.

Rows are clustered by key, so a film's rows are in one file or a few adjacent ones, which can be
identified from the manifest alone. Files small enough to be compacted by the next commit have no
key range.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from os.path import commonprefix
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinelake.operators.sizing import estimate_input_bytes
from cinelake.schema import Columns, SchemaError, to_ddl
from cinelake.settings import COMPACTION_BYTES, SMALL_INPUT_BYTES
from cinelake.sources.frames import create_literal_df, create_empty_df
from cinelake.sources.location import Location

# The column that identifies each row's source file for `Table.exchange`.
SOURCE_FILE_COLUMN = "home_file"

_DATA_PREFIX = "data/"
_RANGE_COLUMNS = dict.fromkeys(["uri", "least", "greatest", "prefix"], "string")


class MissingTableError(FileNotFoundError):
    """Raised when a table is used before it has been created."""


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table.

    `files` maps URIs to sizes, and `ranges` maps them to their min and max leading key.
    `mark` is arbitrary commit metadata stored by the writing job, such as its progress.
    `blank` is true for a newly created table.
    """

    number: int = 0
    files: dict[str, int] = dataclasses.field(default_factory=dict)
    mark: Any = None
    blank: bool = False
    ranges: dict[str, Sequence[str]] = dataclasses.field(default_factory=dict)


class Table:
    """A table with declared `columns` and `bookkeeping` metadata columns visible only to writers.

    Data is clustered by `keys`, which defaults to the first column.
    """

    def __init__(
        self,
        location: Location,
        columns: Columns,
        bookkeeping: Columns | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        self.spark = location.spark
        self.location = location
        self.columns = columns
        self.keys = list(keys) or list(columns)[:1]
        self._stored_columns = {**columns, **(bookkeeping or {})}
        self._versions = location / "_versions"

    @property
    def leading_key(self) -> Column:
        """The first key as stored in key ranges: cast to string, with null as the empty string."""
        return F.coalesce(F.col(self.keys[0]).cast("string"), F.lit(""))

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._latest_number() > 0

    def version(self) -> TableVersion:
        """Return the current version, or version 0 if the table does not exist."""
        number = self._latest_number()
        if not number:
            return TableVersion()
        manifest = json.loads(self._version_file(number).read_text())
        root = f"{self.location.uri}/"
        for field in ("files", "ranges"):
            entries = manifest.get(field, {}).items()
            manifest[field] = {
                root * name.startswith(_DATA_PREFIX) + name: value
                for name, value in entries
            }
        return TableVersion(**manifest)

    def existing_version(self) -> TableVersion:
        """Return the current version, or raise `MissingTableError` if the table does not exist."""
        version = self.version()
        if not version.number:
            raise MissingTableError(f"there is no table at {self.location.path}")
        return version

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        return self.scan(self.existing_version().files).select(*self.columns)

    def read_or_empty(self) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if nothing has been written."""
        return self.scan(self.version().files).select(*self.columns)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read the files that may contain the given leading keys, including metadata columns."""
        return self.scan(self.files_spanning(self.version(), keys_df))

    def scan(self, files: Iterable[str]) -> DataFrame:
        """Read the given data files, including metadata columns."""
        files = sorted(files)
        if not files:
            return create_empty_df(self.spark, self._stored_columns)
        return self.spark.read.schema(to_ddl(self._stored_columns)).parquet(*files)

    def files_spanning(self, version: TableVersion, keys_df: DataFrame) -> set[str]:
        """Return the files whose key range is missing or contains one of the given leading keys.

        File pruning runs as a distributed join, so it scales to any number of keys. A key within a
        range shares the common prefix of its bounds, so joining on that prefix limits comparisons.
        """
        if not version.ranges:
            return set(version.files)
        stats = [
            (uri, *bounds, commonprefix(bounds))
            for uri, bounds in version.ranges.items()
        ]
        ranges_df = create_literal_df(self.spark, stats, _RANGE_COLUMNS)
        key = F.col("key")
        prefixes = [
            F.substring(key, 1, n) for n in sorted({len(entry[-1]) for entry in stats})
        ]
        matches = (
            keys_df.select(self.leading_key.alias("key"))
            .distinct()
            .select(key, F.explode(F.array(prefixes)).alias("prefix"))
            .join(F.broadcast(ranges_df), "prefix")
            .filter(key.between(F.col("least"), F.col("greatest")))
            .select("uri")
            .distinct()
        )
        return (version.files.keys() - version.ranges.keys()) | {
            row.uri for row in matches.collect()
        }

    def written_schema(self) -> StructType:
        """Return the physical schema of the table's data files."""
        return self.spark.read.parquet(min(self.existing_version().files)).schema

    def check_schema(self) -> None:
        """Validate that the table exists and its files have the declared columns, in order."""
        actual = [(f.name, f.dataType.simpleString()) for f in self.written_schema()]
        self._expect(actual[: len(self.columns)], self.columns)

    def create(self, mark: Any = None) -> None:
        """Create an empty table, or truncate it if it already exists."""
        number = self._latest_number() + 1
        folder = self._new_folder()
        create_empty_df(self.spark, self.columns).write.parquet(folder.path)
        self._commit(TableVersion(number, folder.file_sizes(), mark, blank=True))

    def start_from(self, source: TableVersion) -> None:
        """Shallow clone `source`. Its Parquet files are referenced, never copied or modified."""
        self._commit(
            TableVersion(self._latest_number() + 1, source.files, ranges=source.ranges)
        )

    def replace(self, df: DataFrame, mark: Any = None) -> None:
        """Overwrite the table with `df`, creating it if needed. Metadata columns are optional."""
        self.exchange(TableVersion(self._latest_number()), set(), df, mark=mark)

    def exchange(
        self,
        base: TableVersion,
        old_files: set[str],
        df: DataFrame | None,
        in_place_df: DataFrame | None = None,
        mark: Any = None,
    ) -> None:
        """Commit the version after `base`, replacing `old_files` with new data.

        `df` is written with a new file layout. `in_place_df` gets one file per `SOURCE_FILE_COLUMN`
        value, so that non-adjacent files rewritten together keep their narrow key ranges.
        """
        parts = [dataclasses.replace(base, files=_exclude_files(base.files, old_files))]
        if df is not None:
            parts.append(self._write_afresh(df))
        if in_place_df is not None:
            parts.append(self._write_in_place(in_place_df))
        files = {uri: size for part in parts for uri, size in part.files.items()}
        ranges = {
            uri: bounds
            for part in parts
            for uri, bounds in part.ranges.items()
            if uri in files
        }
        if not files:
            files = self._write_afresh(create_empty_df(self.spark, self.columns)).files
        self._commit(TableVersion(base.number + 1, files, mark, ranges=ranges))

    def would_sort(self, df: DataFrame) -> bool:
        """Return whether the estimated size of `df` calls for a sort, which evaluates it twice."""
        threshold_bytes = min(
            SMALL_INPUT_BYTES.get(self.spark), COMPACTION_BYTES.get(self.spark)
        )
        return estimate_input_bytes(df) >= threshold_bytes

    def superseded_files(self) -> list[str]:
        """List the table's own files that are not in the current version, for retention cleanup."""
        return sorted(
            (self.location / _DATA_PREFIX).file_sizes().keys()
            - self.version().files.keys()
        )

    def _version_file(self, number: int) -> Location:
        return self._versions / f"{number:012d}.json"

    def _latest_number(self) -> int:
        """Find the latest version. Numbers are contiguous, so exponential search avoids listing."""
        if not self._version_file(1).exists():
            numbers = (
                int(name.removesuffix(".json")) for name in self._versions.names()
            )
            return max(numbers, default=0)
        low = 1
        while self._version_file(2 * low).exists():
            low *= 2
        candidates = range(low + 1, 2 * low)
        return low + bisect_left(
            candidates, True, key=lambda n: not self._version_file(n).exists()
        )

    def _new_folder(self) -> Location:
        return self.location / _DATA_PREFIX / uuid.uuid4().hex

    def _write_afresh(self, df: DataFrame) -> TableVersion:
        has_metadata = len(df.columns) > len(self.columns)
        self._expect(df.dtypes, self._stored_columns if has_metadata else self.columns)
        folder = self._new_folder()
        compaction_bytes = COMPACTION_BYTES.get(self.spark)
        if self.would_sort(df):
            # The row hash lets a single hot key be split across files.
            range_keys = [self.leading_key, *self.keys[1:], F.hash(*self.columns)]
            df = df.repartitionByRange(*range_keys).sortWithinPartitions(
                *range_keys[:-1]
            )
        df.write.parquet(folder.path)
        if (
            folder.total_size() > compaction_bytes
            and (stats := self._measured(folder)).files
        ):
            return stats
        return TableVersion(files=folder.file_sizes())

    def _write_in_place(self, df: DataFrame) -> TableVersion:
        self._expect(df.drop(SOURCE_FILE_COLUMN).dtypes, self._stored_columns)
        folder = self._new_folder()
        partitioned_df = df.withColumn(
            SOURCE_FILE_COLUMN, F.hex(F.xxhash64(SOURCE_FILE_COLUMN))
        ).repartition(SOURCE_FILE_COLUMN)
        sorted_df = partitioned_df.sortWithinPartitions(
            SOURCE_FILE_COLUMN, self.leading_key, *self.keys[1:]
        )
        sorted_df.write.partitionBy(SOURCE_FILE_COLUMN).parquet(folder.path)
        return self._measured(folder)

    def _measured(self, folder: Location) -> TableVersion:
        """Collect the sizes and key ranges of newly written files by scanning the leading key."""
        reader = self.spark.read.schema(to_ddl(self.columns))
        name = F.substring_index(
            "_metadata.file_path", f"/{folder.path.rpartition('/')[2]}/", -1
        )
        stats = (
            reader.parquet(folder.path, recursiveFileLookup=True)
            .groupBy(name, "_metadata.file_size")
            .agg(F.array(F.min(self.leading_key), F.max(self.leading_key)))
            .collect()
        )
        root = folder.uri
        return TableVersion(
            files={f"{root}/{unquote(name)}": size for name, size, _ in stats},
            ranges={f"{root}/{unquote(name)}": bounds for name, _, bounds in stats},
        )

    def _commit(self, version: TableVersion) -> None:
        # Store relative paths for the table's own files so that it can be copied elsewhere.
        manifest = dict(vars(version))
        root = f"{self.location.uri}/"
        for field in ("files", "ranges"):
            manifest[field] = {
                uri.removeprefix(root): value for uri, value in manifest[field].items()
            }
        staging_file = self._versions / f"_{uuid.uuid4().hex}"
        staging_file.write_text(json.dumps(manifest))
        staging_file.publish_as(self._version_file(version.number))

    def _expect(self, actual: list[tuple[str, str]], expected: Columns) -> None:
        if actual != list(expected.items()):
            raise SchemaError(
                f"{self.location.path} is declared as ({to_ddl(expected)}), not ({to_ddl(dict(actual))})"
            )


def _exclude_files(files: dict[str, int], excluded: set[str]) -> dict[str, int]:
    return {uri: size for uri, size in files.items() if uri not in excluded}
