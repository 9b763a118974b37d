"""Copy-on-write row updates whose cost scales with the size of the change, not of the table."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import accumulate
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.operators.sequences import explode_range
from cinelake.operators.sizing import is_small_input, split_by_candidate_keys
from cinelake.settings import BROADCAST_KEYS, COMPACTION_BYTES
from cinelake.sources.location import strip_scheme
from cinelake.sources.scratch import (
    materialize,
    materialize_and_count,
    temporary_scratch,
)
from cinelake.sources.table import SOURCE_FILE_COLUMN, Table, TableVersion

Transform = Callable[[DataFrame], DataFrame]

_LEADING_KEY = "_leading_key"


def rewrite_rows(
    table: Table, keys: DataFrame, transform: Transform, mark: Any = None
) -> None:
    """Replace the rows whose leading key is in `keys` with the result of applying `transform`.

    Files are pruned by key range, and only those with an updated or deleted row are rewritten.
    Updated rows stay in their file. New rows are appended and compacted with the small unclustered
    files from earlier writes. If there are too many keys to broadcast, the whole table is rewritten.

    If only unclustered files can contain the keys, as in an imported table, there is no layout to
    preserve. Files with a matching key are then rewritten regardless of size, without a row diff.

    `transform` may also receive rows with other keys and must preserve them. Its result is
    evaluated exactly once.
    """
    base = table.existing_version()
    files_to_compact = _select_files_to_compact(table, base)
    with temporary_scratch():
        if files_to_compact != base.files.keys():
            keys, key_count = materialize_and_count(
                keys.select(table.keys[0]).distinct()
            )
            if key_count > BROADCAST_KEYS.get(table.spark):
                files_to_compact = set(base.files)
            elif candidate_files := table.files_spanning(base, keys) - files_to_compact:
                if candidate_files & base.ranges.keys():
                    diff = _compute_row_diff(
                        table, candidate_files | files_to_compact, keys, transform
                    )
                    _apply_row_diff(table, base, files_to_compact, diff, mark)
                    return
                files_to_compact |= _find_files_with_keys(table, candidate_files, keys)
        candidates, unaffected = _split_by_leading_key(
            table, table.scan(files_to_compact), keys
        )
        transformed = transform(candidates)
        if table.would_sort(unaffected.unionByName(transformed)):
            transformed = materialize(transformed)
        table.exchange(
            base, files_to_compact, unaffected.unionByName(transformed), mark=mark
        )


def _select_files_to_compact(table: Table, version: TableVersion) -> set[str]:
    files_by_size = sorted(
        version.files.keys() - version.ranges.keys(), key=version.files.get
    )
    cumulative_bytes = accumulate(version.files[uri] for uri in files_by_size)
    max_bytes = COMPACTION_BYTES.get(table.spark)
    return {
        uri for uri, total in zip(files_by_size, cumulative_bytes) if total <= max_bytes
    }


def _split_by_leading_key(
    table: Table, df: DataFrame, keys: DataFrame
) -> list[DataFrame]:
    keyed = df.withColumn(_LEADING_KEY, table.leading_key)
    splits = split_by_candidate_keys(
        keyed, keys.select(table.leading_key.alias(_LEADING_KEY))
    )
    return [split.drop(_LEADING_KEY) for split in splits]


def _scan_with_source_file(table: Table, files: set[str]) -> DataFrame:
    source_file = F.col("_metadata.file_path") if files else F.lit("")
    return table.scan(files).withColumn(SOURCE_FILE_COLUMN, source_file)


def _resolve_source_files(df: DataFrame, files: Iterable[str]) -> dict[str, str]:
    """Map each distinct `SOURCE_FILE_COLUMN` path in `df` to its URI in `files`."""
    uri_by_path = {strip_scheme(uri): uri for uri in files}
    paths = df.select(SOURCE_FILE_COLUMN).distinct().toArrow()[0].to_pylist()
    return {path: uri_by_path[strip_scheme(unquote(path))] for path in paths}


def _find_files_with_keys(table: Table, files: set[str], keys: DataFrame) -> set[str]:
    """Return the files that contain any of `keys`, scanning only the leading key column."""
    key = table.leading_key.alias(_LEADING_KEY)
    file_keys = _scan_with_source_file(table, files).select(key, SOURCE_FILE_COLUMN)
    matched = file_keys.join(F.broadcast(keys.select(key)), _LEADING_KEY, "left_semi")
    return set(_resolve_source_files(matched, files).values())


def _compute_row_diff(
    table: Table, files: set[str], keys: DataFrame, transform: Transform
) -> DataFrame:
    """Return each `row` whose `before` and `after` counts differ, with source files in `homes`."""
    candidates, _ = _split_by_leading_key(
        table, _scan_with_source_file(table, files), keys
    )
    if not is_small_input(candidates):
        candidates = materialize(candidates)
    before_df = candidates.drop(SOURCE_FILE_COLUMN)
    row = F.struct(*before_df.columns).alias("row")
    return materialize(
        candidates.select(row, SOURCE_FILE_COLUMN)
        .unionByName(transform(before_df).select(row), allowMissingColumns=True)
        .groupBy("row")
        .agg(
            F.count(SOURCE_FILE_COLUMN).alias("before"),
            F.count_if(F.isnull(SOURCE_FILE_COLUMN)).alias("after"),
            F.collect_set(SOURCE_FILE_COLUMN).alias("homes"),
        )
        .filter("before != after")
    )


def _apply_row_diff(
    table: Table,
    base: TableVersion,
    files_to_compact: set[str],
    diff: DataFrame,
    mark: Any,
) -> None:
    """Rewrite files with removed rows, routing added rows to their key's old file if possible."""
    removed = diff.filter("after < before")
    key = F.struct(*[F.col("row")[name].alias(name) for name in table.keys]).alias(
        "key"
    )
    removed_keys = removed.select(key, F.explode("homes").alias(SOURCE_FILE_COLUMN))
    touched_files = _resolve_source_files(removed_keys, base.files)
    clustered_files = set(touched_files.values()) & base.ranges.keys()
    unclustered_files = files_to_compact | set(touched_files.values()) - clustered_files

    def read_retained_rows(files: set[str]) -> DataFrame:
        candidates, unaffected = _split_by_leading_key(
            table, _scan_with_source_file(table, files), removed.select("row.*")
        )
        row = F.struct(*candidates.drop(SOURCE_FILE_COLUMN).columns)
        return candidates.join(removed, row == removed["row"], "left_anti").unionByName(
            unaffected
        )

    insert_count = F.expr("if(after < before, after, after - before)")
    added = explode_range(
        diff.filter(insert_count > 0).drop("homes"), insert_count, "copy"
    )
    unclustered_paths = [
        path for path, uri in touched_files.items() if uri in unclustered_files
    ]
    destinations = removed_keys.filter(
        ~F.col(SOURCE_FILE_COLUMN).isin(unclustered_paths)
        if clustered_files
        else F.lit(False)
    )
    routed = materialize(
        added.select("row", key)
        .join(
            destinations.groupBy("key").agg(
                F.min(SOURCE_FILE_COLUMN).alias(SOURCE_FILE_COLUMN)
            ),
            "key",
            "left",
        )
        .select("row.*", SOURCE_FILE_COLUMN)
    )
    unassigned = routed.filter(F.isnull(SOURCE_FILE_COLUMN))
    assigned = routed.filter(F.isnotnull(SOURCE_FILE_COLUMN))
    rows_to_append = (
        read_retained_rows(unclustered_files)
        .unionByName(unassigned)
        .drop(SOURCE_FILE_COLUMN)
    )
    table.exchange(
        base,
        unclustered_files | clustered_files,
        rows_to_append if unclustered_files or not unassigned.isEmpty() else None,
        (
            read_retained_rows(clustered_files).unionByName(assigned)
            if clustered_files
            else None
        ),
        mark,
    )
