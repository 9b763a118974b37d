"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import csv
import io
import math
from collections import defaultdict
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from cinelake import settings
from cinelake.schema import EXPORT_COLUMNS, FEEDS, TABLES

EXTRACT_TABLES = {
    "csv_exports": EXPORT_COLUMNS,
    **{f"bronze_{feed.name}": feed.columns for feed in FEEDS},
    **{f"stored_{spec.name}": spec.columns for spec in TABLES},
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Trigger hot-key and frequent-item handling on small inputs and disable automatic broadcast joins.
LARGE_INPUT_OPTIONS = {
    settings.HOT_KEY_ROWS.key: 4,
    settings.SMALL_INPUT_BYTES.key: 0,
    settings.FREQUENT_ITEM_THRESHOLD.key: 3,
    settings.COMPACTION_BYTES.key: 0,
    "spark.sql.shuffle.partitions": 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def write_rows(path: Path, rows: list[dict], columns) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema({name: ARROW_TYPES[dtype] for name, dtype in columns.items()})
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_extract(folder: Path, **tables: list[dict]) -> str:
    """Write a flat extract with one Parquet file per table. Omitted tables are written empty."""
    assert tables.keys() <= EXTRACT_TABLES.keys()
    for name, columns in EXTRACT_TABLES.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), columns)
    return str(folder)


def make_bronze_row(record_no: int, hour: int = 0, day: int = 1, **fields) -> dict:
    """Build a bronze row exported on 1 March 2025 at `hour` and landed on `day` of that month."""
    time_fields = {
        "exported_at": datetime(2025, 3, 1, hour),
        "landed_on": date(2025, 3, day),
    }
    return {"record_no": record_no, **time_fields, **fields}


def to_csv_text(records: list[list], line_terminator: str = "\n") -> str:
    """Serialize records to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue()


def make_export_row(file_id: int, dataset: str, content: str) -> dict:
    """Build a row for the `csv_exports` table."""
    exported_at = datetime(2025, 3, 15, file_id % 24)
    return {
        "file_id": file_id,
        "dataset": dataset,
        "exported_at": exported_at,
        "content": content,
    }


def snapshot_file_mtimes(folder) -> dict[Path, int]:
    """Return each file's modification time, for asserting that a job changed no files."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def run_duckdb(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables of a flat extract."""
    with duckdb.connect() as connection:
        for name in EXTRACT_TABLES:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or list to row tuples in a deterministic order."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same rows in any order, within floating-point tolerance."""
    actual, expected = to_sorted_rows(actual), to_sorted_rows(expected)
    mismatches = [(a, b) for a, b in zip(actual, expected) if not _rows_match(a, b)]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, folder: str, sql: str) -> None:
    """Assert that a result has the same column names, types and rows as a DuckDB query."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_duckdb(folder, sql)
    assert [_field_signature(f) for f in actual.schema] == [
        _field_signature(f) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def brute_force_closed_groups(items_by_owner, min_support, min_members):
    """Return the closed owner groups and their support by intersecting the items' owner sets."""
    owners_by_item = defaultdict(set)
    for owner, items in items_by_owner.items():
        for item in items:
            owners_by_item[item].add(owner)
    closed_groups = set()
    for group in map(frozenset, owners_by_item.values()):
        closed_groups |= {group, *(group & other for other in closed_groups)}
    supports = {
        group: sum(group <= owners for owners in owners_by_item.values())
        for group in closed_groups
    }
    return [
        (sorted(group), support)
        for group, support in supports.items()
        if support >= min_support and len(group) >= min_members
    ]


@contextmanager
def configured(spark, options: dict):
    """Temporarily override Spark session options, restoring the previous values on exit."""
    previous_options = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _field_signature(field: pa.Field) -> tuple:
    is_list = pa.types.is_list(field.type)
    return field.name, is_list, field.type.value_type if is_list else field.type


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _rows_match(left: tuple, right: tuple) -> bool:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
                a != a and b != b
            )
        return a == b

    return len(left) == len(right) and all(map(values_match, left, right))
