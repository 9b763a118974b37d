"""Test that merge cost scales with the incoming batch, not table size or version history."""

import json
from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from cinelake.plans.incremental import incremental_daily_load
from cinelake.plans.loading import merge_table
from cinelake.plans.rebuilding import silver_genres, silver_movies
from cinelake.plans.rewriting import rewrite_rows
from cinelake.plans.upserts import upsert_cast, upsert_movies
from cinelake.schema import CAST, CREDITS_FEED, GENRES, MOVIES, MOVIES_FEED
from cinelake.settings import BROADCAST_KEYS, COMPACTION_BYTES
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.frames import create_literal_df
from cinelake.sources.lake import Lake
from cinelake.sources.location import Location
from cinelake.sources.table import Table, TableVersion
from cinelake.streaming.silver import stream_feed_to_silver
from tests.support import (
    assert_same_rows,
    configured,
    snapshot_file_mtimes,
    make_bronze_row,
    to_sorted_rows,
    write_rows,
)

N_FILES = 32


@pytest.fixture
def many_files(spark):
    conf = {
        "spark.sql.shuffle.partitions": N_FILES,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        COMPACTION_BYTES.key: 0,
    }
    with configured(spark, conf):
        yield


@pytest.fixture
def opened(monkeypatch):
    """Record which table files are scanned."""
    scanned_files, original_scan = set(), Table.scan

    def scan_and_record(table, files):
        scanned_files.update(files)
        return original_scan(table, files)

    monkeypatch.setattr(Table, "scan", scan_and_record)
    return scanned_files


@pytest.fixture
def written(monkeypatch):
    """Record the row count of each Parquet write to a table or scratch storage."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path):
        original_write(writer, path)
        row_counts.append(ds.dataset(path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


def create_feed_df(spark, feed, rows):
    values = [[row.get(name) for name in feed.columns] for row in rows]
    return create_literal_df(spark, values, feed.columns)


def credits(film, name="first", hour=0):
    cast = [{"credit_id": str(i), "id": i, "name": name} for i in range(4)]
    return make_bronze_row(film, hour, movie_id=film, cast=json.dumps(cast))


def test_small_merge_scans_few_files_and_preserves_range_partitioning(
    spark, tmp_path, many_files, opened
):
    lake, names = Lake(spark, tmp_path / "100% lake"), dict.fromkeys(
        range(1000, 1640), "first"
    )
    table = lake.silver(CAST)
    table.create()
    merge_table(lake, create_feed_df(spark, CREDITS_FEED, map(credits, names)), CAST)

    for batch_no in (1, 2):
        files_before = table.version().files.keys()
        assert len(files_before) == N_FILES
        replayed_ids, updated_ids = range(1000 + batch_no, 1640, 160), (
            1090 + batch_no,
            1410 + batch_no,
        )
        batch = [
            *map(credits, replayed_ids),
            *[credits(movie_id, "second", 1) for movie_id in updated_ids],
        ]
        names |= dict.fromkeys(updated_ids, "second")
        opened.clear()
        counts = merge_table(lake, create_feed_df(spark, CREDITS_FEED, batch), CAST)
        assert counts == (24, 24, 8, 0)
        assert 6 <= len(opened) <= 12
        assert 2 <= len(files_before - table.version().files.keys()) <= 4

    expected = [(str(movie_id), name) for movie_id, name in names.items()] * 4
    assert_same_rows(table.read().select("movie_id", "name"), expected)
    key_ranges = sorted(table.version().ranges.values())
    assert all(prev[1] <= curr[0] for prev, curr in zip(key_ranges, key_ranges[1:]))


def test_first_upsert_into_large_table_limits_write_amplification(
    spark, tmp_path, as_if_large, written
):
    stored_dir = tmp_path / "stored_cast.parquet"
    updated_ids = range(30)
    for part in range(4):
        cast_rows = [
            {"movie_id": str(movie_id), "credit_id": str(i), "id": i, "name": "first"}
            for movie_id in range(10 * part, 10 * part + 10)
            for i in range(4)
        ]
        write_rows(stored_dir / f"{part}.parquet", cast_rows, CAST.columns)
    batch = [credits(movie_id, "second") for movie_id in updated_ids]
    mtimes_before = snapshot_file_mtimes(stored_dir)
    write_rows(tmp_path / "bronze_credits.parquet", batch, CREDITS_FEED.columns)

    merged_df = upsert_cast(spark, tmp_path, tmp_path / "lake")
    expected = [
        (str(movie_id), "second" if movie_id in updated_ids else "first")
        for movie_id in range(40)
    ] * 4
    assert_same_rows(merged_df.select("movie_id", "name"), expected)
    # Each cast row is written three times (incoming, merged, final table) and each movie ID twice.
    assert sum(written) <= (3 * 4 + 2) * len(updated_ids)
    assert [
        Path(uri).name for uri in merged_df.inputFiles() if stored_dir.name in uri
    ] == ["3.parquet"]
    assert snapshot_file_mtimes(stored_dir) == mtimes_before


def test_rewrite_matches_null_and_duplicate_keys_in_files_without_key_ranges(
    spark, tmp_path, as_if_large
):
    table = Table(Location(spark, tmp_path / "t"), {"film": "string"})
    input_dir = tmp_path / "100% a"
    for name, movie_ids in {
        "a": [None, "1"],
        "b": ["2", "2", "3"],
        "c": ["2"],
        "d": ["4"],
    }.items():
        write_rows(
            input_dir / f"{name}.parquet",
            [{"film": movie_id} for movie_id in movie_ids],
            table.columns,
        )
    table.start_from(TableVersion(files=Location(spark, input_dir).file_sizes()))
    files_before = table.version().files
    keys_df = create_literal_df(spark, [(None,), ("2",)], table.columns)
    rewrite_rows(table, keys_df, lambda df: df.filter("film != '2'"))
    assert to_sorted_rows(table.read()) == [("1",), ("3",), ("4",)]
    assert files_before.keys() & table.version().files.keys() == {max(files_before)}


def test_new_rows_are_appended_without_rewriting_files(spark, tmp_path, many_files):
    table = Table(Location(spark, tmp_path), {"id": "bigint"})
    table.replace(spark.range(100, 900, 2))
    files_before = table.version().files
    new_df = spark.range(301, 302)
    rewrite_rows(table, new_df, lambda df: df.union(new_df))
    assert files_before.keys() < table.version().files.keys()
    assert table.read().count() == 401


def test_single_key_can_span_multiple_files(spark, tmp_path, many_files):
    table = Table(Location(spark, tmp_path), {"film": "string", "id": "bigint"})
    table.replace(
        spark.range(999).selectExpr("if(id % 3 = 0, NULL, string(id)) AS film", "id")
    )
    candidate_df = table.read_around(spark.sql("SELECT NULL AS film"))
    assert 5 < len(candidate_df.inputFiles()) < N_FILES / 2
    assert candidate_df.filter("film IS NULL").count() == 333


def test_file_pruning_works_when_keys_exceed_broadcast_limit(spark, tmp_path):
    table = Table(Location(spark, tmp_path), {"film": "string"})
    matching_ranges = {
        "a": ["", "0"],
        "b": ["10", "12"],
        "c": ["199", "21"],
        "d": ["é7", "é7"],
    }
    ranges = matching_ranges | {"e": ["120", "19"], "f": ["30", "39"]}
    version = TableVersion(1, dict.fromkeys([*ranges, "loose"], 1), ranges=ranges)
    keys_df = create_literal_df(
        spark, [(None,), ("12",), ("2",), ("3",), ("é7",)], table.columns
    )
    with configured(spark, {BROADCAST_KEYS.key: 2}):
        assert table.files_spanning(version, keys_df) == {*matching_ranges, "loose"}
        assert table.files_spanning(version, keys_df.limit(0)) == {"loose"}


@pytest.mark.parametrize("n_versions", [2, 1023, 1024, 1500])
def test_latest_version_is_found_without_directory_listing(
    spark, tmp_path, monkeypatch, n_versions
):
    table = Table(Location(spark, tmp_path), {"id": "bigint"})
    versions_dir = tmp_path / "_versions"
    versions_dir.mkdir()
    for number in range(1, n_versions + 1):
        (versions_dir / f"{number:012d}.json").write_text(
            json.dumps({"number": number})
        )
    monkeypatch.delattr(Location, "names")
    assert table.version().number == n_versions


def write_bronze_movies(directory, name, *rows):
    write_rows(
        Path(directory, "bronze/movies", name, "rows.parquet"),
        rows,
        MOVIES_FEED.columns,
    )


def test_incremental_load_reads_backdated_batch_and_skips_processed_batches(
    spark, tmp_path
):
    write_bronze_movies(tmp_path, "batch-1", make_bronze_row(1, day=5, id=5))
    incremental_daily_load(spark, tmp_path, tmp_path)
    (tmp_path / "bronze/movies/batch-1/rows.parquet").write_text(
        "damage made up for the test"
    )
    write_bronze_movies(tmp_path, "batch-2", make_bronze_row(2, day=4, id=4))
    write_bronze_movies(tmp_path, "by-hand", make_bronze_row(3, day=6, id=6))
    report_df = incremental_daily_load(spark, tmp_path, tmp_path)
    assert to_sorted_rows(report_df) == [("6", 3, "inserted", [])]
    stored_df = Lake(spark, tmp_path).silver(MOVIES).read().select("movie_id")
    assert to_sorted_rows(stored_df) == [("4",), ("5",), ("6",)]


@pytest.mark.parametrize("writer", [silver_movies, upsert_movies])
def test_late_row_does_not_overwrite_batch_job_output(spark, tmp_path, writer):
    lake = Lake(spark, tmp_path)
    duplicate_genres = '[{"id": 5, "name": "new"}, {"id": 5, "name": "NEW"}]'
    lake.silver(MOVIES).create()
    write_bronze_movies(
        tmp_path,
        "batch-1",
        make_bronze_row(1, hour=9, id=1, title="newest", genres=duplicate_genres),
    )
    writer(spark, tmp_path, tmp_path)
    silver_genres(spark, tmp_path, tmp_path)

    late_row = make_bronze_row(
        2, hour=1, id=1, title="older", genres='[{"id": 5, "name": "older"}]'
    )
    write_bronze_movies(tmp_path / "elsewhere", "batch-2", late_row)
    stream_feed_to_silver(
        Catalogue(spark, tmp_path / "elsewhere"), lake, "late", [MOVIES, GENRES]
    )
    assert to_sorted_rows(lake.silver(MOVIES).read().select("title")) == [("newest",)]
    assert to_sorted_rows(lake.silver(GENRES).read().select("name")) == [
        ("NEW",),
        ("new",),
    ]
