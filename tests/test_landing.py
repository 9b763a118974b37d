"""Test exactly-once ingestion of export files, including after failures and retries."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from cinelake.plans.daily import bootstrap_bronze
from cinelake.plans.landing import (
    land_exports,
    read_landed_files,
    read_quarantined_records,
)
from cinelake.schema import CREDITS_FEED
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.export_files import read_csv_records, list_export_files
from cinelake.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    configured,
    to_csv_text,
    make_export_row,
    snapshot_file_mtimes,
    make_bronze_row,
    write_extract,
)

HEADER = list(CREDITS_FEED.fields)


@pytest.fixture
def catalogue(spark, tmp_path):
    exports = [
        make_export_row(
            1,
            "credits",
            to_csv_text([HEADER, *[[n, "t", "[]", "[]"] for n in range(1200)]]),
        ),
        make_export_row(
            -2, "credits", to_csv_text([HEADER, [1, "t", "[]", "[]"], [2, "too short"]])
        ),
        make_export_row(2**62, "credits", to_csv_text([HEADER])),
        make_export_row(4, "credits", ""),
        make_export_row(
            5, "Credits", to_csv_text([HEADER, [1, "another feed", "[]", "[]"]])
        ),
    ]
    input_dir = write_extract(
        tmp_path / "in", csv_exports=exports, bronze_credits=[make_bronze_row(700)]
    )
    return Catalogue(spark, input_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


def test_every_record_is_landed_or_quarantined(catalogue, lake, tmp_path):
    land_exports(lake, catalogue.exports(), CREDITS_FEED)
    row_counts = [
        pq.read_metadata(f).num_rows for f in tmp_path.glob("lake/bronze/*/*/*.parquet")
    ]
    assert (sum(row_counts), max(row_counts)) == (1201, 500)
    quarantined_df = read_quarantined_records(lake, CREDITS_FEED).drop("exported_at")
    assert_same_rows(quarantined_df, [(-2, 2, "2,too short")])
    assert_same_rows(
        read_landed_files(lake, CREDITS_FEED).drop("last_record_no"),
        [(1, 1200, 0), (-2, 1, 1), (2**62, 0, 0), (4, 0, 0)],
    )


def test_retry_does_not_reingest_files(catalogue, lake, fail_publishing):
    land_exports(lake, catalogue.exports().filter("file_id = -2"), CREDITS_FEED)
    fail_publishing("bronze/credits")
    with pytest.raises(OSError):
        land_exports(lake, catalogue.exports(), CREDITS_FEED)
    assert lake.bronze(CREDITS_FEED).read().count() == 1

    land_exports(lake, catalogue.exports(), CREDITS_FEED)
    mtimes_before = snapshot_file_mtimes(lake.root.path)
    land_exports(lake, catalogue.exports(), CREDITS_FEED)
    assert snapshot_file_mtimes(lake.root.path) == mtimes_before
    assert lake.bronze(CREDITS_FEED).read().count() == 1201
    assert read_quarantined_records(lake, CREDITS_FEED).count() == 1


def test_record_numbers_are_unique_and_preserve_order_within_file(catalogue, lake):
    bootstrap_bronze(lake, catalogue, [CREDITS_FEED])
    land_exports(lake, catalogue.exports().filter("file_id = 1"), CREDITS_FEED)
    land_exports(lake, catalogue.exports(), CREDITS_FEED)
    rows = lake.bronze(CREDITS_FEED).read().orderBy("record_no").collect()
    assert len({row.record_no for row in rows}) == 1202
    assert [row.movie_id for row in rows] == [None, *range(1200), 1]


def test_ingests_csv_files_from_inbox_directory(spark, lake, tmp_path):
    inbox = tmp_path / "inbox" / "credits"
    inbox.mkdir(parents=True)
    for movie_id in (1, 2):
        (inbox / f"{movie_id}.csv").write_text(
            to_csv_text([HEADER, [movie_id, "Été,\nencore", "[]", ""]])
        )
        land_exports(lake, list_export_files(spark, str(inbox.parent)), CREDITS_FEED)
    assert_same_rows(
        lake.bronze(CREDITS_FEED).read().select(*HEADER),
        [(movie_id, "Été,\nencore", "[]", None) for movie_id in (1, 2)],
    )


def test_very_wide_record_is_quarantined_and_valid_records_are_landed(
    spark, lake, tmp_path
):
    content = to_csv_text(
        [HEADER, [1, "t", "[]", "[]"], ["x"] * 30_000, [2, "t", "[]", "[]"]]
    )
    input_dir = write_extract(
        tmp_path / "in", csv_exports=[make_export_row(1, "credits", content)]
    )
    land_exports(lake, Catalogue(spark, input_dir).exports(), CREDITS_FEED)
    assert_same_rows(lake.bronze(CREDITS_FEED).read().select("movie_id"), [(1,), (2,)])
    quarantined_df = read_quarantined_records(lake, CREDITS_FEED).select(
        "position", "raw_text"
    )
    assert_same_rows(quarantined_df, [(2, ",".join("x" * 30_000))])


def test_nested_file_is_reingested_only_if_content_changes(
    spark, lake, tmp_path, monkeypatch
):
    csv_path = tmp_path / "in box/credits/2025-03-02/100% [new].csv"
    csv_path.parent.mkdir(parents=True)

    def write_and_ingest(title, mtime):
        csv_path.write_text(to_csv_text([HEADER, [1, title, "[]", "[]"]]))
        os.utime(csv_path, (mtime, mtime))
        land_exports(
            lake, list_export_files(spark, str(tmp_path / "in box")), CREDITS_FEED
        )
        return [
            row.title
            for row in lake.bronze(CREDITS_FEED).read().sort("record_no").collect()
        ]

    assert write_and_ingest("first", 1000) == ["first"]
    assert write_and_ingest("first", 2000) == ["first"]
    assert write_and_ingest("other", 3000) == ["first", "other"]
    monkeypatch.delattr(DataFrameReader, "text")
    assert write_and_ingest("other", 3000) == ["first", "other"]


def test_split_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(0)
    tokens = ['"', '""', ",", "\n", "\r\n", "\n\n", "é", "abc", "\\"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(9))) for _ in HEADER]
        for _ in range(300)
    ]
    rows[100][1] = "a cell that is longer than a split\n" * 100
    content = (
        to_csv_text(rows[:150], "\r\n")
        + '\r\n\n1,5" tall,,\n'
        + to_csv_text(rows[150:])
        + "last"
    )
    (tmp_path / "inbox/credits").mkdir(parents=True)
    (tmp_path / "inbox/credits/all.csv").write_bytes(content.encode())

    input_dir = write_extract(
        tmp_path / "in", csv_exports=[make_export_row(1, "credits", content)]
    )
    expected_df = read_csv_records(Catalogue(spark, input_dir).exports()).select(
        "position", "record"
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        actual_df = read_csv_records(list_export_files(spark, str(tmp_path / "inbox")))
    assert_same_rows(actual_df.select("position", "record"), expected_df)
    assert expected_df.count() == 302
