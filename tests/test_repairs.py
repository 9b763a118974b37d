"""Test file audits, value recovery and stale row pruning. All corrupt data is synthetic."""

import json

from cinelake.plans.creation import create_tables
from cinelake.plans.upserts import upsert_genres
from cinelake.quality.entries import ENTRY_KEY_COLUMNS
from cinelake.quality.exports import export_file_audit, upload_screening
from cinelake.repairs.pruning import prune_stale_rows
from cinelake.repairs.recovery import recoverable_values, salvaged_list_entries
from cinelake.schema import CREDITS_FEED, EXPORT_COLUMNS, GENRES, MOVIES_FEED
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.lake import Lake
from cinelake.streaming.silver import stream_feed_to_silver
from tests.support import (
    assert_same_rows,
    make_export_row,
    snapshot_file_mtimes,
    make_bronze_row,
    write_extract,
    write_rows,
)

EXPECTED_REPAIRS = {
    "budget": {
        "1,200,000": "1200000",
        " $9 ": "9",
        "$1,000.50": "1000.50",
        "1,20": None,
    },
    "revenue": {
        "$900000": "900000",
        "7": None,
        "n/a": None,
        "": None,
        None: None,
        "104 min": None,
    },
    "runtime": {
        "104 min": "104",
        "90Minutes": "90",
        "3000000000 min": None,
        "1,200": None,
    },
    "release_date": {
        "25/03/2009": "2009-03-25",
        "3/25/2009": "2009-03-25",
        "04/04/2009": "2009-04-04",
        **dict.fromkeys(["07/03/2009", "30/02/2009", "13/13/2009", "2009-02-30"]),
    },
}


def test_repairs_are_proposed_only_for_unambiguous_values(spark, tmp_path):
    cases = [
        (column, *case)
        for column, values in EXPECTED_REPAIRS.items()
        for case in values.items()
    ]
    bronze_rows = [
        make_bronze_row(i, **{column: raw}) for i, (column, raw, _) in enumerate(cases)
    ]
    result_df = recoverable_values(
        spark, write_extract(tmp_path, bronze_movies=bronze_rows * 2)
    )
    expected = [case for case in cases if case[-1]]
    assert_same_rows(result_df.select("column_name", "raw_value", "proposal"), expected)


def test_recovers_complete_elements_from_truncated_json_array(spark, tmp_path):
    elements = [
        {"id": 1, "name": 'a "}], {" b\\'},
        None,
        {"name": "no key"},
        {"source": {"id": 9, "by": {"desk": {"id": 8}}}, "tags": ["]"], "id": 2},
        {"id": 3, "name": "é"},
    ]
    text = json.dumps(elements)
    end_offsets = {
        1: len(json.dumps(elements[:1])),
        2: len(json.dumps(elements[:4])),
        3: len(text),
    }
    bronze_rows = [
        make_bronze_row(length, id=length, genres=text[:length])
        for length in range(len(text) + 1)
    ]
    expected = [
        ("genres", str(length), str(key))
        for length in range(len(text))
        for key, end in end_offsets.items()
        if length >= end - 1
    ]
    input_dir = write_extract(tmp_path, bronze_movies=bronze_rows)
    assert_same_rows(
        salvaged_list_entries(spark, input_dir).select(*ENTRY_KEY_COLUMNS), expected
    )


def test_recovery_skips_entries_in_silver_or_valid_lists(spark, tmp_path):
    truncated_json = '[{"credit_id": "a"}, {"credit_id": "b", "id": 7, "name": "Bo"}, {"credit_id": "s"}, {"'
    bronze_rows = [
        *[make_bronze_row(1, movie_id=1, cast=truncated_json, crew="n/a")] * 2,
        make_bronze_row(
            2, movie_id=1, cast='[{"credit_id": "a"}]', crew='[{"credit_id": "b"}]'
        ),
        make_bronze_row(3, movie_id=None, cast=truncated_json),
    ]
    stored_rows = [{"movie_id": "1", "credit_id": "s"}]
    input_dir = write_extract(
        tmp_path, bronze_credits=bronze_rows, stored_cast=stored_rows
    )
    result_df = salvaged_list_entries(spark, input_dir).select(
        *ENTRY_KEY_COLUMNS, "id", "name", "record_no"
    )
    assert_same_rows(result_df, [("cast", "1", "b", 7, "Bo", 1)])


def test_pruning_deletes_only_rows_missing_from_parseable_list(spark, tmp_path):
    retained_rows = [
        ("1", 5, "listed"),
        ("2", 6, "unreadable"),
        ("3", 6, "not sent"),
        (None, 6, "keyless"),
    ]
    stale_rows = [("1", 6, "dropped"), ("1", 6, "dropped"), ("1", -9999, None)]
    input_dir = write_extract(
        tmp_path / "in",
        stored_genres=[
            dict(zip(GENRES.columns, row)) for row in retained_rows + stale_rows
        ],
        bronze_movies=[
            make_bronze_row(1, hour=2, id=1, genres='[{"id": 5}]'),
            make_bronze_row(2, hour=1, id=1, genres='[{"id": 6}]'),
            make_bronze_row(3, id=2, genres="[{"),
            make_bronze_row(4, id=None, genres="[]"),
        ],
    )
    prune_stale_rows(spark, input_dir, tmp_path / "lake")
    assert_same_rows(
        Lake(spark, tmp_path / "lake").silver(GENRES).read(), retained_rows
    )

    mtimes_before = snapshot_file_mtimes(tmp_path)
    assert (
        prune_stale_rows(spark, input_dir, tmp_path / "lake")
        .filter("rows_deleted > 0")
        .isEmpty()
    )
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_pruning_skips_malformed_lists_and_retains_every_movie(spark, tmp_path):
    malformed_lists = ['[{"id": "28"}, {"id": 5}]', '[{"ID": 28}]', "[null]"]
    genre_lists = [*malformed_lists, "[]", '[{"id": 5, "name": "new"}]']
    input_dir = write_extract(
        tmp_path / "in",
        stored_genres=[
            {"movie_id": str(movie_id), "id": 28, "name": "old"}
            for movie_id in range(5)
        ],
        bronze_movies=[
            make_bronze_row(movie_id, id=movie_id, genres=genres)
            for movie_id, genres in enumerate(genre_lists)
        ],
    )
    report_df = prune_stale_rows(spark, input_dir, tmp_path / "lake")
    assert_same_rows(
        report_df.filter("table_name = 'genres'"), [("genres", 5, 2, 2, 5)]
    )
    assert_same_rows(
        Lake(spark, tmp_path / "lake").silver(GENRES).read(),
        [
            *[(movie_id, 28, "old") for movie_id in "012"],
            ("3", -9999, None),
            ("4", 5, "new"),
        ],
    )


def test_pruning_removes_stale_rows_reinserted_by_upsert(spark, tmp_path):
    bronze_rows = [
        make_bronze_row(n, hour=n, id=1, genres=json.dumps([{"id": n}])) for n in (1, 2)
    ]
    input_dir = write_extract(tmp_path / "in", bronze_movies=bronze_rows)
    lake_dir = tmp_path / "lake"
    for _ in range(2):
        assert upsert_genres(spark, input_dir, lake_dir).count() == 2
        prune_stale_rows(spark, input_dir, lake_dir)
        assert_same_rows(Lake(spark, lake_dir).silver(GENRES).read(), [("1", 2, None)])


def test_stream_detects_late_rows_after_pruning(spark, tmp_path):
    lake = Lake(spark, tmp_path)

    def ingest_row(record_no, hour, genres):
        row = make_bronze_row(record_no, hour, id=1, genres=json.dumps(genres))
        write_rows(
            tmp_path / "bronze/movies" / f"{record_no}.parquet",
            [row],
            MOVIES_FEED.columns,
        )
        stream_feed_to_silver(Catalogue(spark, tmp_path), lake, "genres", [GENRES])

    create_tables(lake)
    write_rows(tmp_path / "bronze/credits/none.parquet", [], CREDITS_FEED.columns)
    ingest_row(1, 1, [{"id": 6, "name": "dropped"}])
    ingest_row(2, 3, [{"id": 5, "name": "newest"}])
    prune_stale_rows(spark, tmp_path, tmp_path)
    ingest_row(3, 2, [{"id": 5, "name": "late"}])
    assert_same_rows(lake.silver(GENRES).read(), [("1", 5, "newest")])


def test_audit_detects_header_mismatches_and_duplicate_files(spark, tmp_path):
    base_csv = "movie_id,title,cast,crew\n1,a,[],[]\nx,a,[],[]\n2,short\n"
    contents = [base_csv, "title,movie_id,cast,crew\na,1,[],[]", base_csv, ""]
    exports = [
        make_export_row(file_id, "credits", content)
        for file_id, content in enumerate(contents)
    ]
    audit_df = export_file_audit(spark, write_extract(tmp_path, csv_exports=exports))
    assert_same_rows(
        audit_df.drop("dataset", "exported_at"),
        [
            (0, True, 3, 1, 1, None),
            (1, False, 1, 0, 1, None),
            (2, True, 3, 1, 1, 0),
            (3, False, 0, 0, 0, None),
        ],
    )


def test_upload_screening_assigns_first_matching_verdict(spark, tmp_path):
    header = "movie_id,title,cast,crew"
    all_fields = list(CREDITS_FEED.fields)
    cases = [
        ("credits", f"{header}\n1,a,[],[]", "ok", []),
        ("credits", f"{header}\n1,a,[],[]\r\n", "sent_before", []),
        ("credits", f"{header}\n2,b,[],[]\n", "already_exported", []),
        (
            "credits",
            '\ufeff\r\n"MOVIE_ID",title ,cast,crew\r\n' + "," * 30_000,
            "ok",
            [],
        ),
        ("credits", "title,movie_id,cast,crew", "reordered", []),
        ("credits", "movie_id,name,cast,crew", "other_fields", ["title"]),
        ("credits", f"{header},crew", "other_fields", []),
        ("credits", '3,"c, d",[],[]', "no_header", all_fields),
        ("credits", "\n", "empty", all_fields),
        ("Credits", header, "unknown_feed", None),
    ]
    input_dir = write_extract(
        tmp_path, csv_exports=[make_export_row(0, "credits", f"{header}\n2,b,[],[]")]
    )
    uploads = [
        make_export_row(file_id, *case[:2]) for file_id, case in enumerate(cases)
    ]
    write_rows(tmp_path / "csv_uploads.parquet", uploads, EXPORT_COLUMNS)
    result_df = upload_screening(spark, input_dir).select(
        "file_id", "verdict", "missing_fields"
    )
    assert_same_rows(
        result_df, [(file_id, *case[2:]) for file_id, case in enumerate(cases)]
    )
