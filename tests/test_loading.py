"""Test silver table creation and upserts."""

import json

import pytest

from cinelake import schema
from cinelake.analytics.genres import genre_revenue
from cinelake.analytics.previews import genre_revenue_from_bronze
from cinelake.operators.merge import AmbiguousMergeError
from cinelake.plans import duckdb_sql
from cinelake.plans.creation import (
    create_silver_tables,
    create_tables,
    shallow_clone_tables,
)
from cinelake.plans.loading import load_feed, load_movie_tables
from cinelake.plans.rebuilding import silver_genres, silver_movies
from cinelake.plans.upserts import upsert_genres, upsert_movies
from cinelake.schema import MOVIES_FEED, SchemaError
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.lake import Lake
from cinelake.sources.table import MissingTableError
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    snapshot_file_mtimes,
    make_bronze_row,
    write_extract,
    write_rows,
)


def genres_json(*genres):
    return json.dumps([{"id": genre_id, "name": name} for genre_id, name in genres])


@pytest.fixture
def conflicting(tmp_path):
    target_rows = [
        ("1", 5, "old"),
        ("1", 5, "old"),
        ("1", 9, "dropped"),
        (None, 5, "keyless"),
    ]
    return write_extract(
        tmp_path / "in",
        stored_genres=[dict(zip(schema.GENRES.columns, row)) for row in target_rows],
        bronze_movies=[
            make_bronze_row(
                3, hour=1, id=1, genres=genres_json((5, "earlier"), (6, "new"))
            ),
            make_bronze_row(
                2,
                hour=2,
                id=1,
                genres=genres_json((5, "winner"), (5, "second"), (6, "NEW")),
            ),
            make_bronze_row(1, hour=3, id=None, genres=genres_json((5, "keyless"))),
        ],
    )


def test_upsert_updates_and_inserts_without_deleting(spark, conflicting):
    assert_same_rows(
        upsert_genres(spark, conflicting),
        [
            *[("1", 5, "winner"), (None, 5, "keyless")] * 2,
            *[("1", 6, "new"), ("1", 6, "NEW"), ("1", 9, "dropped")],
        ],
    )


def test_strict_upsert_raises_on_ambiguous_match_without_writing(
    spark, conflicting, tmp_path
):
    lake = Lake(spark, tmp_path / "lake")
    catalogue = Catalogue(spark, conflicting)
    shallow_clone_tables(lake, catalogue, MOVIES_FEED.tables)
    mtimes_before = snapshot_file_mtimes(tmp_path)
    with pytest.raises(AmbiguousMergeError):
        upsert_genres(spark, conflicting, lake.root.path, strict=True)
    with pytest.raises(AmbiguousMergeError):
        load_feed(lake, catalogue.bronze(MOVIES_FEED), MOVIES_FEED, strict=True)
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_strict_upsert_inserts_unmatched_rows_with_duplicate_keys(spark, tmp_path):
    bronze_rows = [make_bronze_row(1, id=1, genres=genres_json((6, "new"), (6, "NEW")))]
    input_dir = write_extract(tmp_path, bronze_movies=bronze_rows)
    assert upsert_genres(spark, input_dir, strict=True).count() == 2


def test_repeated_upsert_reinserts_only_null_key_row(spark, conflicting, tmp_path):
    row_counts = [
        upsert_movies(spark, conflicting, tmp_path / "lake").count() for _ in range(2)
    ]
    assert row_counts == [2, 3]


def test_feed_load_matches_per_table_upserts(spark, hostile, tmp_path):
    input_mtimes = snapshot_file_mtimes(hostile)
    load_movie_tables(spark, hostile, tmp_path)
    assert snapshot_file_mtimes(hostile) == input_mtimes
    for spec in MOVIES_FEED.tables:
        expected_sql = getattr(duckdb_sql, f"UPSERT_{spec.name.upper()}")
        assert_matches_sql(
            Lake(spark, tmp_path).silver(spec).read(), hostile, expected_sql
        )


def test_load_validates_tables_and_schema_before_writing(spark, hostile, tmp_path):
    lake = Lake(spark, tmp_path)
    bronze_df = Catalogue(spark, hostile).bronze(MOVIES_FEED)
    create_tables(lake, MOVIES_FEED.tables[:-1])
    mtimes_before = snapshot_file_mtimes(tmp_path)
    with pytest.raises(MissingTableError, match="spoken_languages"):
        load_feed(lake, bronze_df, MOVIES_FEED)
    with pytest.raises(SchemaError, match="keywords"):
        load_feed(lake, bronze_df.drop("keywords"), MOVIES_FEED)
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_load_accepts_numeric_types_for_bronze_string_columns(spark, hostile, tmp_path):
    lake = Lake(spark, tmp_path)
    bronze_df = Catalogue(spark, hostile).bronze(MOVIES_FEED)
    numeric_df = bronze_df.selectExpr(
        "* EXCEPT (budget, runtime)", "7L AS budget", "162.9D AS runtime"
    )
    create_tables(lake, MOVIES_FEED.tables)
    load_feed(lake, numeric_df, MOVIES_FEED)
    movies_df = lake.silver(schema.MOVIES).read()
    assert_same_rows(movies_df.select("budget", "runtime").distinct(), [(7.0, 162)])


def test_create_tables_replaces_data_and_uses_declared_schemas(spark, sample, tmp_path):
    silver_genres(spark, sample, tmp_path)
    expected = [
        (spec.name, position, name, data_type, True, True, 0)
        for spec in schema.TABLES
        for position, (name, data_type) in enumerate(spec.columns.items(), start=1)
    ]
    assert len(expected) == 46
    assert_same_rows(create_silver_tables(spark, sample, tmp_path), expected)


def test_report_from_lake_matches_report_from_extract(spark, sample, tmp_path):
    for rebuild in (silver_movies, silver_genres, silver_genres):
        rebuild(spark, sample, tmp_path)
    assert_same_rows(
        genre_revenue(spark, tmp_path).drop("genre_name", "revenue_share"),
        genre_revenue_from_bronze(spark, sample).drop("genre_name"),
    )


@pytest.mark.parametrize(
    "column", ["revenue", "vote_count", "popularity", "exported_at"]
)
def test_load_fails_if_one_bronze_file_is_missing_a_column(spark, tmp_path, column):
    for spec in MOVIES_FEED.tables:
        write_rows(tmp_path / f"stored_{spec.name}.parquet", [], spec.columns)
    for file_no in (1, 2, 3):
        columns = {
            k: v for k, v in MOVIES_FEED.columns.items() if (file_no, k) != (2, column)
        }
        write_rows(
            tmp_path / f"bronze/movies/{file_no}.parquet",
            [make_bronze_row(file_no, id=1)],
            columns,
        )
    with pytest.raises(SchemaError, match=f"2.parquet lacks the columns {column}"):
        load_movie_tables(spark, tmp_path, tmp_path / "lake")
    assert not (tmp_path / "lake").exists()
