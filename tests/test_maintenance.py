"""Test retraction, bronze compaction and star schema publishing, including failure recovery."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from cinelake.analytics.star import (
    BrokenStarError,
    validate_star_schema,
    publish_star_schema,
    read_star_schema,
)
from cinelake.plans import duckdb_sql
from cinelake.plans.daily import bootstrap_bronze
from cinelake.plans.landing import land_exports
from cinelake.plans.normalise import build_silver_rows
from cinelake.repairs.compaction import compact_feed
from cinelake.repairs.duckdb_sql import retraction_sql
from cinelake.repairs.retraction import WITHDRAWN, retract_landing_day
from cinelake.schema import CREDITS_FEED, FEEDS, TABLES
from cinelake.sources.catalogue import Catalogue
from cinelake.sources.lake import Lake
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    snapshot_file_mtimes,
    to_sorted_rows,
)

BAD_DAY = date(2025, 3, 3)


def test_retraction_reports_changed_movies(spark, hostile, as_if_large):
    report_df = retract_landing_day(spark, hostile, day=BAD_DAY)
    assert_matches_sql(report_df, hostile, retraction_sql(BAD_DAY.isoformat()))


def test_interrupted_retraction_completes_on_rerun(
    spark, hostile, tmp_path, fail_publishing
):
    input_mtimes = snapshot_file_mtimes(hostile)
    lake = Lake(spark, tmp_path)
    fail_publishing("movies/_retired")
    fail_publishing("crew/_versions/000000000002")
    with pytest.raises(OSError):
        retract_landing_day(spark, hostile, tmp_path, BAD_DAY)
    retract_landing_day(spark, hostile, tmp_path, BAD_DAY)

    for spec in TABLES:
        remaining_sql = f"(FROM bronze_{spec.feed.name} WHERE landed_on != '{BAD_DAY}')"
        expected_sql = duckdb_sql.silver(spec.name, remaining_sql)
        assert_matches_sql(lake.silver(spec).read(), hostile, expected_sql)
    for feed in FEEDS:
        bronze_table = lake.bronze(feed)
        sql_prefix = f"FROM bronze_{feed.name} WHERE landed_on"
        assert_matches_sql(
            bronze_table.read().drop("file_id"), hostile, f"{sql_prefix} != '{BAD_DAY}'"
        )
        retracted_df = bronze_table.attached(WITHDRAWN, feed.columns)
        assert_matches_sql(retracted_df, hostile, f"{sql_prefix} = '{BAD_DAY}'")

    lake_mtimes = snapshot_file_mtimes(tmp_path)
    assert retract_landing_day(spark, hostile, tmp_path, BAD_DAY).isEmpty()
    assert (snapshot_file_mtimes(tmp_path), snapshot_file_mtimes(hostile)) == (
        lake_mtimes,
        input_mtimes,
    )


def test_retraction_with_output_requires_explicit_day(spark, hostile, tmp_path):
    with pytest.raises(ValueError, match="day"):
        retract_landing_day(spark, hostile, tmp_path)


def test_compaction_recovers_and_preserves_silver_rows(
    spark, hostile, tmp_path, fail_publishing
):
    lake = Lake(spark, tmp_path)
    catalogue = Catalogue(spark, hostile)
    bronze_table = lake.bronze(CREDITS_FEED)
    bootstrap_bronze(lake, catalogue, [CREDITS_FEED])
    land_exports(lake, catalogue.exports().filter("file_id < 13"), CREDITS_FEED)
    expected = {
        spec: to_sorted_rows(build_silver_rows(bronze_table.read(), spec))
        for spec in CREDITS_FEED.tables
    }
    n_distinct = bronze_table.read().select(*CREDITS_FEED.fields).distinct().count()

    fail_publishing("_retired")
    with pytest.raises(OSError):
        compact_feed(lake, CREDITS_FEED)
    assert compact_feed(lake, CREDITS_FEED, rows_per_file=50).count() == n_distinct
    row_counts = [
        pq.read_metadata(f).num_rows
        for f in tmp_path.glob("bronze/*/batch-*/*.parquet")
    ]
    assert sum(row_counts) == n_distinct and max(row_counts) <= 50
    for spec, rows in expected.items():
        assert_same_rows(build_silver_rows(bronze_table.read(), spec), rows)

    land_exports(lake, catalogue.exports(), CREDITS_FEED)
    count_sql = (
        f"SELECT count(*) + {n_distinct} AS n FROM ({duckdb_sql.INGEST_CREDITS_CSV})"
    )
    record_count_df = bronze_table.read().selectExpr("count(DISTINCT record_no) AS n")
    assert_matches_sql(record_count_df, hostile, f"{count_sql} WHERE file_id >= 13")


def test_star_schema_is_published_atomically(
    spark, hostile, empty, tmp_path, fail_publishing
):
    publish_star_schema(spark, hostile, tmp_path)
    fail_publishing("star/_editions")
    with pytest.raises(OSError):
        publish_star_schema(spark, empty, tmp_path)
    tables = read_star_schema(Lake(spark, tmp_path))
    assert len(tables) == 14 and not any(df.isEmpty() for df in tables.values())

    people_df = tables["dim_people"]
    for invalid_df in (
        people_df.union(people_df.limit(1)),
        people_df.filter("member != 1"),
    ):
        with pytest.raises(BrokenStarError, match="dim_people"):
            validate_star_schema(tables | {"dim_people": invalid_df})
